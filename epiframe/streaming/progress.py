"""Where a stream over a feed keeps its table and progress from run to run.

Files that arrive are read on top of what was read before. Only when a file that
was already read has changed or gone does a job start anew, in a new folder.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.sources.tables import table_path


def feed(spark: SparkSession, root: str, table: str) -> dict[str, str | None]:
    """Where a stream finds a table of ``root``: its own folder, or its file among others."""
    path = table_path(root, table)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory():
        return {"source": path, "file_pattern": None}
    return {"source": root, "file_pattern": f"{table}.parquet"}


def _files(spark: SparkSession, path: str) -> DataFrame:
    """``file`` and ``state`` (its size and time of change) of every file of a table."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    return listed.select(F.col("path").alias("file"), F.concat_ws(" ", "length", "modificationTime").alias("state"))


def resumed(spark: SparkSession, root: str, table: str, base: str, job: Callable[[str], None]) -> str:
    """Run ``job`` on the folder that holds what it has read of ``table`` so far; returns the folder."""
    present = _files(spark, table_path(root, table)).collect()
    files = spark.createDataFrame(present, "file string, state string")
    record, schema = f"{base}/read", "run string, file string, state string"
    spark.createDataFrame([], schema).write.mode("append").parquet(record)
    read = spark.read.schema(schema).parquet(record)
    runs = read.join(files.withColumn("same", F.lit(True)), ["file", "state"], "left").groupBy("run")
    intact = runs.agg(F.count_if(F.col("same").isNull()).alias("lost"), F.count(F.lit(1)).alias("files"))
    found = intact.where("lost = 0").orderBy(F.desc("files"), "run").first()
    run = found["run"] if found else uuid4().hex
    job(f"{base}/{run}")
    new = files.withColumn("run", F.lit(run)).join(read, ["run", "file", "state"], "left_anti")
    new.select("run", "file", "state").coalesce(1).write.mode("append").parquet(record)
    return f"{base}/{run}"

"""Writers for staged, curated and analytics datasets.

Every writer replaces earlier output at its path and reports how many rows it
wrote, counted by the write job itself through an observed metric instead of
a second pass over the data.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from epiframe.sources.tables import _TEXT_OPTIONS


def with_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with an observed row count, read with ``observed_rows`` after an action on it."""
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def observed_rows(obs: Observation) -> int:
    return int(obs.get.get("rows", 0))


def write_parquet(df: DataFrame, path: str) -> int:
    """Overwrite a Parquet dataset; returns the number of rows written."""
    counted, obs = with_row_count(df)
    counted.write.mode("overwrite").parquet(path)
    return observed_rows(obs)


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> int:
    """Overwrite a headered CSV dataset, keeping text exactly (no trimming).

    Files hold at most ``rows_per_file`` rows: one whose text has line breaks
    can't be shared between tasks when it is read.
    """
    counted, obs = with_row_count(df)
    counted.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).options(**_TEXT_OPTIONS).csv(path)
    return observed_rows(obs)


def cluster_for_write(df: DataFrame, by: str, files_per_key: int | None = None) -> DataFrame:
    """Cluster rows by ``by`` before a partitioned write without letting one key stall it.

    By default the rows are rebalanced: adaptive execution groups rows of a
    key together, splits a key whose data exceeds the advisory partition size
    over several writer tasks and merges small keys into shared tasks, all
    from the sizes measured at run time. Without adaptive execution (Spark then
    ignores a rebalance) the rows are range-partitioned on ``by`` and then the
    other columns, so each task covers a contiguous run of keys and a hot key
    is cut between tasks; range partitioning samples its input, so ``df``
    should be materialized. ``files_per_key`` instead hashes each key's rows
    into a fixed number of buckets.
    """
    if files_per_key is not None:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(int(files_per_key)))
        return df.withColumn("_bucket", bucket).repartition(by, "_bucket").drop("_bucket")
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true":
        return df.hint("rebalance", by)
    return df.repartitionByRange(by, *[c for c in df.columns if c != by])


def folder_name(value: Column) -> Column:
    """``value`` as text that is never empty and never taken for a number; NULL stays NULL."""
    return F.concat(F.lit("_"), value.cast("string"))


def write_partitioned(
    df: DataFrame,
    path: str,
    by: str,
    rows_per_file: int = 1_000_000,
    files_per_key: int | None = None,
) -> int:
    """Write one folder per value of ``by``; a large key is spread over several files.

    The folders are named by a column ``<by>_folder`` (see ``folder_name``), and
    ``by`` stays in the files: as a folder's name, empty text would come back
    blank. Filter on both columns to read one folder only. Files hold at most
    ``rows_per_file`` rows; see ``cluster_for_write`` for how rows are spread
    across writer tasks.
    """
    clustered = cluster_for_write(df, by, files_per_key)
    counted, obs = with_row_count(clustered.withColumn(f"{by}_folder", folder_name(F.col(by))))
    (
        counted.write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(f"{by}_folder")
        .parquet(path)
    )
    return observed_rows(obs)


def write_all[T](writes: dict[str, Callable[[], T]], max_parallel: int = 8) -> dict[str, T]:
    """Run independent writes as concurrent Spark jobs; returns what each returned, mostly its row count.

    Spark schedules jobs submitted from several threads side by side, so
    small reports share the cluster instead of waiting for each other. Each
    write must target its own path.
    """
    if len(writes) <= 1:
        return {name: fn() for name, fn in writes.items()}
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(writes))) as pool:
        futures = {name: pool.submit(fn) for name, fn in writes.items()}
        return {name: future.result() for name, future in futures.items()}


def small_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A frame of a few literal rows (a job's report or record) with the DDL ``schema``.

    The rows are literals expanded by ``inline`` on the JVM, so reading the
    frame starts no Python tasks (a frame made from a Python list would).
    """
    fields = spark.createDataFrame([], schema).schema.fields
    if not rows:
        return spark.createDataFrame([], schema)
    structs = [
        F.struct(*[F.lit(value).cast(f.dataType).alias(f.name) for value, f in zip(row, fields, strict=True)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def counts_frame(spark: SparkSession, counts: dict[str, int], name_col: str, count_col: str = "rows") -> DataFrame:
    """A small result frame of the (name, row count) pairs a job reports."""
    return small_frame(
        spark, [(k, int(v)) for k, v in counts.items()], f"`{name_col}` string, `{count_col}` bigint"
    )

"""Merge batches of keyed rows into a Parquet table that is only ever appended to.

A merge adds its batch with a version number and changes nothing that is stored
already. Readers take the newest row of each key. So a job that stops at any
point loses no row, and merging the same batch once more completes it. The cost
of a merge follows the batch, not the table.

Each merge adds files. To compact a table, append what ``read_merged`` returns
to a new folder as version 0 and let later merges go there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from epiframe.sources.tables import literal_path

VERSION = "merge_version"

def append_batch(batch: DataFrame, path: str, schema: StructType, version: int, order: Sequence[str] = ("date",)) -> None:
    """Add ``batch`` (one row per key) to the table at ``path`` as ``version``.

    The batch is evaluated once, in the write itself. Rows are sorted by
    ``order`` within each file, so that a filter on it skips most row groups; a
    batch that comes in this order is not sorted again.
    """
    rows = batch.select(*schema.fieldNames(), F.lit(version).cast("bigint").alias(VERSION))
    rows.sortWithinPartitions(*order).write.mode("append").parquet(path)


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every row ever added to the table, with its version (no rows if nothing is stored there yet)."""
    stored = StructType([*schema.fields]).add(VERSION, LongType())
    try:
        return spark.read.schema(stored).parquet(literal_path(path))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], stored)


def newest_rows(rows: DataFrame, keys: Sequence[str], rest: Sequence[str]) -> DataFrame:
    """Of rows with versions, the newest of each key; of several in one version, the largest by ``rest`` in order."""
    newest = rows.groupBy(*keys).agg(F.max(F.struct(VERSION, *rest)).alias("_newest"))
    return newest.select(*keys, *[F.col(f"_newest.{c}") for c in rest])


def read_merged(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The table at ``path`` with the newest row of each key; blank key parts match each other."""
    rest = [c for c in schema.fieldNames() if c not in keys]
    return newest_rows(read_appended(spark, path, schema), keys, rest).select(*schema.fieldNames())


def merge_into(spark: SparkSession, path: str, batch: DataFrame, schema: StructType) -> None:
    """Merge ``batch`` as the newest version of its keys. One job at a time may merge into a table."""
    newest = read_appended(spark, path, schema).agg(F.max(VERSION)).first()[0]
    append_batch(batch, path, schema, 0 if newest is None else newest + 1)

"""Key distribution profiling, repartitioning and single-read multi-report runs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.operators.topk import asc, desc, top_k


def key_distribution(df: DataFrame, key: str, n: int | None = None, name: str = "record_count") -> DataFrame:
    """Rows per distinct key, largest first then key ascending; the first ``n`` if given."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    order = [desc(name), asc(key)]
    return top_k(counts, n, order) if n is not None else counts.orderBy(*order)


def key_skew_summary(df: DataFrame, key: str) -> DataFrame:
    """Largest and smallest rows-per-key count; one row."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("record_count"))
    return counts.agg(
        F.max("record_count").alias("max_record_count"),
        F.min("record_count").alias("min_record_count"),
    )


def cached_reports(
    df: DataFrame,
    reports: Mapping[str, Callable[[DataFrame], DataFrame]],
    write: Callable[[str, DataFrame], int],
    storage: StorageLevel = StorageLevel.MEMORY_AND_DISK,
) -> dict[str, int]:
    """Read ``df`` once, derive and write every report from that copy, then release it.

    ``write(name, report)`` stores one report and returns its row count. The
    kept copy is released even when a report fails. Partitions lost with an
    executor are recomputed from the source, so the result stays whole.
    """
    from epiframe.sources.sinks import write_all

    kept = df.persist(storage)
    try:
        # Reports that start together on an empty cache would each read the source.
        kept.count()
        return write_all({name: partial(write, name, build(kept)) for name, build in reports.items()})
    finally:
        kept.unpersist()

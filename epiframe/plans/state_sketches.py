"""Affected counties and typical daily new cases per state for any months, from small stored summaries.

Each state and month keeps one sketch of its affected counties (HyperLogLog) and
one of its daily new cases (KLL). Sketches merge, so any run of months is
answered without reading the feed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.plans.states import county_new_cases_with_state
from epiframe.session import zones_root
from epiframe.sources.sinks import write_parquet
from epiframe.sources.tables import read_table

# Sizes that keep both errors under half a percent to one percent.
COUNTY_BITS = 14
RANK_SIZE = 1_000


def month_sketches(county_daily: DataFrame) -> DataFrame:
    """One summary per state and month with a value: ``state, month, n_values, counties, cases``."""
    values = county_new_cases_with_state(county_daily).where("new_cases IS NOT NULL")
    affected = F.when(F.col("new_cases") > 0, F.col("uid"))
    return values.groupBy("state", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.hll_sketch_agg(affected, COUNTY_BITS).alias("counties"),
        F.kll_sketch_agg_bigint("new_cases", RANK_SIZE).alias("cases"),
    )


def period_estimates(sketches: DataFrame, months: int = 3) -> DataFrame:
    """Per state and month with a value, estimates over it and the ``months - 1`` months before.

    ``n_values`` is exact; ``approx_counties`` estimates the counties with new
    cases, ``p50`` and ``p90`` are values near those ranks.
    """
    later = F.sequence(F.lit(0), F.lit(months - 1))
    parts = sketches.withColumn("ahead", F.explode(later)).withColumn("last", F.add_months("month", F.col("ahead")))
    merged = parts.groupBy("state", F.col("last").alias("month")).agg(
        F.min("ahead").alias("nearest"),
        F.sum("n_values").alias("n_values"),
        F.hll_union_agg("counties").alias("counties"),
        F.kll_merge_agg_bigint("cases").alias("cases"),
    )
    return merged.where("nearest = 0").select(
        "state", "month", "n_values", F.hll_sketch_estimate("counties").alias("approx_counties"),
        *[F.kll_sketch_get_quantile_bigint("cases", F.lit(q)).alias(f"p{int(q * 100)}") for q in (0.5, 0.9)],
    )


def run_state_period_sketches(spark: SparkSession, root: str, out_root: str | None = None, months: int = 3) -> DataFrame:
    """Store the summaries under ``curated/state_month_sketches`` and answer from them."""
    path = f"{out_root or zones_root(spark, root)}/curated/state_month_sketches"
    write_parquet(month_sketches(read_table(spark, root, "county_daily")), path)
    return period_estimates(spark.read.parquet(path), months)

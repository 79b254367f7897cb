"""Health regions as they were: a country's history in them, and the panel's totals by the region of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions.cleaning import trimmed
from epiframe.operators.asof import as_of, unbroken_periods
from epiframe.operators.reduce import largest_per_key
from epiframe.session import zones_root
from epiframe.sources.sinks import write_parquet
from epiframe.sources.tables import read_table, table_path


def snapshot_regions(snapshots: DataFrame) -> DataFrame:
    """The region of each country and snapshot date, without regard to case and outer spaces.

    Rows without a region are left out; the smallest of several regions counts.
    """
    regions = snapshots.where("who_region IS NOT NULL").groupBy("country", F.col("snapshot_date").alias("date"))
    return regions.agg(F.min(F.lower(trimmed("who_region"))).alias("region"))


def region_history(snapshots: DataFrame) -> DataFrame:
    """One row per country and unbroken period in a region, with its first and last day (NULL: it lasts)."""
    return unbroken_periods(snapshot_regions(snapshots), ["country"], "region")


def region_totals_as_of(snapshots: DataFrame, country_daily: DataFrame) -> DataFrame:
    """Per region and date, the countries then in the region and their summed counts.

    Days before a country's first snapshot belong to the NULL region, so the
    rows of a date sum to the whole panel.
    """
    days = largest_per_key(country_daily, ["country", "date"], ["confirmed", "deaths", "new_cases"])
    placed = as_of(days, snapshot_regions(snapshots), ["country"], ["region"])
    return placed.groupBy("region", "date").agg(
        F.count(F.lit(1)).alias("countries"), *[F.sum(c).alias(c) for c in ("confirmed", "deaths", "new_cases")]
    )


def run_region_totals_as_of(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store the region history under ``curated/region_history`` and total the panel by it."""
    snapshots = spark.read.parquet(table_path(root, "country_snapshots"))
    write_parquet(region_history(snapshots), f"{out_root or zones_root(spark, root)}/curated/region_history")
    return region_totals_as_of(snapshots, read_table(spark, root, "country_daily"))


# ---- reference SQL (DuckDB) over views named after the tables ----------------

REGION_TOTALS_AS_OF_SQL = r"""
WITH h AS (SELECT country, snapshot_date, MIN(LOWER(TRIM(who_region, E' \t\n\x0b\f\r '))) AS region
           FROM country_snapshots WHERE who_region IS NOT NULL GROUP BY 1, 2),
p AS (SELECT country, date, MAX(COALESCE(confirmed, 0)) AS confirmed, MAX(COALESCE(deaths, 0)) AS deaths,
             MAX(COALESCE(new_cases, 0)) AS new_cases
      FROM country_daily WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT (SELECT MAX_BY(region, snapshot_date) FROM h WHERE h.country = p.country AND h.snapshot_date <= p.date) AS region,
       date, COUNT(*) AS countries, CAST(SUM(confirmed) AS BIGINT) AS confirmed, CAST(SUM(deaths) AS BIGINT) AS deaths,
       CAST(SUM(new_cases) AS BIGINT) AS new_cases
FROM p GROUP BY 1, 2
"""

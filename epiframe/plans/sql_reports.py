"""Reports written in Spark SQL over named relations.

The SQL names its inputs ``{world}`` (the profile), ``{country}`` (the latest
snapshot) and ``{day}`` (the world series); each report binds DataFrames to
those names through ``spark.sql`` arguments, so it leaves the session's own
views alone. ``sql_reports_job`` also registers the three inputs as session
views under those names for follow-up queries. The SQL reads blank numbers
as 0 itself (as staging would) instead of reading a staged copy, so filters on
raw columns such as ``population > 0`` reach the Parquet scan as pushed
filters. Catalyst plans the SQL the same way as the equivalent DataFrame code,
with ``ORDER BY ... LIMIT`` planned as a top-k.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epiframe.plans.ingest import stage
from epiframe.session import zones_root
from epiframe.sources.sinks import counts_frame, write_all, write_csv
from epiframe.sources.tables import read_table

TOP_INFECTION_SQL = """
SELECT country, COALESCE(total_cases, 0) / population * 1000 AS infection_per_1000
FROM {world}
WHERE population > 0
ORDER BY infection_per_1000 DESC, country ASC
LIMIT 10
"""

DEATH_RANKING_SQL = """
SELECT country, COALESCE(deaths, 0) / confirmed * 100 AS death_percentage
FROM {country}
WHERE confirmed > 0
ORDER BY death_percentage DESC, country ASC
"""

ROLLING_NEW_CASES_SQL = """
SELECT date,
       AVG(COALESCE(new_cases, 0)) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7day_avg
FROM {day}
WHERE date IS NOT NULL
"""


def register_views(world: DataFrame, day: DataFrame, country: DataFrame) -> None:
    """Expose the profile, world series and latest snapshot to SQL as ``world``, ``day`` and ``country``."""
    world.createOrReplaceTempView("world")
    day.createOrReplaceTempView("day")
    country.createOrReplaceTempView("country")


def sql_top_infection(spark: SparkSession, country_profile: DataFrame) -> DataFrame:
    """The ten countries with most total cases per thousand inhabitants (positive population only)."""
    return spark.sql(TOP_INFECTION_SQL, world=country_profile)


def sql_death_ranking(spark: SparkSession, country_latest: DataFrame) -> DataFrame:
    """Snapshot countries with confirmed cases by unrounded death percentage, highest first."""
    return spark.sql(DEATH_RANKING_SQL, country=country_latest)


def sql_rolling_new_cases(spark: SparkSession, global_daily: DataFrame) -> DataFrame:
    """Trailing seven-row mean of world new cases.

    The window is global: the world series has one row per calendar day, so
    the single ordered partition holds only the days of the calendar.
    """
    return spark.sql(ROLLING_NEW_CASES_SQL, day=global_daily)


def sql_reports_job(
    spark: SparkSession, country_profile: DataFrame, country_latest: DataFrame, global_daily: DataFrame, out_root: str
) -> dict[str, int]:
    """Register the three staged tables as views, query them and write the reports as headered CSV."""
    register_views(
        stage(country_profile, "country_profile"), stage(global_daily, "global_daily"), stage(country_latest, "country_latest")
    )
    world, day, country = (spark.table(view) for view in ("world", "day", "country"))
    reports = {
        "task9_top10_infection": sql_top_infection(spark, world),
        "task9_death_ranking": sql_death_ranking(spark, country),
        "task9_rolling_7day": sql_rolling_new_cases(spark, day),
    }
    return write_all({name: partial(write_csv, df, f"{out_root}/analytics/{name}") for name, df in reports.items()})


# ---- runners over a folder of outbreak tables --------------------------------


def run_sql_top_infection(spark: SparkSession, root: str) -> DataFrame:
    return sql_top_infection(spark, read_table(spark, root, "country_profile"))


def run_sql_death_ranking(spark: SparkSession, root: str) -> DataFrame:
    return sql_death_ranking(spark, read_table(spark, root, "country_latest"))


def run_sql_rolling_new_cases(spark: SparkSession, root: str) -> DataFrame:
    return sql_rolling_new_cases(spark, read_table(spark, root, "global_daily"))


def run_sql_reports_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    counts = sql_reports_job(
        spark,
        read_table(spark, root, "country_profile"),
        read_table(spark, root, "country_latest"),
        read_table(spark, root, "global_daily"),
        out_root or zones_root(spark, root),
    )
    return counts_frame(spark, counts, "dataset")


# ---- reference SQL (DuckDB) over views named after the tables ----------------

SQL_TOP_INFECTION_SQL = """
SELECT country, CAST(COALESCE(total_cases, 0) AS DOUBLE) / CAST(population AS DOUBLE) * 1000 AS infection_per_1000
FROM country_profile WHERE COALESCE(population, 0) > 0
ORDER BY infection_per_1000 DESC, country ASC LIMIT 10
"""

SQL_DEATH_RANKING_SQL = """
SELECT country, CAST(COALESCE(deaths, 0) AS DOUBLE) / CAST(confirmed AS DOUBLE) * 100 AS death_percentage
FROM country_latest WHERE COALESCE(confirmed, 0) > 0
ORDER BY death_percentage DESC, country ASC
"""

SQL_ROLLING_NEW_CASES_SQL = """
SELECT date, AVG(COALESCE(new_cases, 0)) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
  AS rolling_7day_avg
FROM global_daily WHERE date IS NOT NULL
"""

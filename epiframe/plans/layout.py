"""Keyed totals, enrichment joins, salting and data-layout jobs over the country panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions.cleaning import text_to_long, zero
from epiframe.operators.distribution import cached_reports, key_distribution
from epiframe.operators.joins import add_salt as _add_salt
from epiframe.operators.joins import join_small, salted_join
from epiframe.schemas import COUNTRY_DAILY
from epiframe.session import fresh_dir, zones_root
from epiframe.sources.sinks import counts_frame, write_csv, write_parquet, write_partitioned
from epiframe.sources.tables import read_csv_strings, read_table


def confirmed_by_country(country_daily: DataFrame) -> DataFrame:
    """Per exact country text, cumulative confirmed summed over all rows (blanks as 0)."""
    return country_daily.groupBy("country").agg(F.sum(zero("confirmed")).alias("total_confirmed"))


def countries_over_threshold(country_daily: DataFrame, threshold: int = 100_000) -> DataFrame:
    """Countries whose summed confirmed is strictly above ``threshold``."""
    return confirmed_by_country(country_daily).filter(F.col("total_confirmed") > F.lit(int(threshold)))


def country_record_distribution(country_daily: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` countries with the most panel rows; checks key skew before a join."""
    return key_distribution(country_daily, "country", n)


def broadcast_enrich(country_daily: DataFrame, country_profile: DataFrame) -> DataFrame:
    """Panel rows with the continent and population of the identically named profile.

    Unmatched rows are dropped; the profile side is broadcast after a size check.
    """
    dim = country_profile.select("country", "continent", "population")
    return join_small(country_daily, dim, ["country"]).select(*country_daily.columns, "continent", "population")


def salted_enrich(country_daily: DataFrame, country_profile: DataFrame, buckets: int = 8) -> DataFrame:
    """The same rows as ``broadcast_enrich`` through a shuffle join that spreads hot keys.

    For a profile too large to broadcast: each country's panel rows are spread
    over ``buckets`` tasks and the profile row is copied to each of them.
    """
    dim = country_profile.select("country", "continent", "population")
    return salted_join(country_daily, dim, "country", buckets)


def add_salt(country_daily: DataFrame, buckets: int = 5) -> DataFrame:
    """Panel rows with a deterministic ``salt`` in 0..buckets-1 and ``salted_key`` = country_salt."""
    return _add_salt(country_daily, "country", buckets)


def csv_round_trip_confirmed_by_country(spark: SparkSession, country_daily: DataFrame, scratch: str) -> DataFrame:
    """Confirmed totals computed from a headered CSV copy of the panel read back as text.

    The panel is written to ``scratch`` as CSV, read back with every column as
    a string, and ``confirmed`` is converted through a decimal number.
    """
    write_csv(country_daily, scratch)
    text = read_csv_strings(spark, scratch, multi_line=True)
    return text.groupBy("country").agg(F.sum(F.coalesce(text_to_long("confirmed"), F.lit(0))).alias("total_confirmed"))


def country_partitioned_layout(spark: SparkSession, country_daily: DataFrame, out_root: str) -> DataFrame:
    """Write the panel under ``curated/partitioned_by_country`` with one folder per country.

    Folders are named by ``country_folder``; the exact country text is in the files.
    Returns the rows stored per folder, counted from the written dataset.
    """
    path = f"{out_root}/curated/partitioned_by_country"
    write_partitioned(country_daily, path, "country")
    stored = spark.read.schema(COUNTRY_DAILY.schema).parquet(path)
    return stored.groupBy("country").agg(F.count(F.lit(1)).alias("rows"))


def cached_country_reports(spark: SparkSession, country_daily: DataFrame, out_root: str) -> DataFrame:
    """Derive the row count, record distribution and confirmed totals from one read of the panel."""
    reports = {
        "panel_rows": lambda df: df.agg(F.count(F.lit(1)).alias("rows")),
        "country_record_distribution": country_record_distribution,
        "confirmed_by_country": confirmed_by_country,
    }
    counts = cached_reports(
        country_daily.select(*COUNTRY_DAILY.column_names),
        reports,
        lambda name, df: write_parquet(df, f"{out_root}/analytics/{name}"),
    )
    return counts_frame(spark, counts, "report")


# ---- runners over a folder of outbreak tables --------------------------------


def _panel(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "country_daily")


def run_confirmed_by_country(spark: SparkSession, root: str) -> DataFrame:
    return confirmed_by_country(_panel(spark, root))


def run_countries_over_threshold(spark: SparkSession, root: str) -> DataFrame:
    return countries_over_threshold(_panel(spark, root))


def run_country_record_distribution(spark: SparkSession, root: str) -> DataFrame:
    return country_record_distribution(_panel(spark, root))


def run_broadcast_enrich(spark: SparkSession, root: str) -> DataFrame:
    return broadcast_enrich(_panel(spark, root), read_table(spark, root, "country_profile"))


def run_salted_enrich(spark: SparkSession, root: str) -> DataFrame:
    return salted_enrich(_panel(spark, root), read_table(spark, root, "country_profile"))


def run_add_salt(spark: SparkSession, root: str) -> DataFrame:
    return add_salt(_panel(spark, root))


def run_csv_round_trip_confirmed_by_country(spark: SparkSession, root: str) -> DataFrame:
    return csv_round_trip_confirmed_by_country(spark, _panel(spark, root), fresh_dir(spark, "panel-csv"))


def run_country_partitioned_layout(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return country_partitioned_layout(spark, _panel(spark, root), out_root or zones_root(spark, root))


def run_cached_country_reports(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return cached_country_reports(spark, _panel(spark, root), out_root or zones_root(spark, root))


# ---- reference SQL (DuckDB) over views named after the tables ----------------

CONFIRMED_BY_COUNTRY_SQL = """
SELECT country, CAST(SUM(COALESCE(confirmed, 0)) AS BIGINT) AS total_confirmed FROM country_daily GROUP BY country
"""

COUNTRIES_OVER_THRESHOLD_SQL = f"SELECT * FROM ({CONFIRMED_BY_COUNTRY_SQL}) t WHERE total_confirmed > 100000"

COUNTRY_RECORD_DISTRIBUTION_SQL = """
SELECT country, COUNT(*) AS record_count FROM country_daily GROUP BY country
ORDER BY record_count DESC, country ASC LIMIT 5
"""

BROADCAST_ENRICH_SQL = """
SELECT d.*, p.continent, p.population FROM country_daily d JOIN country_profile p ON d.country = p.country
"""

COUNTRY_PARTITIONED_LAYOUT_SQL = "SELECT country, COUNT(*) AS rows FROM country_daily GROUP BY country"

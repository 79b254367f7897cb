"""Per-country snapshot reports: keyed totals, snapshot comparison and name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions.cleaning import zero
from epiframe.functions.names import normal_name
from epiframe.functions.ratios import percentage
from epiframe.sources.tables import read_table


def country_measure_pairs(country_latest: DataFrame) -> DataFrame:
    """Per snapshot row, the country with its confirmed and deaths (blanks as 0); no reduction."""
    return country_latest.select("country", zero("confirmed").alias("confirmed"), zero("deaths").alias("deaths"))


def keyed_death_pct(country_latest: DataFrame) -> DataFrame:
    """Per exact country text, summed confirmed and deaths with the unrounded death percentage."""
    totals = country_latest.groupBy("country").agg(
        F.sum(zero("confirmed")).alias("confirmed"), F.sum(zero("deaths")).alias("deaths")
    )
    return totals.withColumn("death_percentage", percentage("deaths", "confirmed", zero="nonzero"))


def snapshot_disagreement(country_latest: DataFrame, country_profile: DataFrame) -> DataFrame:
    """Latest-snapshot totals against profile totals for identically named countries."""
    latest = country_latest.select(
        "country", F.col("confirmed").alias("latest_confirmed"), F.col("deaths").alias("latest_deaths")
    )
    profile = country_profile.select(
        "country", F.col("total_cases").alias("profile_cases"), F.col("total_deaths").alias("profile_deaths")
    )
    joined = latest.join(profile, ["country"], "inner")
    return joined.select(
        "country", "latest_confirmed", "profile_cases",
        (F.col("profile_cases") - F.col("latest_confirmed")).alias("cases_gap"),
        "latest_deaths", "profile_deaths",
        (F.col("profile_deaths") - F.col("latest_deaths")).alias("deaths_gap"),
    )


def match_profile_names(names: DataFrame, country_profile: DataFrame) -> DataFrame:
    """Add ``profile_name`` and ``match`` to a frame of distinct names in column ``name``.

    ``match`` is ``exact`` when a profile has the identical text, else
    ``normalized`` when a profile shares the normal form (trailing '*'
    dropped, trimmed, case folded, accents removed), else ``none``.
    ``profile_name`` is the exact profile text, or the smallest profile text
    sharing the normal form, or NULL. Only the given names and the profile
    names are normalized, so the work follows the number of distinct names.
    """
    profiles = country_profile.select(F.col("country").alias("profile")).distinct()
    by_norm = profiles.groupBy(normal_name("profile").alias("_norm")).agg(F.min("profile").alias("_norm_profile"))
    exact = profiles.select(F.col("profile").alias("name"), F.col("profile").alias("_exact_profile"))
    keyed = names.withColumn("_norm", normal_name("name"))
    joined = keyed.join(exact, ["name"], "left").join(by_norm, ["_norm"], "left")
    return joined.select(
        *names.columns,
        F.coalesce("_exact_profile", "_norm_profile").alias("profile_name"),
        F.when(F.col("_exact_profile").isNotNull(), "exact")
        .when(F.col("_norm_profile").isNotNull(), "normalized")
        .otherwise("none")
        .alias("match"),
    )


def country_name_reconciliation(
    country_daily: DataFrame, country_latest: DataFrame, country_profile: DataFrame
) -> DataFrame:
    """Match each distinct panel and snapshot name to a profile name (see ``match_profile_names``)."""
    names = (
        country_daily.select(F.lit("country_daily").alias("source"), F.col("country").alias("name"))
        .unionByName(country_latest.select(F.lit("country_latest").alias("source"), F.col("country").alias("name")))
        .distinct()
    )
    return match_profile_names(names, country_profile)


# ---- runners over a folder of outbreak tables --------------------------------


def run_country_measure_pairs(spark: SparkSession, root: str) -> DataFrame:
    return country_measure_pairs(read_table(spark, root, "country_latest"))


def run_keyed_death_pct(spark: SparkSession, root: str) -> DataFrame:
    return keyed_death_pct(read_table(spark, root, "country_latest"))


def run_snapshot_disagreement(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_disagreement(read_table(spark, root, "country_latest"), read_table(spark, root, "country_profile"))


def run_country_name_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return country_name_reconciliation(
        read_table(spark, root, "country_daily"),
        read_table(spark, root, "country_latest"),
        read_table(spark, root, "country_profile"),
    )


# ---- reference SQL (DuckDB) over views named after the tables ----------------

COUNTRY_MEASURE_PAIRS_SQL = """
SELECT country, COALESCE(confirmed, 0) AS confirmed, COALESCE(deaths, 0) AS deaths FROM country_latest
"""

KEYED_DEATH_PCT_SQL = """
SELECT country, CAST(SUM(COALESCE(confirmed, 0)) AS BIGINT) AS confirmed,
       CAST(SUM(COALESCE(deaths, 0)) AS BIGINT) AS deaths,
       CASE WHEN SUM(COALESCE(confirmed, 0)) <> 0
            THEN CAST(SUM(COALESCE(deaths, 0)) AS DOUBLE) / CAST(SUM(COALESCE(confirmed, 0)) AS DOUBLE) * 100
            ELSE 0.0 END AS death_percentage
FROM country_latest GROUP BY country
"""

SNAPSHOT_DISAGREEMENT_SQL = """
SELECT l.country, l.confirmed AS latest_confirmed, p.total_cases AS profile_cases,
       p.total_cases - l.confirmed AS cases_gap, l.deaths AS latest_deaths, p.total_deaths AS profile_deaths,
       p.total_deaths - l.deaths AS deaths_gap
FROM country_latest l JOIN country_profile p ON l.country = p.country
"""

COUNTRY_NAME_RECONCILIATION_SQL = """
WITH names AS (SELECT DISTINCT 'country_daily' AS source, country AS name FROM country_daily
               UNION SELECT DISTINCT 'country_latest', country FROM country_latest),
prof AS (SELECT DISTINCT country AS profile FROM country_profile),
norm AS (SELECT LOWER(TRIM(STRIP_ACCENTS(TRIM(RTRIM(profile, '*')))))  AS k, MIN(profile) AS p FROM prof GROUP BY 1)
SELECT n.source, n.name, COALESCE(e.profile, m.p) AS profile_name,
       CASE WHEN e.profile IS NOT NULL THEN 'exact' WHEN m.p IS NOT NULL THEN 'normalized' ELSE 'none' END AS match
FROM names n LEFT JOIN prof e ON n.name = e.profile
LEFT JOIN norm m ON LOWER(TRIM(STRIP_ACCENTS(TRIM(RTRIM(n.name, '*'))))) = m.k
"""

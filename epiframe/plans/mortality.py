"""Mortality reports: death percentages by row, date, country and continent.

Totals over the country panel sum its cumulative counts across dates as given
(case-days, not cases); ``continent_death_pct_latest`` is the variant that
counts each country once, at its latest date. Continent reports first reduce
the panel to one row per country and only then join the small per-country
result to the profile, so the raw panel never moves for the join.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions.cleaning import fill_numeric_nulls, zero
from epiframe.functions.ratios import percentage, ratio, round_half_up
from epiframe.operators.joins import join_small
from epiframe.operators.reduce import latest_per_entity
from epiframe.operators.topk import asc, desc, top_k
from epiframe.plans.aliases import rename_countries
from epiframe.plans.snapshots import match_profile_names
from epiframe.session import zones_root
from epiframe.sources.sinks import counts_frame, write_all, write_parquet
from epiframe.sources.tables import read_table


def daily_death_pct(country_daily: DataFrame) -> DataFrame:
    """Every panel row, blanks as 0, plus ``deaths / confirmed * 100`` where confirmed != 0, else 0."""
    staged = fill_numeric_nulls(country_daily)
    return staged.withColumn("death_percentage", percentage("deaths", "confirmed", zero="nonzero"))


def _death_totals(df: DataFrame, keys: list[str], pct_name: str) -> DataFrame:
    totals = df.groupBy(*keys).agg(
        F.sum(zero("deaths")).alias("total_deaths"),
        F.sum(zero("confirmed")).alias("total_confirmed"),
    )
    return totals.withColumn(
        pct_name, round_half_up(percentage("total_deaths", "total_confirmed", zero="positive"), 2)
    )


def global_daily_death_pct(country_daily: DataFrame) -> DataFrame:
    """Per date (blank dates form one row), death percentage of all panel rows of that date."""
    return _death_totals(country_daily, ["date"], "global_death_percentage")


def country_death_pct(country_daily: DataFrame) -> DataFrame:
    """Per exact country text, death percentage over all of its rows and dates."""
    return _death_totals(country_daily, ["country"], "death_percentage")


def _continent_pct(per_country: DataFrame, country_profile: DataFrame) -> DataFrame:
    continents = country_profile.select("country", "continent")
    matched = join_small(per_country, continents, ["country"])
    totals = matched.groupBy("continent").agg(
        F.sum("deaths").alias("total_deaths"), F.sum("confirmed").alias("total_confirmed")
    )
    return totals.withColumn(
        "continent_death_percentage",
        round_half_up(percentage("total_deaths", "total_confirmed", zero="positive"), 2),
    )


def continent_death_pct(
    country_daily: DataFrame, country_profile: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Per continent, death percentage over all panel rows of countries matching a profile exactly.

    Unmatched country names are dropped, unless ``aliases`` renames them (see
    ``aliases.rename_countries``); a blank continent is its own row.
    """
    per_country = country_daily.groupBy("country").agg(
        F.sum(zero("deaths")).alias("deaths"), F.sum(zero("confirmed")).alias("confirmed")
    )
    return _continent_pct(rename_countries(per_country, aliases), country_profile)


def continent_death_pct_latest(
    country_daily: DataFrame, country_profile: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """As ``continent_death_pct`` but each country counts only its latest non-blank date."""
    latest = latest_per_entity(country_daily, ["country"], ["confirmed", "deaths"])
    return _continent_pct(rename_countries(latest.select("country", "confirmed", "deaths"), aliases), country_profile)


def continent_death_pct_aliased(country_daily: DataFrame, country_profile: DataFrame) -> DataFrame:
    """As ``continent_death_pct``, after renaming panel countries to their profile match.

    A panel name without an identical profile takes the smallest profile name
    with the same normal form (trailing '*', surrounding spaces, case and
    accents ignored), so spelling variants such as ``'Brunei '`` or
    ``'Côte d'Ivoire*'`` stop dropping out of the join; names with no match
    either way are dropped. The panel is summed per name first, so only one
    row per distinct name is normalized and renamed.
    """
    per_name = country_daily.groupBy(F.col("country").alias("name")).agg(
        F.sum(zero("deaths")).alias("deaths"), F.sum(zero("confirmed")).alias("confirmed")
    )
    matched = match_profile_names(per_name, country_profile).filter(F.col("match") != "none")
    return _continent_pct(
        matched.select(F.col("profile_name").alias("country"), "deaths", "confirmed"), country_profile
    )


def highest_death_country(country_daily: DataFrame) -> DataFrame:
    """The country with the highest rounded death percentage; ties go to the smallest name."""
    return top_k(country_death_pct(country_daily), 1, [desc("death_percentage"), asc("country")])


def deaths_per_capita(country_profile: DataFrame) -> DataFrame:
    """Every profile row, blank numbers as 0, plus deaths per head rounded to 6 decimals."""
    staged = fill_numeric_nulls(country_profile)
    return staged.withColumn(
        "deaths_per_capita", round_half_up(ratio("total_deaths", "population", 1.0, zero="positive"), 6)
    )


def top_deaths_per_capita(country_profile: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` profile rows with the most deaths per head (rounded), ties by country."""
    return top_k(deaths_per_capita(country_profile), n, [desc("deaths_per_capita"), asc("country")])


def death_percentage_job(country_daily: DataFrame, country_profile: DataFrame, out_root: str) -> dict[str, int]:
    """Write the four stored mortality reports under ``<out_root>/analytics``.

    Inputs are staged first (blank counts as 0). Returns rows written per dataset.
    """
    panel = fill_numeric_nulls(country_daily)
    profile = fill_numeric_nulls(country_profile)
    reports = {
        "global_daily_death_percentage": global_daily_death_pct(panel),
        "continent_death_percentage": continent_death_pct(panel, profile),
        "highest_death_country": highest_death_country(panel),
        "top10_deaths_per_capita": top_deaths_per_capita(profile),
    }
    return write_all(
        {name: partial(write_parquet, df, f"{out_root}/analytics/{name}") for name, df in reports.items()}
    )


# ---- runners over a folder of outbreak tables --------------------------------


def run_daily_death_pct(spark: SparkSession, root: str) -> DataFrame:
    return daily_death_pct(read_table(spark, root, "country_daily"))


def run_global_daily_death_pct(spark: SparkSession, root: str) -> DataFrame:
    return global_daily_death_pct(read_table(spark, root, "country_daily"))


def run_continent_death_pct(spark: SparkSession, root: str) -> DataFrame:
    return continent_death_pct(read_table(spark, root, "country_daily"), read_table(spark, root, "country_profile"))


def run_continent_death_pct_latest(spark: SparkSession, root: str) -> DataFrame:
    return continent_death_pct_latest(
        read_table(spark, root, "country_daily"), read_table(spark, root, "country_profile")
    )


def run_continent_death_pct_aliased(spark: SparkSession, root: str) -> DataFrame:
    return continent_death_pct_aliased(
        read_table(spark, root, "country_daily"), read_table(spark, root, "country_profile")
    )


def run_country_death_pct(spark: SparkSession, root: str) -> DataFrame:
    return country_death_pct(read_table(spark, root, "country_daily"))


def run_highest_death_country(spark: SparkSession, root: str) -> DataFrame:
    return highest_death_country(read_table(spark, root, "country_daily"))


def run_deaths_per_capita(spark: SparkSession, root: str) -> DataFrame:
    return deaths_per_capita(read_table(spark, root, "country_profile"))


def run_top_deaths_per_capita(spark: SparkSession, root: str) -> DataFrame:
    return top_deaths_per_capita(read_table(spark, root, "country_profile"))


def run_death_percentage_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    counts = death_percentage_job(
        read_table(spark, root, "country_daily"),
        read_table(spark, root, "country_profile"),
        out_root or zones_root(spark, root),
    )
    return counts_frame(spark, counts, "dataset")


# ---- reference SQL (DuckDB) over views named after the tables ----------------

# Spark rounds the shortest decimal form of a double half away from zero; the
# same text cast through DECIMAL gives DuckDB the identical rounding.
def round_sql(expr: str, digits: int) -> str:
    return f"CAST(ROUND(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), {digits}) AS DOUBLE)"


CONTINENT_DEATH_PCT_SQL = f"""
WITH per_country AS (
  SELECT country, SUM(COALESCE(deaths, 0)) AS deaths, SUM(COALESCE(confirmed, 0)) AS confirmed
  FROM country_daily GROUP BY country)
SELECT p.continent, CAST(SUM(c.deaths) AS BIGINT) AS total_deaths,
       CAST(SUM(c.confirmed) AS BIGINT) AS total_confirmed,
       CASE WHEN SUM(c.confirmed) > 0
            THEN {round_sql('CAST(SUM(c.deaths) AS DOUBLE) / CAST(SUM(c.confirmed) AS DOUBLE) * 100', 2)}
            ELSE 0.0 END AS continent_death_percentage
FROM per_country c JOIN country_profile p ON c.country = p.country
GROUP BY p.continent
"""

# Normal form of a country name: trailing '*' dropped, trimmed, accents removed, case folded.
def _normal_sql(expr: str) -> str:
    return f"LOWER(TRIM(STRIP_ACCENTS(TRIM(RTRIM({expr}, '*')))))"


CONTINENT_DEATH_PCT_ALIASED_SQL = f"""
WITH per_name AS (
  SELECT country, SUM(COALESCE(deaths, 0)) AS deaths, SUM(COALESCE(confirmed, 0)) AS confirmed
  FROM country_daily GROUP BY country),
prof AS (SELECT DISTINCT country AS profile FROM country_profile),
norm AS (SELECT {_normal_sql('profile')} AS k, MIN(profile) AS p FROM prof GROUP BY 1),
renamed AS (
  SELECT COALESCE(e.profile, m.p) AS country, n.deaths, n.confirmed
  FROM per_name n LEFT JOIN prof e ON n.country = e.profile
  LEFT JOIN norm m ON {_normal_sql('n.country')} = m.k)
SELECT p.continent, CAST(SUM(c.deaths) AS BIGINT) AS total_deaths,
       CAST(SUM(c.confirmed) AS BIGINT) AS total_confirmed,
       CASE WHEN SUM(c.confirmed) > 0
            THEN {round_sql('CAST(SUM(c.deaths) AS DOUBLE) / CAST(SUM(c.confirmed) AS DOUBLE) * 100', 2)}
            ELSE 0.0 END AS continent_death_percentage
FROM renamed c JOIN country_profile p ON c.country = p.country
GROUP BY p.continent
"""

CONTINENT_DEATH_PCT_LATEST_SQL = f"""
WITH pairs AS (
  SELECT country, date, MAX(COALESCE(confirmed, 0)) AS confirmed, MAX(COALESCE(deaths, 0)) AS deaths
  FROM country_daily WHERE date IS NOT NULL GROUP BY country, date),
latest AS (
  SELECT * FROM pairs p
  WHERE date = (SELECT MAX(date) FROM pairs q WHERE q.country = p.country))
SELECT p.continent, CAST(SUM(l.deaths) AS BIGINT) AS total_deaths,
       CAST(SUM(l.confirmed) AS BIGINT) AS total_confirmed,
       CASE WHEN SUM(l.confirmed) > 0
            THEN {round_sql('CAST(SUM(l.deaths) AS DOUBLE) / CAST(SUM(l.confirmed) AS DOUBLE) * 100', 2)}
            ELSE 0.0 END AS continent_death_percentage
FROM latest l JOIN country_profile p ON l.country = p.country
GROUP BY p.continent
"""

DAILY_DEATH_PCT_SQL = """
SELECT date, country, COALESCE(confirmed, 0) AS confirmed, COALESCE(deaths, 0) AS deaths,
       COALESCE(recovered, 0) AS recovered, COALESCE(active, 0) AS active,
       COALESCE(new_cases, 0) AS new_cases, COALESCE(new_deaths, 0) AS new_deaths,
       COALESCE(new_recovered, 0) AS new_recovered, who_region,
       CASE WHEN COALESCE(confirmed, 0) <> 0
            THEN CAST(COALESCE(deaths, 0) AS DOUBLE) / CAST(confirmed AS DOUBLE) * 100
            ELSE 0.0 END AS death_percentage
FROM country_daily
"""

GLOBAL_DAILY_DEATH_PCT_SQL = f"""
SELECT date, CAST(SUM(COALESCE(deaths, 0)) AS BIGINT) AS total_deaths,
       CAST(SUM(COALESCE(confirmed, 0)) AS BIGINT) AS total_confirmed,
       CASE WHEN SUM(COALESCE(confirmed, 0)) > 0
            THEN {round_sql('CAST(SUM(COALESCE(deaths, 0)) AS DOUBLE) / CAST(SUM(COALESCE(confirmed, 0)) AS DOUBLE) * 100', 2)}
            ELSE 0.0 END AS global_death_percentage
FROM country_daily GROUP BY date
"""

COUNTRY_DEATH_PCT_SQL = f"""
SELECT country, CAST(SUM(COALESCE(deaths, 0)) AS BIGINT) AS total_deaths,
       CAST(SUM(COALESCE(confirmed, 0)) AS BIGINT) AS total_confirmed,
       CASE WHEN SUM(COALESCE(confirmed, 0)) > 0
            THEN {round_sql('CAST(SUM(COALESCE(deaths, 0)) AS DOUBLE) / CAST(SUM(COALESCE(confirmed, 0)) AS DOUBLE) * 100', 2)}
            ELSE 0.0 END AS death_percentage
FROM country_daily GROUP BY country
"""

HIGHEST_DEATH_COUNTRY_SQL = f"""
SELECT * FROM ({COUNTRY_DEATH_PCT_SQL}) t
ORDER BY death_percentage DESC NULLS LAST, country ASC LIMIT 1
"""

DEATHS_PER_CAPITA_SQL = f"""
SELECT country, continent, COALESCE(population, 0) AS population,
       COALESCE(total_cases, 0) AS total_cases, COALESCE(new_cases, 0) AS new_cases,
       COALESCE(total_deaths, 0) AS total_deaths, COALESCE(new_deaths, 0) AS new_deaths,
       COALESCE(total_recovered, 0) AS total_recovered, COALESCE(new_recovered, 0) AS new_recovered,
       COALESCE(active_cases, 0) AS active_cases, COALESCE(serious_critical, 0) AS serious_critical,
       COALESCE(total_tests, 0) AS total_tests, who_region,
       CASE WHEN COALESCE(population, 0) > 0
            THEN {round_sql('CAST(COALESCE(total_deaths, 0) AS DOUBLE) / CAST(population AS DOUBLE)', 6)}
            ELSE 0.0 END AS deaths_per_capita
FROM country_profile
"""

TOP_DEATHS_PER_CAPITA_SQL = f"""
SELECT * FROM ({DEATHS_PER_CAPITA_SQL}) t
ORDER BY deaths_per_capita DESC NULLS LAST, country ASC LIMIT 10
"""

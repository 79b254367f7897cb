"""Country panel quality and consistency reports.

These reports inspect the country-by-date panel itself: gaps in its
calendar, downward revisions of cumulative counts, reported increments that
disagree with the cumulative counts, regional daily series, and agreement
with the independent world and province feeds. Each starts by reducing the
panel to one row per country and date, then works on that reduced table with
windows partitioned by country (bounded by the number of days) or with
equi-joins of equally keyed aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators.calendar import fill_gaps, missing_dates
from epiframe.operators.joins import join_small
from epiframe.operators.reduce import largest_per_key
from epiframe.operators.windows import downward_revisions, previous
from epiframe.plans.aliases import rename_countries
from epiframe.sources.tables import read_table


def country_daily_gap_fill(country_daily: DataFrame) -> DataFrame:
    """Each country's daily series completed over its span, counts carried over missing days."""
    measures = ["confirmed", "deaths", "recovered"]
    days = largest_per_key(country_daily, ["country", "date"], measures)
    return fill_gaps(days, ["country"], measures)


def province_daily_gap_fill(province_daily: DataFrame) -> DataFrame:
    """Each province's daily series completed over its span, counts carried over missing days.

    A province is a (country, province_state) pair; rows without a province
    form their country's own series. Per pair and date the counts are the
    largest values, blank as 0.
    """
    measures = ["confirmed", "deaths", "recovered"]
    entity = ["country", "province_state"]
    days = largest_per_key(province_daily, [*entity, "date"], measures)
    return fill_gaps(days, entity, measures)


def missing_dates_report(country_daily: DataFrame) -> DataFrame:
    """Calendar dates strictly inside each country's span on which it has no row."""
    return missing_dates(country_daily, ["country"])


def cumulative_revision_report(country_daily: DataFrame) -> DataFrame:
    """Every date on which a cumulative count fell below its value on the prior non-blank date."""
    measures = ["confirmed", "deaths", "recovered"]
    days = largest_per_key(country_daily, ["country", "date"], measures, blank_as_zero=False)
    return downward_revisions(days, ["country"], measures)


def increment_consistency_report(country_daily: DataFrame) -> DataFrame:
    """Dates whose reported new cases differ from the change in cumulative confirmed."""
    days = largest_per_key(country_daily, ["country", "date"], ["confirmed", "new_cases"], blank_as_zero=False)
    with_prev = days.withColumn("previous_confirmed", previous("confirmed", ["country"], ["date"]))
    derived = with_prev.filter(
        F.col("confirmed").isNotNull() & F.col("new_cases").isNotNull() & F.col("previous_confirmed").isNotNull()
    ).withColumn("derived_new", F.col("confirmed") - F.col("previous_confirmed"))
    return derived.filter(F.col("new_cases") != F.col("derived_new")).select(
        "country", "date", "previous_confirmed", "confirmed", "new_cases", "derived_new",
        (F.col("new_cases") - F.col("derived_new")).alias("gap"),
    )


def who_region_daily_series(country_daily: DataFrame) -> DataFrame:
    """Per health region and date, cumulative and new case totals of its countries."""
    days = largest_per_key(
        country_daily, ["country", "date"], ["confirmed", "deaths", "new_cases"],
        extra=[F.min("who_region").alias("who_region")],
    )
    return days.groupBy("who_region", "date").agg(
        F.sum("confirmed").alias("confirmed"), F.sum("deaths").alias("deaths"), F.sum("new_cases").alias("new_cases")
    )


def continent_daily_series(
    country_daily: DataFrame, country_profile: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Per continent and date, totals of the countries matching a profile by exact name, or after ``aliases``."""
    days = largest_per_key(country_daily, ["country", "date"], ["confirmed", "deaths", "new_cases"])
    matched = join_small(rename_countries(days, aliases), country_profile.select("country", "continent"), ["country"])
    return matched.groupBy("continent", "date").agg(
        F.sum("confirmed").alias("confirmed"), F.sum("deaths").alias("deaths"), F.sum("new_cases").alias("new_cases")
    )


def global_vs_panel_reconciliation(global_daily: DataFrame, country_daily: DataFrame) -> DataFrame:
    """Per date, world confirmed against the summed country panel; NULL where a side is missing."""
    world = largest_per_key(global_daily, ["date"], ["confirmed"]).withColumnRenamed("confirmed", "global_confirmed")
    panel = (
        largest_per_key(country_daily, ["country", "date"], ["confirmed"])
        .groupBy("date")
        .agg(F.sum("confirmed").alias("panel_confirmed"))
    )
    joined = world.join(panel, ["date"], "full_outer")
    return joined.select(
        "date", "global_confirmed", "panel_confirmed",
        (F.col("global_confirmed") - F.col("panel_confirmed")).alias("difference"),
    )


def provinces_vs_country_reconciliation(province_daily: DataFrame, country_daily: DataFrame) -> DataFrame:
    """Country-days where the province feed's total confirmed differs from the country feed."""
    provinces = (
        largest_per_key(province_daily, ["country", "province_state", "date"], ["confirmed"])
        .groupBy("country", "date")
        .agg(F.sum("confirmed").alias("province_confirmed"))
    )
    countries = largest_per_key(country_daily, ["country", "date"], ["confirmed"]).withColumnRenamed(
        "confirmed", "country_confirmed"
    )
    joined = provinces.join(countries, ["country", "date"], "full_outer")
    out = joined.select(
        "country", "date", "province_confirmed", "country_confirmed",
        (F.col("province_confirmed") - F.col("country_confirmed")).alias("difference"),
    )
    return out.filter(
        F.col("province_confirmed").isNull() | F.col("country_confirmed").isNull() | (F.col("difference") != 0)
    )


# ---- runners over a folder of outbreak tables --------------------------------


def _panel(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "country_daily")


def run_country_daily_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    return country_daily_gap_fill(_panel(spark, root))


def run_province_daily_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    return province_daily_gap_fill(read_table(spark, root, "province_daily"))


def run_missing_dates_report(spark: SparkSession, root: str) -> DataFrame:
    return missing_dates_report(_panel(spark, root))


def run_cumulative_revision_report(spark: SparkSession, root: str) -> DataFrame:
    return cumulative_revision_report(_panel(spark, root))


def run_increment_consistency_report(spark: SparkSession, root: str) -> DataFrame:
    return increment_consistency_report(_panel(spark, root))


def run_who_region_daily_series(spark: SparkSession, root: str) -> DataFrame:
    return who_region_daily_series(_panel(spark, root))


def run_continent_daily_series(spark: SparkSession, root: str) -> DataFrame:
    return continent_daily_series(_panel(spark, root), read_table(spark, root, "country_profile"))


def run_global_vs_panel_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return global_vs_panel_reconciliation(read_table(spark, root, "global_daily"), _panel(spark, root))


def run_provinces_vs_country_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return provinces_vs_country_reconciliation(read_table(spark, root, "province_daily"), _panel(spark, root))


# ---- reference SQL (DuckDB) over views named after the tables ----------------

COUNTRY_DAILY_GAP_FILL_SQL = """
WITH d AS (SELECT country, date, MAX(COALESCE(confirmed, 0)) AS confirmed, MAX(COALESCE(deaths, 0)) AS deaths,
                  MAX(COALESCE(recovered, 0)) AS recovered
           FROM country_daily WHERE date IS NOT NULL GROUP BY country, date),
s AS (SELECT country, MIN(date) AS f, MAX(date) AS l FROM d GROUP BY country),
c AS (SELECT country, CAST(UNNEST(GENERATE_SERIES(f, l, INTERVAL 1 DAY)) AS DATE) AS date FROM s)
SELECT c.country, c.date,
       LAST_VALUE(d.confirmed IGNORE NULLS) OVER w AS confirmed,
       LAST_VALUE(d.deaths IGNORE NULLS) OVER w AS deaths,
       LAST_VALUE(d.recovered IGNORE NULLS) OVER w AS recovered,
       d.country IS NULL AS is_filled
FROM c LEFT JOIN d ON c.country = d.country AND c.date = d.date
WINDOW w AS (PARTITION BY c.country ORDER BY c.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PROVINCE_DAILY_GAP_FILL_SQL = """
WITH d AS (SELECT country, province_state, date, MAX(COALESCE(confirmed, 0)) AS confirmed,
                  MAX(COALESCE(deaths, 0)) AS deaths, MAX(COALESCE(recovered, 0)) AS recovered
           FROM province_daily WHERE date IS NOT NULL GROUP BY country, province_state, date),
s AS (SELECT country, province_state, MIN(date) AS f, MAX(date) AS l FROM d GROUP BY country, province_state),
c AS (SELECT country, province_state, CAST(UNNEST(GENERATE_SERIES(f, l, INTERVAL 1 DAY)) AS DATE) AS date FROM s)
SELECT c.country, c.province_state, c.date,
       LAST_VALUE(d.confirmed IGNORE NULLS) OVER w AS confirmed,
       LAST_VALUE(d.deaths IGNORE NULLS) OVER w AS deaths,
       LAST_VALUE(d.recovered IGNORE NULLS) OVER w AS recovered,
       d.date IS NULL AS is_filled
FROM c LEFT JOIN d ON c.country IS NOT DISTINCT FROM d.country
                 AND c.province_state IS NOT DISTINCT FROM d.province_state AND c.date = d.date
WINDOW w AS (PARTITION BY c.country, c.province_state ORDER BY c.date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

MISSING_DATES_REPORT_SQL = """
WITH d AS (SELECT DISTINCT country, date FROM country_daily WHERE date IS NOT NULL),
s AS (SELECT country, MIN(date) AS f, MAX(date) AS l FROM d GROUP BY country),
c AS (SELECT country, CAST(UNNEST(GENERATE_SERIES(f, l, INTERVAL 1 DAY)) AS DATE) AS date FROM s)
SELECT c.country, c.date FROM c LEFT JOIN d ON c.country = d.country AND c.date = d.date WHERE d.date IS NULL
"""

CUMULATIVE_REVISION_REPORT_SQL = """
WITH d AS (SELECT country, date, MAX(confirmed) AS confirmed, MAX(deaths) AS deaths, MAX(recovered) AS recovered
           FROM country_daily WHERE date IS NOT NULL GROUP BY country, date),
l AS (SELECT country, date, 'confirmed' AS measure, confirmed AS value FROM d WHERE confirmed IS NOT NULL
      UNION ALL SELECT country, date, 'deaths', deaths FROM d WHERE deaths IS NOT NULL
      UNION ALL SELECT country, date, 'recovered', recovered FROM d WHERE recovered IS NOT NULL),
p AS (SELECT *, LAG(value) OVER (PARTITION BY country, measure ORDER BY date) AS previous_value FROM l)
SELECT country, date, measure, previous_value, value, previous_value - value AS "drop"
FROM p WHERE value < previous_value
"""

INCREMENT_CONSISTENCY_REPORT_SQL = """
WITH d AS (SELECT country, date, MAX(confirmed) AS confirmed, MAX(new_cases) AS new_cases
           FROM country_daily WHERE date IS NOT NULL GROUP BY country, date),
p AS (SELECT *, LAG(confirmed) OVER (PARTITION BY country ORDER BY date) AS previous_confirmed FROM d)
SELECT country, date, previous_confirmed, confirmed, new_cases, confirmed - previous_confirmed AS derived_new,
       new_cases - (confirmed - previous_confirmed) AS gap
FROM p WHERE confirmed IS NOT NULL AND new_cases IS NOT NULL AND previous_confirmed IS NOT NULL
  AND new_cases <> confirmed - previous_confirmed
"""

WHO_REGION_DAILY_SERIES_SQL = """
WITH d AS (SELECT country, date, MAX(COALESCE(confirmed, 0)) AS confirmed, MAX(COALESCE(deaths, 0)) AS deaths,
                  MAX(COALESCE(new_cases, 0)) AS new_cases, MIN(who_region) AS who_region
           FROM country_daily WHERE date IS NOT NULL GROUP BY country, date)
SELECT who_region, date, CAST(SUM(confirmed) AS BIGINT) AS confirmed, CAST(SUM(deaths) AS BIGINT) AS deaths,
       CAST(SUM(new_cases) AS BIGINT) AS new_cases
FROM d GROUP BY who_region, date
"""

CONTINENT_DAILY_SERIES_SQL = """
WITH d AS (SELECT country, date, MAX(COALESCE(confirmed, 0)) AS confirmed, MAX(COALESCE(deaths, 0)) AS deaths,
                  MAX(COALESCE(new_cases, 0)) AS new_cases
           FROM country_daily WHERE date IS NOT NULL GROUP BY country, date)
SELECT p.continent, d.date, CAST(SUM(d.confirmed) AS BIGINT) AS confirmed, CAST(SUM(d.deaths) AS BIGINT) AS deaths,
       CAST(SUM(d.new_cases) AS BIGINT) AS new_cases
FROM d JOIN country_profile p ON d.country = p.country GROUP BY p.continent, d.date
"""

GLOBAL_VS_PANEL_RECONCILIATION_SQL = """
WITH g AS (SELECT date, MAX(COALESCE(confirmed, 0)) AS global_confirmed FROM global_daily
           WHERE date IS NOT NULL GROUP BY date),
d AS (SELECT country, date, MAX(COALESCE(confirmed, 0)) AS confirmed FROM country_daily
      WHERE date IS NOT NULL GROUP BY country, date),
p AS (SELECT date, CAST(SUM(confirmed) AS BIGINT) AS panel_confirmed FROM d GROUP BY date)
SELECT COALESCE(g.date, p.date) AS date, g.global_confirmed, p.panel_confirmed,
       g.global_confirmed - p.panel_confirmed AS difference
FROM g FULL OUTER JOIN p ON g.date = p.date
"""

PROVINCES_VS_COUNTRY_RECONCILIATION_SQL = """
WITH pr AS (SELECT country, province_state, date, MAX(COALESCE(confirmed, 0)) AS confirmed FROM province_daily
            WHERE date IS NOT NULL GROUP BY country, province_state, date),
p AS (SELECT country, date, CAST(SUM(confirmed) AS BIGINT) AS province_confirmed FROM pr GROUP BY country, date),
c AS (SELECT country, date, MAX(COALESCE(confirmed, 0)) AS country_confirmed FROM country_daily
      WHERE date IS NOT NULL GROUP BY country, date)
SELECT COALESCE(p.country, c.country) AS country, COALESCE(p.date, c.date) AS date,
       p.province_confirmed, c.country_confirmed, p.province_confirmed - c.country_confirmed AS difference
FROM p FULL OUTER JOIN c ON p.country = c.country AND p.date = c.date
WHERE p.province_confirmed IS NULL OR c.country_confirmed IS NULL OR p.province_confirmed <> c.country_confirmed
"""

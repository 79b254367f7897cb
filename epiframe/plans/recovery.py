"""Recovery reports over the country panel.

Apart from the row-level percentage, every report first reduces the panel to
one row per country and date (the largest count among repeats and
revisions). The per-country windows then work on at most one row per calendar
day, and the rolling mean, growth and peak flag of ``recovery_report_job``
share a single shuffle by country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions.cleaning import zero
from epiframe.functions.ratios import percentage
from epiframe.operators.reduce import largest_per_key
from epiframe.operators.topk import asc, desc, top_k
from epiframe.operators.windows import partition_max, previous, rolling_mean, with_difference
from epiframe.sources.tables import read_table

_BY_COUNTRY = ["country"]
_BY_DATE = ["date"]


def recovery_pct(country_daily: DataFrame) -> DataFrame:
    """Every panel row: recovered share of confirmed, in percent, where confirmed > 0, else 0."""
    staged = country_daily.select("country", "date", zero("confirmed").alias("confirmed"), zero("recovered").alias("recovered"))
    return staged.withColumn("recovery_percentage", percentage("recovered", "confirmed", zero="positive"))


def country_days(country_daily: DataFrame, measures: list[str]) -> DataFrame:
    """One row per (country, date) with non-blank date; each measure its largest value, blank as 0."""
    return largest_per_key(country_daily, ["country", "date"], measures)


def rolling_recovery_avg(country_daily: DataFrame, rows: int = 7) -> DataFrame:
    """Per country and date, the mean of cumulative recovered over this and up to six prior rows."""
    days = country_days(country_daily, ["recovered"])
    return days.withColumn(
        "rolling_7day_recovery_avg", rolling_mean("recovered", _BY_COUNTRY, _BY_DATE, rows)
    )


def recovery_growth(country_daily: DataFrame) -> DataFrame:
    """Per country and date, the change in cumulative recovered since the prior reported date."""
    days = country_days(country_daily, ["recovered"])
    return with_difference(days, "recovered", _BY_COUNTRY, _BY_DATE, "previous_recovered", "recovery_growth")


def fastest_recovery_growth(country_daily: DataFrame) -> DataFrame:
    """The country-day with the largest rise in recovered; ties by country then date."""
    growth = recovery_growth(country_daily).filter(F.col("recovery_growth").isNotNull())
    return top_k(growth, 1, [desc("recovery_growth"), asc("country"), asc("date")])


def _peak_days(country_daily: DataFrame, measure: str) -> DataFrame:
    days = country_days(country_daily, [measure])
    flagged = days.withColumn("_peak", partition_max(measure, _BY_COUNTRY))
    return flagged.filter(F.col(measure) == F.col("_peak")).select("country", "date", measure)


def peak_recovery_days(country_daily: DataFrame) -> DataFrame:
    """Every (country, date) whose cumulative recovered equals the country's maximum; ties kept."""
    return _peak_days(country_daily, "recovered")


def peak_new_recovered_days(country_daily: DataFrame) -> DataFrame:
    """Every (country, date) whose reported new recoveries equal the country's maximum; ties kept."""
    return _peak_days(country_daily, "new_recovered")


def recovery_report(country_daily: DataFrame, rows: int = 7) -> DataFrame:
    """Percentage, rolling mean, growth and peak flag per country and date, in one pass."""
    days = country_days(country_daily, ["confirmed", "recovered"])
    report = days.select(
        "country",
        "date",
        "confirmed",
        "recovered",
        percentage("recovered", "confirmed", zero="positive").alias("recovery_percentage"),
        rolling_mean("recovered", _BY_COUNTRY, _BY_DATE, rows).alias("rolling_7day_recovery_avg"),
        previous("recovered", _BY_COUNTRY, _BY_DATE).alias("previous_recovered"),
        (F.col("recovered") == partition_max("recovered", _BY_COUNTRY)).alias("is_peak"),
    )
    return report.select(
        "country", "date", "confirmed", "recovered", "recovery_percentage",
        "rolling_7day_recovery_avg", "previous_recovered",
        (F.col("recovered") - F.col("previous_recovered")).alias("recovery_growth"),
        "is_peak",
    )


# ---- runners over a folder of outbreak tables --------------------------------


def run_recovery_pct(spark: SparkSession, root: str) -> DataFrame:
    return recovery_pct(read_table(spark, root, "country_daily"))


def run_rolling_recovery_avg(spark: SparkSession, root: str) -> DataFrame:
    return rolling_recovery_avg(read_table(spark, root, "country_daily"))


def run_recovery_growth(spark: SparkSession, root: str) -> DataFrame:
    return recovery_growth(read_table(spark, root, "country_daily"))


def run_fastest_recovery_growth(spark: SparkSession, root: str) -> DataFrame:
    return fastest_recovery_growth(read_table(spark, root, "country_daily"))


def run_peak_recovery_days(spark: SparkSession, root: str) -> DataFrame:
    return peak_recovery_days(read_table(spark, root, "country_daily"))


def run_peak_new_recovered_days(spark: SparkSession, root: str) -> DataFrame:
    return peak_new_recovered_days(read_table(spark, root, "country_daily"))


def run_recovery_report_job(spark: SparkSession, root: str) -> DataFrame:
    return recovery_report(read_table(spark, root, "country_daily"))


# ---- reference SQL (DuckDB) over views named after the tables ----------------

_DAYS_SQL = """
SELECT country, date, MAX(COALESCE(confirmed, 0)) AS confirmed, MAX(COALESCE(recovered, 0)) AS recovered,
       MAX(COALESCE(new_recovered, 0)) AS new_recovered
FROM country_daily WHERE date IS NOT NULL GROUP BY country, date
"""

RECOVERY_PCT_SQL = """
SELECT country, date, COALESCE(confirmed, 0) AS confirmed, COALESCE(recovered, 0) AS recovered,
       CASE WHEN COALESCE(confirmed, 0) > 0
            THEN CAST(COALESCE(recovered, 0) AS DOUBLE) / CAST(confirmed AS DOUBLE) * 100 ELSE 0.0 END
         AS recovery_percentage
FROM country_daily
"""

ROLLING_RECOVERY_AVG_SQL = f"""
SELECT country, date, recovered,
       AVG(recovered) OVER (PARTITION BY country ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
         AS rolling_7day_recovery_avg
FROM ({_DAYS_SQL}) d
"""

RECOVERY_GROWTH_SQL = f"""
SELECT country, date, recovered,
       LAG(recovered) OVER (PARTITION BY country ORDER BY date) AS previous_recovered,
       recovered - LAG(recovered) OVER (PARTITION BY country ORDER BY date) AS recovery_growth
FROM ({_DAYS_SQL}) d
"""

FASTEST_RECOVERY_GROWTH_SQL = f"""
SELECT * FROM ({RECOVERY_GROWTH_SQL}) g WHERE recovery_growth IS NOT NULL
ORDER BY recovery_growth DESC, country ASC, date ASC LIMIT 1
"""

PEAK_RECOVERY_DAYS_SQL = f"""
SELECT country, date, recovered FROM (
  SELECT *, MAX(recovered) OVER (PARTITION BY country) AS peak FROM ({_DAYS_SQL}) d) t
WHERE recovered = peak
"""

PEAK_NEW_RECOVERED_DAYS_SQL = f"""
SELECT country, date, new_recovered FROM (
  SELECT *, MAX(new_recovered) OVER (PARTITION BY country) AS peak FROM ({_DAYS_SQL}) d) t
WHERE new_recovered = peak
"""

RECOVERY_REPORT_SQL = f"""
SELECT country, date, confirmed, recovered,
       CASE WHEN confirmed > 0 THEN CAST(recovered AS DOUBLE) / CAST(confirmed AS DOUBLE) * 100 ELSE 0.0 END
         AS recovery_percentage,
       AVG(recovered) OVER (PARTITION BY country ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
         AS rolling_7day_recovery_avg,
       LAG(recovered) OVER (PARTITION BY country ORDER BY date) AS previous_recovered,
       recovered - LAG(recovered) OVER (PARTITION BY country ORDER BY date) AS recovery_growth,
       recovered = MAX(recovered) OVER (PARTITION BY country) AS is_peak
FROM ({_DAYS_SQL}) d
"""

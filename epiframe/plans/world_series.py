"""Reports over the world daily series and per-country daily series.

The world series has one row per calendar day (plus rare repeats), so its
month-over-month window runs on a handful of monthly rows. Statistics over the
whole series enter row-level filters as scalar subqueries, computed once by a
separate aggregate job; nothing is collected into Python and fed back.
Per-country statistics are aggregated with partial aggregation, checked for
size and broadcast to the rows, so the panel itself is never shuffled by a
possibly hot country key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions.cleaning import zero
from epiframe.functions.ratios import growth_pct
from epiframe.operators.joins import join_small
from epiframe.operators.reduce import largest_per_key
from epiframe.operators.topk import asc, desc, top_k
from epiframe.operators.windows import previous
from epiframe.sources.tables import read_table


def avg_new_cases(global_daily: DataFrame) -> DataFrame:
    """Mean reported daily new cases over every row (repeats counted, blanks as 0)."""
    return global_daily.agg(F.avg(zero("new_cases")).cast("double").alias("global_avg_new_cases"))


def new_case_stats(global_daily: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of reported daily new cases; one row."""
    return global_daily.agg(
        F.avg(zero("new_cases")).cast("double").alias("mean_cases"),
        F.stddev_samp(zero("new_cases")).cast("double").alias("std_cases"),
    )


def spike_days(global_daily: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Rows whose new cases lie more than ``threshold`` sample deviations above the mean.

    One-sided and strict; empty when the deviation is 0 or undefined.
    """
    stats = new_case_stats(global_daily)
    mean = stats.select("mean_cases").scalar()
    std = stats.select("std_cases").scalar()
    rows = global_daily.select("date", zero("new_cases").alias("new_cases"))
    scored = rows.withColumn(
        "z_score", F.when(std != 0, F.try_divide(F.col("new_cases") - mean, std))
    )
    return scored.filter(F.col("z_score") > F.lit(float(threshold)))


def peak_death_date(global_daily: DataFrame) -> DataFrame:
    """The row with the most new deaths (blank as 0); ties to the earliest date, blank date last."""
    rows = global_daily.select("date", zero("new_deaths").alias("new_deaths"))
    return top_k(rows, 1, [desc("new_deaths"), asc("date")])


def monthly_deaths(global_daily: DataFrame) -> DataFrame:
    """New deaths per calendar month (a blank date forms one row), in time order."""
    monthly = global_daily.groupBy(
        F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.sum(zero("new_deaths")).alias("monthly_deaths"))
    return monthly.orderBy(asc("year"), asc("month"))


def mom_death_growth(global_daily: DataFrame) -> DataFrame:
    """Monthly deaths with the percentage change from the preceding present month."""
    monthly = monthly_deaths(global_daily).filter(F.col("year").isNotNull() & F.col("month").isNotNull())
    return monthly.withColumn(
        "mom_growth_rate", growth_pct("monthly_deaths", previous("monthly_deaths", [], ["year", "month"]))
    ).orderBy("year", "month")


def country_spike_days(country_daily: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Per country, rows whose new cases exceed the country's mean by more than ``threshold`` deviations.

    Rows with a blank date are dropped and repeats count. Per-country mean and
    deviation come from one partial aggregate; that small table is checked
    for size and broadcast back to the rows.
    """
    rows = country_daily.filter(F.col("date").isNotNull()).select(
        "country", "date", zero("new_cases").alias("new_cases")
    )
    stats = rows.groupBy("country").agg(
        F.avg("new_cases").alias("_mean"), F.stddev_samp("new_cases").alias("_std")
    ).filter((F.col("_std") != 0) & F.col("_std").isNotNull())
    scored = join_small(rows, stats, ["country"], derived=True).withColumn(
        "z_score", F.try_divide(F.col("new_cases") - F.col("_mean"), F.col("_std"))
    )
    return scored.filter(F.col("z_score") > F.lit(float(threshold))).select("country", "date", "new_cases", "z_score")


def country_monthly_deaths_growth(country_daily: DataFrame) -> DataFrame:
    """Per country and month, new deaths and their change from the country's preceding month."""
    days = largest_per_key(country_daily, ["country", "date"], ["new_deaths"])
    monthly = days.groupBy(
        "country", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.sum("new_deaths").alias("monthly_deaths"))
    return monthly.withColumn(
        "mom_growth_rate", growth_pct("monthly_deaths", previous("monthly_deaths", ["country"], ["year", "month"]))
    )


# ---- runners over a folder of outbreak tables --------------------------------


def run_avg_new_cases(spark: SparkSession, root: str) -> DataFrame:
    return avg_new_cases(read_table(spark, root, "global_daily"))


def run_new_case_stats(spark: SparkSession, root: str) -> DataFrame:
    return new_case_stats(read_table(spark, root, "global_daily"))


def run_spike_days(spark: SparkSession, root: str) -> DataFrame:
    return spike_days(read_table(spark, root, "global_daily"))


def run_peak_death_date(spark: SparkSession, root: str) -> DataFrame:
    return peak_death_date(read_table(spark, root, "global_daily"))


def run_monthly_deaths(spark: SparkSession, root: str) -> DataFrame:
    return monthly_deaths(read_table(spark, root, "global_daily"))


def run_mom_death_growth(spark: SparkSession, root: str) -> DataFrame:
    return mom_death_growth(read_table(spark, root, "global_daily"))


def run_country_spike_days(spark: SparkSession, root: str) -> DataFrame:
    return country_spike_days(read_table(spark, root, "country_daily"))


def run_country_monthly_deaths_growth(spark: SparkSession, root: str) -> DataFrame:
    return country_monthly_deaths_growth(read_table(spark, root, "country_daily"))


# ---- reference SQL (DuckDB) over views named after the tables ----------------

AVG_NEW_CASES_SQL = "SELECT AVG(COALESCE(new_cases, 0)) AS global_avg_new_cases FROM global_daily"

NEW_CASE_STATS_SQL = """
SELECT AVG(COALESCE(new_cases, 0)) AS mean_cases, STDDEV_SAMP(COALESCE(new_cases, 0)) AS std_cases
FROM global_daily
"""

SPIKE_DAYS_SQL = f"""
WITH s AS ({NEW_CASE_STATS_SQL}),
z AS (SELECT date, COALESCE(new_cases, 0) AS new_cases,
             CASE WHEN s.std_cases <> 0 THEN (COALESCE(new_cases, 0) - s.mean_cases) / s.std_cases END AS z_score
      FROM global_daily, s)
SELECT * FROM z WHERE z_score > 2
"""

PEAK_DEATH_DATE_SQL = """
SELECT date, COALESCE(new_deaths, 0) AS new_deaths FROM global_daily
ORDER BY COALESCE(new_deaths, 0) DESC, date ASC NULLS LAST LIMIT 1
"""

MONTHLY_DEATHS_SQL = """
SELECT CAST(YEAR(date) AS INTEGER) AS year, CAST(MONTH(date) AS INTEGER) AS month,
       CAST(SUM(COALESCE(new_deaths, 0)) AS BIGINT) AS monthly_deaths
FROM global_daily GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

MOM_DEATH_GROWTH_SQL = f"""
SELECT year, month, monthly_deaths,
       CASE WHEN LAG(monthly_deaths) OVER w <> 0
            THEN CAST(monthly_deaths - LAG(monthly_deaths) OVER w AS DOUBLE) / CAST(LAG(monthly_deaths) OVER w AS DOUBLE) * 100
       END AS mom_growth_rate
FROM ({MONTHLY_DEATHS_SQL}) m WHERE year IS NOT NULL AND month IS NOT NULL
WINDOW w AS (ORDER BY year, month)
ORDER BY year, month
"""

COUNTRY_SPIKE_DAYS_SQL = """
WITH r AS (SELECT country, date, COALESCE(new_cases, 0) AS new_cases FROM country_daily WHERE date IS NOT NULL),
s AS (SELECT country, AVG(new_cases) AS m, STDDEV_SAMP(new_cases) AS sd FROM r GROUP BY country)
SELECT r.country, r.date, r.new_cases, (r.new_cases - s.m) / s.sd AS z_score
FROM r JOIN s ON r.country = s.country
WHERE s.sd <> 0 AND (r.new_cases - s.m) / s.sd > 2
"""

COUNTRY_MONTHLY_DEATHS_GROWTH_SQL = """
WITH d AS (SELECT country, date, MAX(COALESCE(new_deaths, 0)) AS new_deaths
           FROM country_daily WHERE date IS NOT NULL GROUP BY country, date),
m AS (SELECT country, CAST(YEAR(date) AS INTEGER) AS year, CAST(MONTH(date) AS INTEGER) AS month,
             CAST(SUM(new_deaths) AS BIGINT) AS monthly_deaths FROM d GROUP BY 1, 2, 3)
SELECT country, year, month, monthly_deaths,
       CASE WHEN LAG(monthly_deaths) OVER w <> 0
            THEN CAST(monthly_deaths - LAG(monthly_deaths) OVER w AS DOUBLE) / CAST(LAG(monthly_deaths) OVER w AS DOUBLE) * 100
       END AS mom_growth_rate
FROM m WINDOW w AS (PARTITION BY country ORDER BY year, month)
"""

"""How outbreaks developed and compare between countries: incidence, waves, stages, lags and rankings.

All reports but ``testing_coverage`` start from the panel reduced to one row per
country and date. Windows then run per country over calendar days, so a gap in
the dates never stretches a week, and hold no more rows than the calendar has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.functions.ratios import percentage, per_thousand, ratio
from epiframe.operators.joins import join_small
from epiframe.operators.reduce import largest_per_key
from epiframe.plans.snapshots import match_profile_names
from epiframe.sources.tables import read_table

def _per_country():
    return Window.partitionBy("country")


def _days_ago(first: int, last: int):
    """The rows of the same country dated from ``first`` to ``last`` days ago."""
    return _per_country().orderBy(F.unix_date("date")).rangeBetween(-first, -last)


def _weekly_cases(country_daily: DataFrame) -> DataFrame:
    days = largest_per_key(country_daily, ["country", "date"], ["new_cases"])
    return days.withColumn("cases_7d", F.sum("new_cases").over(_days_ago(6, 0)))


def country_incidence_per_100k(country_daily: DataFrame, country_profile: DataFrame) -> DataFrame:
    """Reported new cases of the last seven days per 100,000 inhabitants, per country and date.

    Panel names find their profile also where case, accents or outer spaces
    differ. Without a known population above 0 the incidence is NULL.
    """
    names = country_daily.select(F.col("country").alias("name")).distinct()
    people = country_profile.groupBy(F.col("country").alias("profile_name")).agg(F.max("population").alias("population"))
    matched = match_profile_names(names, country_profile).join(people, "profile_name", "left")
    populations = matched.select(F.col("name").alias("country"), "population")
    joined = join_small(_weekly_cases(country_daily), populations, ["country"], "left", derived=True)
    return joined.select(
        "country", "date", "cases_7d", "population", ratio("cases_7d", "population", 100_000.0).alias("incidence")
    )


def country_waves(country_daily: DataFrame, peak_share: int = 5, max_gap_days: int = 14) -> DataFrame:
    """Each country's outbreak split into waves, with their dates, peak and size.

    A date is high when its seven-day cases reach ``1 / peak_share`` of the
    country's largest. High dates at most ``max_gap_days`` apart form one wave.
    """
    by_date = _per_country().orderBy("date")
    high = (
        _weekly_cases(country_daily)
        .withColumn("_top", F.max("cases_7d").over(_per_country()))
        .withColumn("_total", F.sum("new_cases").over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
        .where((F.col("cases_7d") > 0) & (F.col("cases_7d") * peak_share >= F.col("_top")))
    )
    gap = F.date_diff("date", F.lag("date").over(by_date))
    starts = high.withColumn("_starts", F.when(gap <= max_gap_days, 0).otherwise(1))
    waves = starts.withColumn("wave", F.sum("_starts").over(by_date).cast("int"))
    peak = F.max(F.struct("cases_7d", (-F.unix_date("date")).alias("earliest"), "date"))
    return (
        waves.groupBy("country", "wave")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            peak.alias("_peak"),
            (F.max_by("_total", "date") - F.min_by(F.col("_total") - F.col("new_cases"), "date")).alias("total_new_cases"),
        )
        .select(
            "country", "wave", "start_date", "end_date", F.col("_peak.date").alias("peak_date"),
            F.col("_peak.cases_7d").alias("peak_cases_7d"), "total_new_cases",
        )
    )


def outbreak_stage_curves(country_daily: DataFrame, start_cases: int = 100) -> DataFrame:
    """Confirmed cases and doubling time by days since a country's ``start_cases``-th confirmed case.

    The doubling time follows from the growth over exactly seven days; it is
    NULL where that is unknown or the count didn't grow.
    """
    days = largest_per_key(country_daily, ["country", "date"], ["confirmed"], blank_as_zero=False)
    grown = F.when(F.col("_earlier") > 0, F.col("confirmed") / F.col("_earlier"))
    return (
        days.where("confirmed IS NOT NULL")
        .withColumn("_start", F.min(F.when(F.col("confirmed") >= start_cases, F.col("date"))).over(_per_country()))
        .withColumn("_earlier", F.max("confirmed").over(_days_ago(7, 7)))
        .where("date >= _start")
        .select(
            "country", F.date_diff("date", "_start").alias("day"), "date", "confirmed",
            F.when(grown > 1, 7 * F.log(F.lit(2.0)) / F.log(grown)).alias("doubling_days"),
        )
    )


def case_death_lag(country_daily: DataFrame, max_lag: int = 28) -> DataFrame:
    """Correlation of reported cases with the deaths 0 to ``max_lag`` days later, per country.

    ``is_best`` marks the shortest lag that reaches the country's highest
    correlation. The correlation is NULL for fewer than two pairs of dates or a
    constant side.
    """
    days = largest_per_key(country_daily, ["country", "date"], ["new_cases", "new_deaths"])
    earlier = [
        F.struct(F.lit(lag).alias("lag"), F.max("new_cases").over(_days_ago(lag, lag)).alias("cases"))
        for lag in range(max_lag + 1)
    ]
    by_lag = days.withColumn("_lags", F.array(*earlier)).select("country", "new_deaths", F.explode("_lags").alias("_p"))
    pairs = by_lag.select(
        "country", "_p.lag", "_p.cases", F.when(F.col("_p.cases").isNotNull(), F.col("new_deaths")).alias("deaths")
    )
    varies = (F.min("cases") < F.max("cases")) & (F.min("deaths") < F.max("deaths"))
    # Not corr(), which fails on a constant side in ANSI mode.
    correlation = ratio(F.covar_pop("cases", "deaths"), F.stddev_pop("cases") * F.stddev_pop("deaths"))
    lags = pairs.groupBy("country", "lag").agg(
        F.count("cases").alias("pairs"), F.when(varies, correlation).alias("correlation")
    )
    near_top = F.col("correlation") >= F.max("correlation").over(_per_country()) - 1e-9
    best = F.min(F.when(F.col("_near_top"), F.col("lag"))).over(_per_country())
    return lags.withColumn("_near_top", near_top).select(
        "country", "lag", "pairs", "correlation", F.coalesce(F.col("lag") == best, F.lit(False)).alias("is_best")
    )


def region_country_month_rollup(country_daily: DataFrame) -> DataFrame:
    """Monthly new cases and deaths of countries, health regions and the world, with totals over all months."""
    days = largest_per_key(
        country_daily, ["country", "date"], ["new_cases", "new_deaths"], extra=[F.min("who_region").alias("_region")]
    )
    months = days.groupBy("country", F.trunc("date", "month").alias("month_start")).agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"), F.min("_region").alias("_region")
    )
    region, country, month = F.col("who_region"), F.col("country"), F.col("month_start")
    members = [[region, country], [region], []]
    totals = (
        months.withColumn("who_region", F.min("_region").over(_per_country()))
        .groupingSets([s for m in members for s in (m + [month], m)], region, country, month)
        .agg(
            F.when(F.grouping("country") == 0, "country").when(F.grouping("who_region") == 0, "region")
            .otherwise("world").alias("level"),
            F.sum("new_cases").alias("new_cases"),
            F.sum("new_deaths").alias("new_deaths"),
        )
    )
    return totals.select("level", "who_region", "country", "month_start", "new_cases", "new_deaths")


def weekly_country_league(country_daily: DataFrame) -> DataFrame:
    """Countries ranked by new cases per week, with the places gained since the week before."""
    days = largest_per_key(country_daily, ["country", "date"], ["new_cases"])
    weeks = days.groupBy(F.trunc("date", "week").alias("week_start"), "country").agg(
        F.sum("new_cases").alias("weekly_new_cases")
    )
    rank = F.rank().over(Window.partitionBy("week_start").orderBy(F.desc("weekly_new_cases")))
    week_before = _per_country().orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    ranked = weeks.withColumn("rank", rank).withColumn("previous_rank", F.max("rank").over(week_before))
    return ranked.withColumn("places_gained", F.col("previous_rank") - F.col("rank"))


def testing_coverage(country_profile: DataFrame) -> DataFrame:
    """Tests per thousand inhabitants, share of positive tests and rank within the continent.

    An unknown number of tests stays unknown: its ratios and rank are NULL.
    """
    per_1000 = per_thousand("total_tests", "population")
    rank = F.rank().over(Window.partitionBy("continent").orderBy(F.desc_nulls_last("tests_per_1000")))
    return country_profile.select(
        "country", "continent", per_1000.alias("tests_per_1000"),
        percentage("total_cases", "total_tests", zero="null").alias("positive_pct"),
    ).withColumn("continent_rank", F.when(F.col("tests_per_1000").isNotNull(), rank))


# ---- runners over a folder of outbreak tables --------------------------------


def run_country_incidence_per_100k(spark: SparkSession, root: str) -> DataFrame:
    return country_incidence_per_100k(
        read_table(spark, root, "country_daily"), read_table(spark, root, "country_profile")
    )


def run_country_waves(spark: SparkSession, root: str) -> DataFrame:
    return country_waves(read_table(spark, root, "country_daily"))


def run_outbreak_stage_curves(spark: SparkSession, root: str) -> DataFrame:
    return outbreak_stage_curves(read_table(spark, root, "country_daily"))


def run_case_death_lag(spark: SparkSession, root: str) -> DataFrame:
    return case_death_lag(read_table(spark, root, "country_daily"))


def run_region_country_month_rollup(spark: SparkSession, root: str) -> DataFrame:
    return region_country_month_rollup(read_table(spark, root, "country_daily"))


def run_weekly_country_league(spark: SparkSession, root: str) -> DataFrame:
    return weekly_country_league(read_table(spark, root, "country_daily"))


def run_testing_coverage(spark: SparkSession, root: str) -> DataFrame:
    return testing_coverage(read_table(spark, root, "country_profile"))


# ---- reference SQL (DuckDB) over views named after the tables ----------------

_DAYS = """days AS (
    SELECT country, date, MAX(COALESCE(new_cases, 0)) AS new_cases, MAX(COALESCE(new_deaths, 0)) AS new_deaths,
           MAX(confirmed) AS confirmed, MIN(who_region) AS region
    FROM country_daily WHERE date IS NOT NULL GROUP BY country, date)"""

OUTBREAK_STAGE_CURVES_SQL = f"""
WITH {_DAYS}, starts AS (SELECT country, MIN(date) AS start FROM days WHERE confirmed >= 100 GROUP BY country)
SELECT d.country, CAST(d.date - s.start AS INTEGER) AS day, d.date, d.confirmed,
       CASE WHEN e.confirmed > 0 AND d.confirmed > e.confirmed
            THEN 7 * LN(2) / LN(d.confirmed / e.confirmed) END AS doubling_days
FROM days d JOIN starts s ON d.country = s.country AND d.date >= s.start
LEFT JOIN days e ON e.country = d.country AND e.date = d.date - 7
WHERE d.confirmed IS NOT NULL
"""

REGION_COUNTRY_MONTH_ROLLUP_SQL = f"""
WITH {_DAYS}, regions AS (SELECT country, MIN(region) AS who_region FROM days GROUP BY country),
rows AS (SELECT r.who_region, d.country, CAST(DATE_TRUNC('month', d.date) AS DATE) AS month_start, new_cases, new_deaths
         FROM days d JOIN regions r ON d.country = r.country),
spans AS (SELECT * FROM rows UNION ALL SELECT * REPLACE (CAST(NULL AS DATE) AS month_start) FROM rows)
SELECT 'country' AS level, who_region, country, month_start,
       CAST(SUM(new_cases) AS BIGINT) AS new_cases, CAST(SUM(new_deaths) AS BIGINT) AS new_deaths
FROM spans GROUP BY who_region, country, month_start
UNION ALL
SELECT 'region', who_region, NULL, month_start, CAST(SUM(new_cases) AS BIGINT), CAST(SUM(new_deaths) AS BIGINT)
FROM spans GROUP BY who_region, month_start
UNION ALL
SELECT 'world', NULL, NULL, month_start, CAST(SUM(new_cases) AS BIGINT), CAST(SUM(new_deaths) AS BIGINT)
FROM spans GROUP BY month_start
"""

WEEKLY_COUNTRY_LEAGUE_SQL = f"""
WITH {_DAYS}, weeks AS (
    SELECT CAST(DATE_TRUNC('week', date) AS DATE) AS week_start, country,
           CAST(SUM(new_cases) AS BIGINT) AS weekly_new_cases FROM days GROUP BY ALL),
ranked AS (SELECT *, CAST(1 + (SELECT COUNT(*) FROM weeks o WHERE o.week_start = w.week_start
                               AND o.weekly_new_cases > w.weekly_new_cases) AS INTEGER) AS rank FROM weeks w)
SELECT r.*, p.rank AS previous_rank, p.rank - r.rank AS places_gained
FROM ranked r LEFT JOIN ranked p ON p.country = r.country AND p.week_start = r.week_start - 7
"""

TESTING_COVERAGE_SQL = """
WITH rates AS (
    SELECT country, continent, total_tests / NULLIF(population, 0) * 1000 AS tests_per_1000,
           total_cases / NULLIF(total_tests, 0) * 100 AS positive_pct FROM country_profile)
SELECT r.*, CASE WHEN tests_per_1000 IS NOT NULL THEN CAST(1 + (
    SELECT COUNT(*) FROM rates o WHERE o.continent IS NOT DISTINCT FROM r.continent
    AND o.tests_per_1000 > r.tests_per_1000) AS INTEGER) END AS continent_rank
FROM rates r
"""

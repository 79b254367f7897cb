"""State drill-down over the county feed.

The county feed is the largest table and one state holds a large share of its
rows. Every state-level report is a grouped aggregate, whose partial
aggregation collapses the hot state inside each map task before the shuffle.
County series first reduce to one row per county and date; their windows are
partitioned by county, bounded by the number of days.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.functions.cleaning import trimmed, zero
from epiframe.functions.ratios import growth_pct
from epiframe.operators.distribution import key_distribution, key_skew_summary
from epiframe.operators.reduce import largest_per_key, latest_per_entity
from epiframe.operators.topk import asc, desc, top_k
from epiframe.operators.windows import previous, rolling_mean
from epiframe.session import materialize, zones_root
from epiframe.sources.sinks import counts_frame, write_all, write_csv
from epiframe.sources.tables import read_table


def state_totals(county_daily: DataFrame, *more: Column) -> DataFrame:
    """Per exact state text, confirmed and deaths summed over every county row and date, and ``more`` aggregates."""
    return county_daily.groupBy("province_state").agg(
        F.sum(zero("confirmed")).alias("total_confirmed"),
        F.sum(zero("deaths")).alias("total_deaths"),
        *more,
    )


def _largest_states(totals: DataFrame, n: int) -> DataFrame:
    return top_k(totals, n, [desc("total_confirmed"), asc("province_state")])


def top_states(county_daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` states with the largest summed confirmed; ties by state text."""
    return _largest_states(state_totals(county_daily), n)


def state_totals_latest(county_daily: DataFrame) -> DataFrame:
    """State totals from each (state, county) entity's latest reported date."""
    latest = latest_per_entity(county_daily, ["province_state", "admin2"], ["confirmed", "deaths"])
    return latest.groupBy("province_state").agg(
        F.sum("confirmed").alias("total_confirmed"), F.sum("deaths").alias("total_deaths")
    )


def state_record_distribution(county_daily: DataFrame) -> DataFrame:
    """Rows per exact state text, largest first; profiles the skew of the state key."""
    return key_distribution(county_daily, "province_state")


def state_skew_summary(county_daily: DataFrame) -> DataFrame:
    """Largest and smallest rows-per-state count; one row."""
    return key_skew_summary(county_daily, "province_state")


def county_days(county_daily: DataFrame) -> DataFrame:
    """One row per (uid, date) with a non-blank confirmed: its largest confirmed and trimmed state."""
    reduced = largest_per_key(
        county_daily,
        ["uid", "date"],
        ["confirmed"],
        blank_as_zero=False,
        extra=[F.min(trimmed("province_state")).alias("state")],
    )
    return reduced.filter(F.col("confirmed").isNotNull())


def _with_new_cases(days: DataFrame) -> DataFrame:
    return days.withColumn("new_cases", F.col("confirmed") - previous("confirmed", ["uid"], ["date"]))


def county_new_cases(county_daily: DataFrame) -> DataFrame:
    """Daily new cases per county from its cumulative confirmed; NULL on its first date."""
    return _with_new_cases(county_days(county_daily)).select("uid", "date", "confirmed", "new_cases")


def county_rolling_new_cases(county_daily: DataFrame, rows: int = 7) -> DataFrame:
    """Per county, the mean of derived new cases over this and up to six prior rows."""
    new_cases = _with_new_cases(county_days(county_daily))
    return new_cases.select(
        "uid", "date", "new_cases", rolling_mean("new_cases", ["uid"], ["date"], rows).alias("rolling_7day_avg")
    )


def state_daily_totals(county_daily: DataFrame) -> DataFrame:
    """Per trimmed state and date, confirmed and deaths summed over de-duplicated counties."""
    days = largest_per_key(
        county_daily, ["uid", "date"], ["confirmed", "deaths"],
        extra=[F.min(trimmed("province_state")).alias("state")],
    )
    return days.groupBy("state", "date").agg(
        F.sum("confirmed").alias("confirmed"), F.sum("deaths").alias("deaths")
    )


def state_weekly_growth(county_daily: DataFrame) -> DataFrame:
    """Weekly new cases per state (weeks start on Monday) and their change from the week before.

    The change is NULL when the week seven days earlier is absent or had no new cases.
    """
    new_cases = _with_new_cases(county_days(county_daily))
    weekly = new_cases.groupBy("state", F.date_trunc("week", "date").cast("date").alias("week_start")).agg(
        F.coalesce(F.sum("new_cases"), F.lit(0)).alias("weekly_new_cases")
    )
    prior_week = previous("week_start", ["state"], ["week_start"])
    prior_value = previous("weekly_new_cases", ["state"], ["week_start"])
    return weekly.select(
        "state", "week_start", "weekly_new_cases",
        F.when(prior_week == F.date_sub("week_start", 7), growth_pct("weekly_new_cases", prior_value)).alias(
            "growth_pct"
        ),
    )


def state_daily_new_cases(county_daily: DataFrame) -> DataFrame:
    """Per trimmed state and date, the sum of its counties' derived new cases.

    A county's new cases come from its de-duplicated cumulative confirmed
    (NULL on its first date); a day on which no county has a derived value
    is not part of the series.
    """
    return (
        county_new_cases_with_state(county_daily)
        .groupBy("state", "date")
        .agg(F.sum("new_cases").alias("new_cases"))
        .filter(F.col("new_cases").isNotNull())
    )


def state_rolling_new_cases(county_daily: DataFrame, rows: int = 7) -> DataFrame:
    """Per state and date, summed county new cases and their mean over this and up to six prior days of the series.

    The window runs over each state's daily series (one row per state and
    day), so its partitions are bounded by the calendar.
    """
    daily = state_daily_new_cases(county_daily)
    return daily.select(
        "state", "date", "new_cases", rolling_mean("new_cases", ["state"], ["date"], rows).alias("rolling_7day_avg")
    )


def state_spike_days(county_daily: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Per state, days whose summed county new cases exceed the state's mean by more than ``threshold`` deviations.

    County new cases are derived from de-duplicated cumulative confirmed (NULL
    on a county's first date) and summed per trimmed state and date; a day
    with no derived value is not part of the series. The daily table holds
    one row per state and day, so mean and sample deviation come from a
    window over each state's days (bounded by the calendar, however many
    county rows a state has) and the county pipeline runs once. A blank state
    is a state of its own. Strict and one-sided; a state whose deviation is 0
    or undefined has no spikes.
    """
    daily = state_daily_new_cases(county_daily)
    state = Window.partitionBy("state")
    mean, std = F.avg("new_cases").over(state), F.stddev_samp("new_cases").over(state)
    scored = daily.select(
        "state", "date", "new_cases",
        F.when(std != 0, F.try_divide(F.col("new_cases") - mean, std)).alias("z_score"),
    )
    return scored.filter(F.col("z_score") > F.lit(float(threshold)))


def county_latest_snapshot(county_daily: DataFrame) -> DataFrame:
    """Each county's latest date with its largest non-blank counts on that date."""
    latest = latest_per_entity(
        county_daily, ["uid"], ["confirmed", "deaths"], blank_as_zero=False, carry=["province_state", "admin2"]
    )
    return latest.select("uid", "province_state", "admin2", "date", "confirmed", "deaths")


def approx_state_county_counts(county_daily: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct counties per state, from mergeable sketches (cheap on a hot state)."""
    return county_daily.groupBy("province_state").agg(
        F.approx_count_distinct("uid", rsd=rsd).cast("bigint").alias("approx_counties")
    )


def approx_county_new_case_quantiles(county_daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of county daily new cases per trimmed state.

    Quantile sketches are partial aggregates, so a hot state is summarized in
    every map task before the merge; the rank error is at most n / accuracy.
    """
    values = county_new_cases_with_state(county_daily).filter(F.col("new_cases").isNotNull())
    agg = values.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("new_cases", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "state", "n_values", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90")
    )


def county_new_cases_with_state(county_daily: DataFrame) -> DataFrame:
    return _with_new_cases(county_days(county_daily)).select("uid", "date", "state", "confirmed", "new_cases")


def state_drilldown_job(county_daily: DataFrame, out_root: str) -> dict[str, int]:
    """Write state totals, top states and the state record distribution as headered CSV.

    The county feed is read and reduced once, to one row per state.
    """
    states = materialize(state_totals(county_daily, F.count(F.lit(1)).alias("record_count")))
    totals = states.drop("record_count")
    reports = {
        "state_level_aggregation": totals,
        "top10_affected_states": _largest_states(totals, 10),
        "state_record_distribution": states.select("province_state", "record_count").orderBy(
            desc("record_count"), asc("province_state")
        ),
    }
    return write_all({name: partial(write_csv, df, f"{out_root}/output/{name}") for name, df in reports.items()})


# ---- runners over a folder of outbreak tables --------------------------------


def _county(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "county_daily")


def run_state_totals(spark: SparkSession, root: str) -> DataFrame:
    return state_totals(_county(spark, root))


def run_top_states(spark: SparkSession, root: str) -> DataFrame:
    return top_states(_county(spark, root))


def run_state_totals_latest(spark: SparkSession, root: str) -> DataFrame:
    return state_totals_latest(_county(spark, root))


def run_state_record_distribution(spark: SparkSession, root: str) -> DataFrame:
    return state_record_distribution(_county(spark, root))


def run_state_skew_summary(spark: SparkSession, root: str) -> DataFrame:
    return state_skew_summary(_county(spark, root))


def run_county_new_cases(spark: SparkSession, root: str) -> DataFrame:
    return county_new_cases(_county(spark, root))


def run_county_rolling_new_cases(spark: SparkSession, root: str) -> DataFrame:
    return county_rolling_new_cases(_county(spark, root))


def run_state_rolling_new_cases(spark: SparkSession, root: str) -> DataFrame:
    return state_rolling_new_cases(_county(spark, root))


def run_state_spike_days(spark: SparkSession, root: str) -> DataFrame:
    return state_spike_days(_county(spark, root))


def run_state_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    return state_daily_totals(_county(spark, root))


def run_state_weekly_growth(spark: SparkSession, root: str) -> DataFrame:
    return state_weekly_growth(_county(spark, root))


def run_county_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return county_latest_snapshot(_county(spark, root))


def run_approx_state_county_counts(spark: SparkSession, root: str) -> DataFrame:
    return approx_state_county_counts(_county(spark, root))


def run_approx_county_new_case_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_county_new_case_quantiles(_county(spark, root))


def run_state_drilldown_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    counts = state_drilldown_job(_county(spark, root), out_root or zones_root(spark, root))
    return counts_frame(spark, counts, "dataset")


# ---- reference SQL (DuckDB) over views named after the tables ----------------

STATE_TOTALS_SQL = """
SELECT province_state, CAST(SUM(COALESCE(confirmed, 0)) AS BIGINT) AS total_confirmed,
       CAST(SUM(COALESCE(deaths, 0)) AS BIGINT) AS total_deaths
FROM county_daily GROUP BY province_state
"""

TOP_STATES_SQL = f"""
SELECT * FROM ({STATE_TOTALS_SQL}) t ORDER BY total_confirmed DESC, province_state ASC LIMIT 10
"""

STATE_TOTALS_LATEST_SQL = """
WITH d AS (SELECT province_state, admin2, date, MAX(COALESCE(confirmed, 0)) AS confirmed,
                  MAX(COALESCE(deaths, 0)) AS deaths
           FROM county_daily WHERE date IS NOT NULL GROUP BY 1, 2, 3),
l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY province_state, admin2 ORDER BY date DESC) AS rn FROM d)
SELECT province_state, CAST(SUM(confirmed) AS BIGINT) AS total_confirmed, CAST(SUM(deaths) AS BIGINT) AS total_deaths
FROM l WHERE rn = 1 GROUP BY province_state
"""

STATE_RECORD_DISTRIBUTION_SQL = """
SELECT province_state, COUNT(*) AS record_count FROM county_daily
GROUP BY province_state ORDER BY record_count DESC, province_state ASC
"""

STATE_SKEW_SUMMARY_SQL = """
SELECT MAX(c) AS max_record_count, MIN(c) AS min_record_count
FROM (SELECT province_state, COUNT(*) AS c FROM county_daily GROUP BY province_state) t
"""

_COUNTY_DAYS_SQL = """
SELECT uid, date, MAX(confirmed) AS confirmed, MIN(TRIM(province_state)) AS state
FROM county_daily WHERE date IS NOT NULL GROUP BY uid, date HAVING MAX(confirmed) IS NOT NULL
"""

_COUNTY_NEW_CASES_SQL = f"""
SELECT uid, date, state, confirmed, confirmed - LAG(confirmed) OVER (PARTITION BY uid ORDER BY date) AS new_cases
FROM ({_COUNTY_DAYS_SQL}) d
"""

COUNTY_NEW_CASES_SQL = f"SELECT uid, date, confirmed, new_cases FROM ({_COUNTY_NEW_CASES_SQL}) t"

COUNTY_ROLLING_NEW_CASES_SQL = f"""
SELECT uid, date, new_cases,
       AVG(new_cases) OVER (PARTITION BY uid ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7day_avg
FROM ({_COUNTY_NEW_CASES_SQL}) t
"""

STATE_DAILY_TOTALS_SQL = """
WITH d AS (SELECT uid, date, MAX(COALESCE(confirmed, 0)) AS confirmed, MAX(COALESCE(deaths, 0)) AS deaths,
                  MIN(TRIM(province_state)) AS state
           FROM county_daily WHERE date IS NOT NULL GROUP BY uid, date)
SELECT state, date, CAST(SUM(confirmed) AS BIGINT) AS confirmed, CAST(SUM(deaths) AS BIGINT) AS deaths
FROM d GROUP BY state, date
"""

STATE_WEEKLY_GROWTH_SQL = f"""
WITH w AS (SELECT state, CAST(DATE_TRUNC('week', date) AS DATE) AS week_start,
                  CAST(COALESCE(SUM(new_cases), 0) AS BIGINT) AS weekly_new_cases
           FROM ({_COUNTY_NEW_CASES_SQL}) t GROUP BY 1, 2)
SELECT a.state, a.week_start, a.weekly_new_cases,
       CASE WHEN b.weekly_new_cases <> 0
            THEN CAST(a.weekly_new_cases - b.weekly_new_cases AS DOUBLE) / CAST(b.weekly_new_cases AS DOUBLE) * 100
       END AS growth_pct
FROM w a LEFT JOIN w b ON a.state = b.state AND b.week_start = a.week_start - INTERVAL 7 DAY
"""

COUNTY_LATEST_SNAPSHOT_SQL = """
WITH l AS (SELECT uid, MAX(date) AS date FROM county_daily WHERE date IS NOT NULL GROUP BY uid)
SELECT uid, t.province_state, t.admin2, date, confirmed, deaths FROM (
  SELECT c.uid, l.date, MAX(STRUCT_PACK(province_state := c.province_state, admin2 := c.admin2)) AS t,
         MAX(c.confirmed) AS confirmed, MAX(c.deaths) AS deaths
  FROM county_daily c JOIN l ON c.uid = l.uid AND c.date = l.date GROUP BY c.uid, l.date) s
"""

_STATE_DAILY_NEW_CASES_SQL = f"""
SELECT state, date, CAST(SUM(new_cases) AS BIGINT) AS new_cases
FROM ({_COUNTY_NEW_CASES_SQL}) t GROUP BY state, date HAVING SUM(new_cases) IS NOT NULL
"""

STATE_ROLLING_NEW_CASES_SQL = f"""
SELECT state, date, new_cases,
       AVG(new_cases) OVER (PARTITION BY state ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7day_avg
FROM ({_STATE_DAILY_NEW_CASES_SQL}) d
"""

STATE_SPIKE_DAYS_SQL = f"""
WITH d AS ({_STATE_DAILY_NEW_CASES_SQL}),
s AS (SELECT state, AVG(new_cases) AS m, STDDEV_SAMP(new_cases) AS sd FROM d GROUP BY state)
SELECT d.state, d.date, d.new_cases, (d.new_cases - s.m) / s.sd AS z_score
FROM d JOIN s ON d.state IS NOT DISTINCT FROM s.state
WHERE s.sd <> 0 AND (d.new_cases - s.m) / s.sd > 2
"""

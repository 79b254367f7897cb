"""Countries whose outbreaks ran alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators.reduce import largest_per_key
from epiframe.operators.similar import most_similar
from epiframe.sources.tables import read_table


def weekly_curves(country_daily: DataFrame) -> DataFrame:
    """Per country, its new cases in every week (from Monday) of the panel, 0 for a week without rows."""
    days = largest_per_key(country_daily, ["country", "date"], ["new_cases"])
    week = F.date_trunc("week", "date").cast("date")
    first, last = country_daily.agg(F.min(week), F.max(week)).first()
    if first is None:
        return days.select("country", F.array(F.lit(0).cast("long")).alias("cases"))
    weeks = days.groupBy("country", F.datediff(week, F.lit(first)).alias("day")).agg(F.sum("new_cases").alias("cases"))
    by_day = weeks.groupBy("country").agg(F.map_from_entries(F.collect_list(F.struct("day", "cases"))).alias("by_day"))
    every = F.sequence(F.lit(0), F.lit((last - first).days), F.lit(7))
    return by_day.select("country", F.transform(every, lambda d: F.coalesce(F.col("by_day")[d], F.lit(0))).alias("cases"))


def similar_outbreak_curves(country_daily: DataFrame, keep: int = 5) -> DataFrame:
    """For each country, the ``keep`` countries whose weekly new cases correlate best with its own.

    Countries with a constant series are left out. Ties go to the name first in binary order.
    """
    return most_similar(weekly_curves(country_daily), "country", "cases", keep).select(
        F.col("name").alias("country"), "rank", F.col("other").alias("similar_country"), "correlation"
    )


def run_similar_outbreak_curves(spark: SparkSession, root: str) -> DataFrame:
    return similar_outbreak_curves(read_table(spark, root, "country_daily"))


# ---- reference SQL (DuckDB) over views named after the tables ----------------

SIMILAR_OUTBREAK_CURVES_SQL = """
WITH d AS (SELECT country, date, MAX(COALESCE(new_cases, 0)) AS n FROM country_daily WHERE date IS NOT NULL GROUP BY 1, 2),
w AS (SELECT country, DATE_TRUNC('week', date) AS week, SUM(n) AS n FROM d GROUP BY 1, 2),
weeks AS (SELECT UNNEST(GENERATE_SERIES(MIN(week), MAX(week), INTERVAL 7 DAY)) AS week FROM w),
s AS (SELECT c.country, k.week, CAST(COALESCE(w.n, 0) AS DOUBLE) AS n
      FROM (SELECT DISTINCT country FROM d) c CROSS JOIN weeks k LEFT JOIN w ON w.country = c.country AND w.week = k.week),
v AS (SELECT * FROM s WHERE country IN (SELECT country FROM s GROUP BY country HAVING MIN(n) < MAX(n))),
p AS (SELECT a.country, b.country AS similar_country, CORR(a.n, b.n) AS correlation
      FROM v a JOIN v b ON a.week = b.week AND a.country <> b.country GROUP BY 1, 2)
SELECT country, CAST(ROW_NUMBER() OVER (PARTITION BY country ORDER BY correlation DESC, similar_country) AS INT) AS rank,
       similar_country, correlation
FROM p QUALIFY rank <= 5
"""

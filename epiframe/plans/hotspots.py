"""Hot spots: counties with many new cases in and around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators.nearby import sum_within
from epiframe.plans.states import COUNTY_NEW_CASES_SQL, county_new_cases
from epiframe.session import materialize
from epiframe.sources.tables import read_table


def county_week(county_daily: DataFrame, days: int = 7) -> DataFrame:
    """Per located county, its position and its new cases of the last ``days`` days: ``uid, lat, lon, own_new_cases``.

    The days end at the latest date of the whole feed. A county lies at its
    smallest latitude and longitude; one without them, or with both 0, is left out.
    """
    last = county_daily.agg(F.max("date")).first()[0]
    positions = county_daily.groupBy("uid").agg(F.min("lat").alias("lat"), F.min("lon").alias("lon"))
    located = positions.where("lat IS NOT NULL AND lon IS NOT NULL AND (lat <> 0 OR lon <> 0)")
    recent = county_new_cases(county_daily).where(F.col("date") > F.date_sub(F.lit(last), days))
    cases = recent.groupBy("uid").agg(F.sum("new_cases").alias("own_new_cases"))
    return located.join(cases, "uid", "left").withColumn("own_new_cases", F.coalesce("own_new_cases", F.lit(0)))


def county_hotspots(county_daily: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """Each county's new cases of the latest week, alone and with all counties at most ``radius_km`` away."""
    counties = materialize(county_week(county_daily))
    around = sum_within(counties, radius_km, "uid", "own_new_cases")
    return counties.join(around, "uid", "left").select(
        "uid", "own_new_cases", F.coalesce("others", F.lit(0)).alias("nearby_counties"),
        (F.col("own_new_cases") + F.coalesce("total", F.lit(0))).alias("area_new_cases"),
    )


def run_county_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return county_hotspots(read_table(spark, root, "county_daily"))


# ---- reference SQL (DuckDB) over views named after the tables ----------------

COUNTY_HOTSPOTS_SQL = f"""
WITH p AS (SELECT uid, MIN(lat) AS lat, MIN(lon) AS lon FROM county_daily GROUP BY uid
           HAVING MIN(lat) IS NOT NULL AND MIN(lon) IS NOT NULL AND (MIN(lat) <> 0 OR MIN(lon) <> 0)),
n AS (SELECT uid, SUM(new_cases) AS cases FROM ({COUNTY_NEW_CASES_SQL}) c
      WHERE date > (SELECT MAX(date) FROM county_daily) - INTERVAL 7 DAY GROUP BY uid),
c AS (SELECT p.*, COALESCE(n.cases, 0) AS cases FROM p LEFT JOIN n ON p.uid = n.uid)
SELECT a.uid, CAST(a.cases AS BIGINT) AS own_new_cases, COUNT(b.uid) AS nearby_counties,
       CAST(a.cases + COALESCE(SUM(b.cases), 0) AS BIGINT) AS area_new_cases
FROM c a LEFT JOIN c b ON a.uid <> b.uid AND 2 * 6371 * ASIN(SQRT(
  POWER(SIN(RADIANS(b.lat - a.lat) / 2), 2)
  + COS(RADIANS(a.lat)) * COS(RADIANS(b.lat)) * POWER(SIN(RADIANS(b.lon - a.lon) / 2), 2))) <= 100
GROUP BY a.uid, a.cases
"""

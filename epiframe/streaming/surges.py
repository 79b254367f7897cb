"""Surges of a country's new cases, followed while its feed arrives.

A surge is a run of days with many new cases that no long quiet stretch breaks.
Per country, the stream keeps the days of surges that may still go on, and
stores each day once, again when its cases are revised upward. A surge is over
when the country's feed has gone on for longer than the gap and the patience;
its days then leave the state. Rows for such days that come later are stored
aside. Surges are put together from all stored days when they are read, so no
order of arrival, repeat or restart changes them.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from epiframe.functions.cleaning import zero
from epiframe.schemas import COUNTRY_DAILY
from epiframe.session import zones_root
from epiframe.streaming.progress import feed, resumed

GAP_DAYS, PATIENCE_DAYS, MANY_CASES = 7, 30, 100
_DAYS = "country string, date date, new_cases long, late boolean"


def open_days(days: dict[int, int], latest: int, gap: int, patience: int) -> dict[int, int]:
    """The days of surges that a day from ``latest - patience`` on may still prolong."""
    kept, after = {}, latest - patience
    for day in sorted(days, reverse=True):
        if after - day > gap:
            break
        kept[day], after = days[day], min(day, after)
    return kept


def _follow(threshold: int, gap: int, patience: int):
    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        latest, over, known = state.get if state.exists else (0, 0, "{}")
        days = {int(d): n for d, n in json.loads(known).items()}
        rows, arrived = [], {}
        for batch in batches:
            numbers = [d.toordinal() for d in batch["date"]]
            latest = max([latest, *numbers])
            for day, cases in zip(numbers, batch["new_cases"], strict=True):
                if cases >= threshold:
                    arrived[day] = max(arrived.get(day, 0), int(cases))
        for day, cases in arrived.items():
            if day <= over or cases > days.get(day, -1):
                rows.append((key[0], dt.date.fromordinal(day), cases, day <= over))
            if day > over:
                days[day] = max(cases, days.get(day, cases))
        kept = open_days(days, latest, gap, patience)
        state.update((latest, max([over, *(days.keys() - kept.keys())]), json.dumps(kept)))
        yield pd.DataFrame(rows, columns=["country", "date", "new_cases", "late"])

    return follow


def follow_surges(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, file_pattern: str | None = None,
    threshold: int = MANY_CASES, gap: int = GAP_DAYS, patience: int = PATIENCE_DAYS, once: bool = True,
):
    """Store the surge days of the panel files in ``source`` as they arrive; a rerun goes on where it stopped.

    With ``once`` the job reads what is there and stops, otherwise it keeps running.
    """
    reader = spark.readStream.schema(COUNTRY_DAILY.schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    panel = reader.parquet(source).where("date IS NOT NULL").select("country", "date", zero("new_cases").alias("new_cases"))
    days = panel.groupBy("country").applyInPandasWithState(
        _follow(threshold, gap, patience), _DAYS, "latest long, over long, days string", "append", GroupStateTimeout.NoTimeout
    )
    writer = days.writeStream.option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if once else writer).start(table_path, format="parquet", outputMode="append")
    if once:
        query.awaitTermination()
    return query


def surges(days: DataFrame, gap: int = GAP_DAYS) -> DataFrame:
    """One row per surge from ``country, date, new_cases`` of its days; the largest cases of a day count."""
    largest = days.groupBy("country", "date").agg(F.max("new_cases").alias("cases"))
    series = Window.partitionBy("country").orderBy("date")
    begins = F.coalesce(F.datediff("date", F.lag("date").over(series)) > gap, F.lit(True))
    numbered = largest.withColumn("begins", begins).withColumn("surge", F.count_if("begins").over(series))
    return numbered.groupBy("country", "surge").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("surge_days"), F.sum("cases").alias("surge_cases"),
    ).drop("surge")


def run_case_surge_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Follow the country panel of ``root`` and return all surges so far."""
    where = feed(spark, root, "country_daily")
    run = resumed(
        spark, root, "country_daily", f"{zones_root(spark, root)}/surges",
        lambda folder: follow_surges(spark, table_path=f"{folder}/days", checkpoint=f"{folder}/progress", **where),
    )
    return surges(spark.read.schema(_DAYS).parquet(f"{run}/days"))


# ---- reference SQL (DuckDB) over views named after the tables ----------------

CASE_SURGE_SESSIONS_SQL = """
WITH d AS (SELECT country, date, MAX(new_cases) AS cases FROM country_daily
           WHERE date IS NOT NULL AND new_cases >= 100 GROUP BY 1, 2),
b AS (SELECT *, COALESCE(date - LAG(date) OVER w > 7, TRUE) AS begins FROM d WINDOW w AS (PARTITION BY country ORDER BY date)),
s AS (SELECT *, SUM(CAST(begins AS INT)) OVER (PARTITION BY country ORDER BY date) AS surge FROM b)
SELECT country, MIN(date) AS start_date, MAX(date) AS end_date, COUNT(*) AS surge_days, CAST(SUM(cases) AS BIGINT) AS surge_cases
FROM s GROUP BY country, surge
"""

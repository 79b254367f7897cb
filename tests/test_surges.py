"""Surges of a stream equal those of the whole table, however its rows arrive."""

import datetime as dt
import random

import pytest

from epiframe.streaming import surges as job
from epiframe.streaming.county import run_county_stream_ingest
from helpers import multiset, table

START = dt.date(2031, 1, 1)


def _panel(spark, days):
    return table(spark, "country_daily", [
        {"country": c, "date": None if d is None else START + dt.timedelta(days=d), "new_cases": n} for c, d, n in days
    ])


def test_surges_of_known_days(spark):
    days = [("A", 0, 100), ("A", 0, 300), ("A", 7, 100), ("A", 15, 100), ("B", 3, 100)]
    found = job.surges(_panel(spark, days).select("country", "date", "new_cases")).collect()
    day = [START + dt.timedelta(days=n) for n in range(16)]
    assert {tuple(r) for r in found} == {
        ("A", day[0], day[7], 2, 400), ("A", day[15], day[15], 1, 100), ("B", day[3], day[3], 1, 100),
    }


@pytest.mark.parametrize("patience", [0, 30])
def test_parts_in_any_order_give_the_surges_of_the_whole(spark, scratch, patience):
    draw = random.Random(patience)
    rows = [(draw.choice("ABC"), draw.randrange(300), draw.choice([None, 5, 100, 150, 900])) for _ in range(240)]
    rows += rows[:20] + [("A", None, 900)]
    for part in range(4):
        _panel(spark, rows[part::4]).write.mode("append").parquet(f"{scratch}/in")
        job.follow_surges(spark, f"{scratch}/in", f"{scratch}/days", f"{scratch}/progress", patience=patience)
    stored = spark.read.parquet(f"{scratch}/days")
    whole = _panel(spark, rows).where("date IS NOT NULL AND new_cases >= 100")
    assert multiset(job.surges(stored).collect()) == multiset(job.surges(whole).collect())
    assert stored.where("late").count() > 0
    before = stored.count()
    job.follow_surges(spark, f"{scratch}/in", f"{scratch}/days", f"{scratch}/progress", patience=patience)
    assert spark.read.parquet(f"{scratch}/days").count() == before


def test_only_surges_that_may_go_on_stay_open():
    days = dict.fromkeys([1, 5, 20, 26, 40], 100)
    assert set(job.open_days(days, latest=45, gap=7, patience=0)) == {40}
    assert set(job.open_days(days, latest=45, gap=7, patience=12)) == {40, 26, 20}
    assert job.open_days(days, latest=90, gap=7, patience=30) == {}


def test_a_new_file_is_read_on_top_and_a_changed_one_anew(spark, scratch):
    def county(uids, mode):
        rows = [{"uid": i, "date": START, "confirmed": i, "province_state": "East"} for i in uids]
        table(spark, "county_daily", rows).coalesce(1).write.mode(mode).parquet(f"{scratch}/county_daily.parquet")
        return sorted(r.uid for r in run_county_stream_ingest(spark, scratch).collect())

    from epiframe.session import zones_root

    record = f"{zones_root(spark, scratch)}/county-stream/read"
    assert county([1, 2], "append") == [1, 2]
    assert county([3], "append") == [1, 2, 3]
    assert spark.read.parquet(record).select("run").distinct().count() == 1
    assert county([4], "overwrite") == [4]
    assert spark.read.parquet(record).select("run").distinct().count() == 2

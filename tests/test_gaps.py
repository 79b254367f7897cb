"""Gap reports on a few dates, and their plans: one scan and no join."""

import datetime as dt

from epiframe.plans.panel import country_daily_gap_fill, missing_dates_report, province_daily_gap_fill
from epiframe.sources.tables import read_table
from helpers import table


def _day(n):
    return dt.date(2031, 1, n)


def _rows(**given):
    days = {1: 5, 2: None, 5: 9, 6: 7}
    rows = [{"country": "A", "date": _day(n), "confirmed": c, **given} for n, c in days.items()]
    return rows + rows[:1] + [{"country": "A", "date": None, "confirmed": 99}, {"country": "B", "date": _day(3)}]


def test_gaps_are_listed_and_filled(spark):
    panel = table(spark, "country_daily", _rows())
    assert sorted(tuple(r) for r in missing_dates_report(panel).collect()) == [("A", _day(3)), ("A", _day(4))]
    got = sorted((r.country, r.date.day, r.confirmed, r.is_filled) for r in country_daily_gap_fill(panel).collect())
    assert got == [
        ("A", 1, 5, False), ("A", 2, 0, False), ("A", 3, 0, True), ("A", 4, 0, True), ("A", 5, 9, False),
        ("A", 6, 7, False), ("B", 3, 0, False),
    ]


def test_provinces_are_filled_apart(spark):
    panel = table(spark, "province_daily", _rows() + [{"country": "A", "province_state": "P", "date": _day(4), "confirmed": 1}])
    got = [(r.date.day, r.confirmed) for r in province_daily_gap_fill(panel).where("is_filled").collect()]
    assert sorted(got) == [(3, 0), (4, 0)]


def test_gap_reports_scan_once_without_a_join(spark, data_dir):
    panel = read_table(spark, f"{data_dir}/sf0.001", "country_daily")
    for report in (missing_dates_report, country_daily_gap_fill):
        plan = report(panel)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") == 1 and "Join" not in plan

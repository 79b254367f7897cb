"""Lookups by date against brute force, and the region history of small made-up snapshots."""

import datetime as dt
import random

from epiframe.operators.asof import as_of, unbroken_periods
from epiframe.plans.region_history import region_history, region_totals_as_of
from helpers import table

DAY = dt.date(2031, 1, 1)


def _day(n):
    return None if n is None else DAY + dt.timedelta(days=n)


def test_as_of_equals_a_lookup_row_by_row(spark):
    draw = random.Random(4)
    facts = [(draw.choice(["a", "b", "c", None]), _day(draw.choice([None, *range(30)])), i) for i in range(120)]
    changes = {(draw.choice(["a", "b", None]), _day(draw.choice([None, *range(30)]))): draw.choice([1, 2, None]) for _ in range(25)}
    found = as_of(
        spark.createDataFrame(facts, "place string, seen date, id long"),
        spark.createDataFrame([(*k, v) for k, v in changes.items()], "place string, date date, value long"),
        ["place"], ["value"], fact_date="seen",
    ).collect()

    def latest(place, seen):
        known = [d for p, d in changes if None not in (p, d, seen) and p == place and d <= seen]
        return changes[place, max(known)] if known else None

    assert sorted((r.id, r.value) for r in found if r.value is not None) == sorted(
        (i, latest(p, d)) for p, d, i in facts if latest(p, d) is not None
    )
    assert len(found) == len(facts)


def test_periods_join_equal_neighbours_and_keep_returns(spark):
    changes = spark.createDataFrame(
        [("a", _day(0), "x"), ("a", _day(7), "x"), ("a", _day(14), "y"), ("a", _day(21), "x"), ("b", _day(3), None)],
        "place string, date date, value string",
    )
    assert {tuple(r) for r in unbroken_periods(changes, ["place"], "value").collect()} == {
        ("a", "x", _day(0), _day(13)), ("a", "y", _day(14), _day(20)), ("a", "x", _day(21), None), ("b", None, _day(3), None),
    }


def test_totals_follow_a_country_into_its_new_region(spark):
    snapshots = spark.createDataFrame(
        [
            ("Kavo", _day(2), " NORTH"), ("Kavo", _day(2), "South"), ("Kavo", _day(4), None), ("Kavo", _day(5), "south\t"),
            ("Lume", _day(0), "south"),
        ],
        "country string, snapshot_date date, who_region string",
    )
    assert {tuple(r) for r in region_history(snapshots).collect()} == {
        ("Kavo", "north", _day(2), _day(4)), ("Kavo", "south", _day(5), None), ("Lume", "south", _day(0), None),
    }
    panel = table(spark, "country_daily", [
        {"country": c, "date": _day(d), "confirmed": n, "deaths": None, "new_cases": 1}
        for c, d, n in [("Kavo", 1, 5), ("Kavo", 4, 6), ("Kavo", 4, 7), ("Kavo", 5, 8), ("Lume", 5, 100), ("Kavo", None, 9)]
    ])
    assert {tuple(r) for r in region_totals_as_of(snapshots, panel).collect()} == {
        (None, _day(1), 1, 5, 0, 1), ("north", _day(4), 1, 7, 0, 1), ("south", _day(5), 2, 108, 0, 2),
    }

"""The county feed is reduced and judged without moving the text of its rows."""

import re

from epiframe.plans.county_quality import dedupe_county_daily, validate_county_daily
from helpers import multiset, table

DAY = {"uid": 1, "date": "2021-01-01", "province_state": "P", "combined_key": "A, P"}
ROWS = [
    {**DAY, "admin2": "B", "confirmed": 5},
    {**DAY, "admin2": "A", "confirmed": 3, "deaths": 4},
    {**DAY, "admin2": "A", "confirmed": 3, "deaths": 4},
    {**DAY, "admin2": None, "confirmed": 2, "date": "2021-01-02"},
    {**DAY, "admin2": "", "confirmed": 2, "date": "2021-01-02"},
    {**DAY, "uid": None, "admin2": "C"},
    {**DAY, "date": None},
]


def _grouped_by(df) -> str:
    """The keys and functions of every aggregate and the keys of every shuffle in the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "\n".join(re.findall(r"(?:Aggregate|Exchange hashpartitioning)\(.*", plan))


def test_dedupe_groups_numbers_and_keeps_one_description(spark):
    got = dedupe_county_daily(table(spark, "county_daily", ROWS))
    assert multiset(got.select("uid", "date", "admin2", "confirmed", "deaths").collect()) == multiset(
        table(spark, "county_daily", [
            {**DAY, "admin2": "A", "confirmed": 5, "deaths": 4},
            {**DAY, "admin2": None, "confirmed": 2, "date": "2021-01-02"},
            {**DAY, "uid": None, "admin2": "C"},
        ]).select("uid", "date", "admin2", "confirmed", "deaths").collect()
    )
    assert "uid" in _grouped_by(got) and "combined_key" not in _grouped_by(got)


def test_validation_groups_numbers(spark):
    got = validate_county_daily(table(spark, "county_daily", ROWS))
    assert {r["rule"]: r["violations"] for r in got.collect()} == {
        "blank_date": 1, "blank_confirmed": 2, "blank_deaths": 5, "repeated_row": 1, "conflicting_key": 2,
        "deaths_over_confirmed": 2, "cumulative_drop": 1,
    }
    assert "uid" in _grouped_by(got) and "combined_key" not in _grouped_by(got)

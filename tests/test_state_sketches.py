"""Estimates from stored monthly sketches lie within their error of the exact figures, for any period."""

import os
from bisect import bisect_left, bisect_right
from collections import defaultdict
from math import ceil

import pytest

from epiframe.plans.state_sketches import month_sketches, period_estimates
from epiframe.plans.states import county_new_cases_with_state
from epiframe.sources.tables import read_table


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    county = read_table(spark, os.path.join(data_dir, "sf0.01"), "county_daily")
    values = defaultdict(list)
    for r in county_new_cases_with_state(county).where("new_cases IS NOT NULL").collect():
        values[r.state, r.date.year * 12 + r.date.month].append((r.uid, r.new_cases))
    sketches = month_sketches(county).cache()
    yield sketches, values
    sketches.unpersist()


@pytest.mark.parametrize("months", [1, 3, 30])
def test_estimates_are_within_their_error(stored, months):
    sketches, values = stored
    rows = period_estimates(sketches, months).collect()
    assert {(r.state, r.month.year * 12 + r.month.month) for r in rows} == set(values) and len(rows) == len(values)
    for r in rows:
        last = r.month.year * 12 + r.month.month
        period = [v for m in range(last - months + 1, last + 1) for v in values.get((r.state, m), [])]
        cases, n = sorted(c for _, c in period), len(period)
        affected = len({uid for uid, c in period if c > 0})
        assert r.n_values == n
        assert abs(r.approx_counties - affected) <= max(2, 0.05 * affected)
        for share, found in ((0.5, r.p50), (0.9, r.p90)):
            low, high = bisect_left(cases, found) + 1, bisect_right(cases, found)
            rank = ceil(share * n)
            assert low <= high and low - 0.01 * n <= rank <= high + 0.01 * n

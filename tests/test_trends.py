"""Trend reports against plain Python over small series with gaps, repeats and blanks."""

import datetime as dt
import math
import os

import numpy as np
import pytest

from epiframe.plans import trends
from epiframe.sources.tables import read_table
from helpers import table

START = dt.date(2031, 1, 1)


def _panel(spark, series, **given):
    rows = [
        {"country": c, "date": START + dt.timedelta(days=i), "new_cases": n, "new_deaths": 0, **given}
        for c, values in series.items() for i, n in values.items()
    ]
    return table(spark, "country_daily", rows + rows[:2] + [{"country": "Kavo", "date": None, "new_cases": 99}])


def test_incidence_counts_calendar_days_and_matches_name_variants(spark):
    panel = _panel(spark, {"KAVÓ ": {0: 7, 3: 1, 9: 2}, "Zero": {0: 1}, "Unknown": {0: None}})
    profile = table(spark, "country_profile", [
        {"country": "Kavo", "population": 1000, "total_cases": 0}, {"country": "Zero", "population": 0, "total_cases": 0},
    ])
    got = {(r.country, (r.date or START).day): (r.cases_7d, r.population, r.incidence)
           for r in trends.country_incidence_per_100k(panel, profile).collect()}
    assert got == {
        ("KAVÓ ", 1): (7, 1000, 700.0), ("KAVÓ ", 4): (8, 1000, 800.0), ("KAVÓ ", 10): (3, 1000, 300.0),
        ("Zero", 1): (1, 0, None), ("Unknown", 1): (0, None, None),
    }


def test_waves_bridge_short_dips_only(spark):
    # Seven-day sums stay high for six days after a single day's cases.
    panel = _panel(spark, {"A": {**dict.fromkeys(range(80), 0), 0: 10, 20: 10, 50: 40, 51: -3}, "B": {0: 0, 1: None}})
    got = [tuple(r)[:2] + tuple((d - START).days for d in r[2:5]) + tuple(r)[5:] for r in
           trends.country_waves(panel).orderBy("wave").collect()]
    assert got == [("A", 1, 0, 26, 0, 10, 20), ("A", 2, 50, 56, 50, 40, 37)]


def test_waves_never_overlap_and_start_high(spark, data_dir):
    panel = read_table(spark, os.path.join(data_dir, "sf0.01"), "country_daily")
    waves = trends.country_waves(panel).orderBy("country", "wave").collect()
    assert waves
    for a, b in zip(waves, waves[1:]):
        assert a.start_date <= a.peak_date <= a.end_date
        assert a.country != b.country or (b.start_date - a.end_date).days > 14


def test_doubling_time_needs_exactly_seven_days(spark):
    counts = {0: 50, 7: 100, 8: 120, 14: 400, 15: 60, 21: 400}
    rows = [{"country": "A", "date": START + dt.timedelta(days=i), "confirmed": n} for i, n in counts.items()]
    got = trends.outbreak_stage_curves(table(spark, "country_daily", rows)).orderBy("day").collect()
    assert [(r.day, r.confirmed) for r in got] == [(0, 100), (1, 120), (7, 400), (8, 60), (14, 400)]
    assert [r.doubling_days and round(r.doubling_days, 9) for r in got] == [7.0, None, 3.5, None, None]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lag_correlations_match_numpy(spark, data_dir, scale):
    panel = read_table(spark, os.path.join(data_dir, scale), "country_daily")
    days = {}
    for r in panel.where("date IS NOT NULL").select("country", "date", "new_cases", "new_deaths").collect():
        old = days.setdefault(r.country, {}).get(r.date, (-math.inf, -math.inf))
        days[r.country][r.date] = (max(old[0], r.new_cases or 0), max(old[1], r.new_deaths or 0))
    got = {}
    for r in trends.case_death_lag(panel).collect():
        got.setdefault(r.country, {})[r.lag] = r
    assert got.keys() == days.keys()
    for country, series in days.items():
        assert sorted(got[country]) == list(range(29))
        known = {}
        for lag, row in got[country].items():
            later = dt.timedelta(days=lag)
            pairs = np.array([(n, series[d + later][1]) for d, (n, _) in series.items() if d + later in series])
            assert row.pairs == len(pairs)
            if len(pairs) < 2 or (pairs.min(0) == pairs.max(0)).any():
                assert row.correlation is None
            else:
                known[lag] = np.corrcoef(pairs.T)[0, 1]
                assert row.correlation == pytest.approx(known[lag], abs=1e-9)
        best = [lag for lag, row in got[country].items() if row.is_best]
        assert len(best) == bool(known)
        assert not known or known[best[0]] >= max(known.values()) - 2e-9


def test_a_spike_of_deaths_three_days_later_gives_lag_three(spark):
    rows = [{"country": "A", "date": START + dt.timedelta(days=i), "new_cases": 5 * (i == 10), "new_deaths": int(i == 13)}
            for i in range(60)]
    got = trends.case_death_lag(table(spark, "country_daily", rows)).where("is_best").collect()
    assert [(r.lag, r.pairs) for r in got] == [(3, 57)]

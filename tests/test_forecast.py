"""Forecasts of made-up series: weekly patterns are found, later counts change no test."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiframe.plans.forecast import HORIZON, forecast_days, forecast_errors, state_forecasts
from helpers import table

LAST = dt.date(2031, 5, 20)


def test_a_steady_weekly_pattern_is_repeated():
    week = np.array([10, 50, 40, 30, 20, 5, 0.0])
    assert forecast_days(np.tile(week, 30)) == pytest.approx(np.tile(week, 2), abs=1.5)
    assert forecast_days(np.zeros(100)).tolist() == [0] * HORIZON
    assert forecast_days(np.array([3, 5, 4.0])).tolist() == [4] * HORIZON
    assert forecast_days(np.array([])).tolist() == [0] * HORIZON


def _counties(spark, days, changed=0):
    rng = np.random.default_rng(8)
    rows = []
    for uid, state in ((1, "Oria"), (2, "Oria "), (3, "Pell")):
        total = 0
        for i in range(days):
            total += int(rng.poisson(20 + 15 * (i % 7 == 0)))
            day = LAST - dt.timedelta(days=days - 1 - i)
            more = changed if day > LAST - dt.timedelta(days=HORIZON) else 0
            rows.append({"uid": uid, "province_state": state, "date": day, "confirmed": total + more})
    return table(spark, "county_daily", [*rows, {"uid": 4, "province_state": "Quiet", "date": LAST, "confirmed": 3}])


def test_later_counts_leave_the_test_forecasts_alone(spark):
    first, second = [state_forecasts(_counties(spark, 120, changed=c)) for c in (0, 5000)]
    rows = first.collect()
    assert len(rows) == 3 * 2 * HORIZON
    assert {r.state for r in rows} == {"Oria", "Pell", "Quiet"}
    assert all(r.forecast >= 0 and (r.actual is None) == (r.date > LAST) == (r.period == "future") for r in rows)
    past = [{(r.state, r.date): r.forecast for r in f.where("period = 'backtest'").collect()} for f in (first, second)]
    assert past[0] == past[1]
    errors = forecast_errors(first).first()
    assert errors.forecast_error <= 1.2 * errors.repeated_week_error
    assert first.where("period = 'backtest'").agg(F.min("date"), F.max("date")).first() == (LAST - dt.timedelta(13), LAST)

"""Forecast of each state's daily new cases, with a test on the last known days.

A state's cases are modelled as a level times the share of each weekday
(exponential smoothing with a weekly season). How fast level and season follow
the data, and how fast growth fades, is chosen per state by the errors of past
two-week forecasts.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.plans.states import county_new_cases_with_state
from epiframe.session import materialize, zones_root
from epiframe.sources.sinks import write_parquet
from epiframe.sources.tables import read_table

HORIZON = 14
WEEK = 7
# How much of a new day enters the level and the season; how much of the weekly growth each further week keeps.
_CHOICES = np.array(list(product((0.05, 0.1, 0.2, 0.35), (0.05, 0.2), (0.0, 0.5)))).T
# Past forecasts that a choice is judged by, one a week.
_TRIALS = 8


def _ahead(level: np.ndarray, week_ago: np.ndarray, season: np.ndarray, keeps: np.ndarray, day: int) -> np.ndarray:
    """Forecasts for the ``HORIZON`` days from ``day`` on, a row per day and a column per choice."""
    steps = np.arange(HORIZON)
    growth = np.clip(np.log((level + 1) / (week_ago + 1)), -1, 1)
    weeks = (steps[:, None] + 1) / WEEK
    return np.maximum(level * season[(day + steps) % WEEK] * np.exp(growth * keeps * np.minimum(weeks, 1)), 0)


def forecast_days(values: np.ndarray) -> np.ndarray:
    """The next ``HORIZON`` values of a daily series; its mean if it is shorter than four weeks."""
    values = np.asarray(values, dtype=float)
    if len(values) < 4 * WEEK:
        return np.full(HORIZON, max(values.mean(), 0.0) if len(values) else 0.0)
    follow, adapt, keeps = _CHOICES
    level = np.full(len(follow), values[: 2 * WEEK].mean())
    season = np.ones((WEEK, len(follow)))
    levels, errors = [level] * WEEK, np.zeros(len(follow))
    trials = {len(values) - HORIZON - WEEK * i for i in range(_TRIALS)}
    for day, value in enumerate(values):
        if day in trials and day >= 2 * WEEK:
            guess = _ahead(level, levels[-WEEK], season, keeps, day)
            errors += np.abs(guess - values[day : day + HORIZON, None]).sum(axis=0)
        share = season[day % WEEK]
        level = np.maximum(level + follow * (value - level * share) / np.maximum(share, 0.5), 0)
        season[day % WEEK] = np.where(level > 0, share + adapt * (np.clip(value / np.maximum(level, 1e-9), 0, 7) - share), share)
        levels.append(level)
    return _ahead(level, levels[-WEEK - 1], season, keeps, len(values))[:, errors.argmin()]


def _forecast_state(rows: pd.DataFrame) -> pd.DataFrame:
    """Both forecasts of a state from its ``day`` numbers, which end with 0 on the last known day, and ``cases``."""
    first = min(int(rows["day"].min()), 1 - HORIZON)
    values = np.zeros(1 - first)
    known = rows["cases"].notna().to_numpy()
    values[rows["day"].to_numpy()[known] - first] = rows["cases"].to_numpy()[known]
    past, test = values[:-HORIZON], values[-HORIZON:]
    week = np.zeros(WEEK)
    if len(past):
        week[-min(WEEK, len(past)) :] = past[-WEEK:]
    return pd.DataFrame(
        {
            "state": rows["state"].iloc[0],
            "day": np.arange(1 - HORIZON, HORIZON + 1),
            "actual": pd.array([*test.astype(np.int64), *[None] * HORIZON], dtype="Int64"),
            "forecast": np.concatenate([forecast_days(past), forecast_days(values)]),
            "repeated_week": np.tile(week, 2 * HORIZON // WEEK),
        }
    )


def state_forecasts(county_daily: DataFrame) -> DataFrame:
    """Per state and day, ``forecast`` and what repeating the last week before the test would give.

    The test covers the ``HORIZON`` days up to the latest date of the feed and
    is forecast from earlier days only; ``actual`` is NULL for the days after it.
    """
    last = county_daily.agg(F.max("date")).first()[0]
    days = county_new_cases_with_state(county_daily).groupBy("state", "date").agg(F.sum("new_cases").alias("cases"))
    series = days.select("state", F.datediff("date", F.lit(last)).alias("day"), "cases")
    found = series.groupBy("state").applyInPandas(
        _forecast_state, "state string, day int, actual long, forecast double, repeated_week double"
    )
    return found.select(
        "state", F.date_add(F.lit(last).cast("date"), F.col("day")).alias("date"),
        F.when(F.col("day") <= 0, "backtest").otherwise("future").alias("period"), "actual", "forecast", "repeated_week",
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """The summed absolute error over the test days, beside that of the repeated week; one row."""
    tested = forecasts.where("period = 'backtest'")
    return tested.agg(
        *[F.sum(F.abs(F.col("actual") - F.col(c))).alias(f"{c}_error") for c in ("forecast", "repeated_week")]
    )


def run_state_case_forecast(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Forecast every state and store the errors of the test under ``analytics/state_forecast_errors``."""
    forecasts = materialize(state_forecasts(read_table(spark, root, "county_daily")))
    write_parquet(forecast_errors(forecasts), f"{out_root or zones_root(spark, root)}/analytics/state_forecast_errors")
    return forecasts.drop("repeated_week")

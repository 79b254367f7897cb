"""Values that hold from a date on: lookup by date, and the periods they held.

A lookup merges facts and changes into one series per entity, ordered by date,
and carries the latest change forward. That takes one shuffle of both sides and
no comparison of dates between them. Reduce both sides to one row per entity and
date first, so that a series is bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(
    facts: DataFrame, changes: DataFrame, entity: Sequence[str], values: Sequence[str],
    fact_date: str = "date", change_date: str = "date",
) -> DataFrame:
    """``facts`` with the ``values`` of the entity's latest change on or before their date; NULL if there is none.

    ``changes`` holds one row per entity and date. Its rows without a date or
    with a blank part of the entity match nothing. Facts without a date are
    kept and match nothing.
    """
    known = changes.dropna(subset=[*entity, change_date])
    merged = facts.select(
        *entity, F.col(fact_date).alias("_at"), F.lit(1).alias("_fact"), F.struct(*facts.columns).alias("_row")
    ).unionByName(
        known.select(
            *entity, F.col(change_date).alias("_at"), F.lit(0).alias("_fact"), F.struct(*values).alias("_change")
        ),
        allowMissingColumns=True,
    )
    series = Window.partitionBy(*entity).orderBy(F.col("_at").asc_nulls_first(), "_fact")
    latest = F.last("_change", ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = merged.select("_fact", "_row", latest.alias("_change")).where("_fact = 1")
    return found.select("_row.*", *[F.col(f"_change.{v}").alias(v) for v in values])


def unbroken_periods(changes: DataFrame, entity: Sequence[str], value: str, date_col: str = "date") -> DataFrame:
    """One row per entity and unbroken period of a value: ``entity, value, first_day, last_day``.

    A period lasts until the day before the entity's next different value;
    ``last_day`` is NULL while it lasts.
    """
    series = Window.partitionBy(*entity).orderBy(date_col)
    before = F.lag(F.struct(value)).over(series)
    begins = changes.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.struct(value)))
    return begins.select(
        *entity, value, F.col(date_col).alias("first_day"), F.date_sub(F.lead(date_col).over(series), 1).alias("last_day")
    )

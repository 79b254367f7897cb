"""Calendar completion of per-entity daily series.

Each row learns the entity's next date from a window and is repeated for the
days up to it. That takes one scan, one shuffle and no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.operators.windows import carry_forward


def _days_until_next(entity: Sequence[str], date_col: str, first: int) -> Column:
    """The dates from ``first`` days after this row to the day before the entity's next row."""
    start = F.date_add(date_col, first)
    following = F.lead(date_col).over(Window.partitionBy(*entity).orderBy(date_col))
    end = F.date_sub(F.coalesce(following, F.date_add(date_col, 1)), 1)
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY")))


def missing_dates(df: DataFrame, entity: Sequence[str], date_col: str = "date") -> DataFrame:
    """Dates strictly between an entity's first and last date on which it has no row."""
    present = df.filter(F.col(date_col).isNotNull()).select(*entity, date_col).distinct()
    gaps = present.withColumn("_gap", _days_until_next(entity, date_col, first=1))
    return gaps.select(*entity, F.explode("_gap").alias(date_col))


def fill_gaps(
    reduced: DataFrame,
    entity: Sequence[str],
    measures: Sequence[str],
    date_col: str = "date",
    flag: str = "is_filled",
) -> DataFrame:
    """Complete one-row-per-entity-and-date data over each entity's span.

    Missing dates carry every measure forward from the latest earlier reported
    date and are flagged in ``flag``. A blank entity part (for example a
    province-less row of a province panel) is an entity of its own.
    """
    reported = reduced.select(
        *entity,
        F.col(date_col).alias("_reported"),
        *[carry_forward(m, entity, [date_col]).alias(m) for m in measures],
        _days_until_next(entity, date_col, first=0).alias("_days"),
    )
    days = reported.withColumn(date_col, F.explode("_days"))
    return days.select(*entity, date_col, *measures, (F.col(date_col) != F.col("_reported")).alias(flag))

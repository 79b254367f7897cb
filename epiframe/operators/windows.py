"""Series operators over ordered rows: rolling means, lags, peaks and revisions.

All windows here run on data already reduced to one row per entity and date
(or month, or week), so the rows of one window partition are bounded by the
length of the calendar, not by the volume of raw reports. Frames count rows,
not days: a gap in the dates stretches the frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _window(partition: Sequence[str], order: Sequence[str]):
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return w.orderBy(*[F.col(c).asc_nulls_first() for c in order])


def rolling_mean(value: str, partition: Sequence[str], order: Sequence[str], rows: int = 7) -> Column:
    """Mean of ``value`` over this row and up to ``rows - 1`` rows before it (NULLs skipped)."""
    return F.avg(value).over(_window(partition, order).rowsBetween(-(rows - 1), Window.currentRow))


def previous(value: str, partition: Sequence[str], order: Sequence[str]) -> Column:
    """The value on the prior row of the partition; NULL on its first row."""
    return F.lag(value).over(_window(partition, order))


def previous_non_blank(value: str, partition: Sequence[str], order: Sequence[str]) -> Column:
    """The latest non-NULL value strictly before this row."""
    return F.last(value, ignorenulls=True).over(
        _window(partition, order).rowsBetween(Window.unboundedPreceding, -1)
    )


def carry_forward(value: str, partition: Sequence[str], order: Sequence[str]) -> Column:
    """The latest non-NULL value up to and including this row."""
    return F.last(value, ignorenulls=True).over(
        _window(partition, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def partition_max(value: str, partition: Sequence[str]) -> Column:
    return F.max(value).over(Window.partitionBy(*partition))


def with_difference(
    df: DataFrame,
    value: str,
    partition: Sequence[str],
    order: Sequence[str],
    previous_name: str,
    diff_name: str,
) -> DataFrame:
    """Add the prior row's value and ``value - prior``; NULL on the first row."""
    return df.withColumn(previous_name, previous(value, partition, order)).withColumn(
        diff_name, F.col(value) - F.col(previous_name)
    )


def downward_revisions(days: DataFrame, entity: Sequence[str], measures: Sequence[str], date_col: str = "date") -> DataFrame:
    """Every date on which a cumulative measure fell below its value on the entity's prior non-blank date.

    ``days`` holds one row per entity and date. The measures are stacked into
    ``(measure, value)`` rows, blanks dropped, and each value is compared with
    the previous one of the same entity and measure. Returns ``entity, date,
    measure, previous_value, value, drop`` with ``drop`` always positive.
    """
    stacked = days.select(
        *entity, date_col,
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])).alias("_m"),
    ).select(*entity, date_col, "_m.measure", "_m.value").filter(F.col("value").isNotNull())
    with_prev = stacked.withColumn("previous_value", previous("value", [*entity, "measure"], [date_col]))
    drops = with_prev.filter(F.col("value") < F.col("previous_value"))
    return drops.select(
        *entity, date_col, "measure", "previous_value", "value",
        (F.col("previous_value") - F.col("value")).alias("drop"),
    )

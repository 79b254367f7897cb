"""Keyed reductions that resolve repeated and revised rows.

Raw feeds repeat rows and revise counts. Reports reduce them to one row per
key (for example one row per country and date) by taking the largest value of
each count. These are plain grouped aggregates, so Spark combines partial
results inside each map task before the shuffle: a key holding a large share
of the rows shrinks to one row per task before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def largest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    blank_as_zero: bool = True,
    drop_blank: Sequence[str] = ("date",),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per distinct ``keys``: each measure is its largest value.

    With ``blank_as_zero`` a blank cell counts as 0 (so a key whose cells are
    all blank gets 0); otherwise blanks are skipped and a key whose cells are
    all blank gets NULL. Rows whose ``drop_blank`` columns are blank are
    dropped first. ``extra`` adds further aggregate columns.
    """
    src = df
    for c in drop_blank:
        if c in df.columns:
            src = src.filter(F.col(c).isNotNull())
    aggs = [
        (F.max(F.coalesce(F.col(m), F.lit(0))) if blank_as_zero else F.max(m)).alias(m)
        for m in measures
    ]
    return src.groupBy(*keys).agg(*aggs, *extra)


def latest_per_entity(
    df: DataFrame,
    entity: Sequence[str],
    measures: Sequence[str],
    date_col: str = "date",
    blank_as_zero: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Each entity's latest non-blank date with its measures on that date.

    Every measure is the largest value among the entity's rows on its latest
    date (blank as 0 with ``blank_as_zero``, else NULL when all are blank).
    ``carry`` columns come from one row of that date. One aggregation, no
    window: the latest date wins the comparison of ``(date, value)`` pairs.
    """
    src = df.filter(F.col(date_col).isNotNull())
    aggs = []
    for m in measures:
        value = F.coalesce(F.col(m), F.lit(0)) if blank_as_zero else F.col(m)
        aggs.append(F.max(F.struct(F.col(date_col).alias("d"), value.alias("v"))).alias(f"_{m}"))
    if carry:
        aggs.append(F.max(F.struct(F.col(date_col).alias("d"), *[F.col(c) for c in carry])).alias("_carry"))
    out = src.groupBy(*entity).agg(F.max(date_col).alias(date_col), *aggs)
    cols = [F.col(c) for c in entity] + [F.col(f"_carry.{c}").alias(c) for c in carry]
    cols += [F.col(date_col)] + [F.col(f"_{m}.v").alias(m) for m in measures]
    return out.select(*cols)

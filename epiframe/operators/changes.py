"""Rows that differ between two deliveries of a table.

Each group of rows with equal keys gets a digest: sums of row hashes, added for
one delivery and taken off for the other. Equal groups cancel out to zero, and
only the rows of the others are compared whole. Digests are combined inside each
task, so a new delivery of a long series moves few of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.operators.joins import join_small
from epiframe.session import materialize


def differing_groups(signed: DataFrame, columns: Sequence[str], group: Sequence[str], sign: str) -> DataFrame:
    """The keys of groups whose rows (``columns``) with ``sign`` 1 are not those with -1, repeats included."""
    # Blank cells alone don't enter Spark's hash, so it also takes which cells are blank.
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    # Sums of half hashes stay far below the largest number.
    halves = {"rows": F.lit(1), "low": row.bitwiseAND(F.lit(0xFFFFFFFF)), "high": F.shiftrightunsigned(row, 32)}
    digests = signed.groupBy(*group).agg(*[F.sum(F.col(sign) * half).alias(name) for name, half in halves.items()])
    return digests.where("rows <> 0 OR low <> 0 OR high <> 0").select(*group)


def changed_rows(before: DataFrame, after: DataFrame, group: Sequence[str]) -> DataFrame:
    """Every distinct row whose number of copies differs, with ``copies_before`` and ``copies_after``.

    Rows are equal when all columns are: blank equals blank and NaN equals NaN.
    ``group`` names key columns that keep groups small, such as an entity and its
    date; a blank key is a value of its own.
    """
    columns = before.columns
    both = before.withColumn("_sign", F.lit(-1).cast("long")).unionByName(after.withColumn("_sign", F.lit(1).cast("long")))
    # Too many keys for a broadcast are hashed in each task, so that whole rows are never sorted.
    differing = materialize(differing_groups(both, columns, group, "_sign")).hint("shuffle_hash")
    counted = join_small(both, differing, group, null_safe=True).groupBy(*columns).agg(
        F.count_if(F.col("_sign") < 0).alias("copies_before"), F.count_if(F.col("_sign") > 0).alias("copies_after")
    )
    return counted.where("copies_before <> copies_after")

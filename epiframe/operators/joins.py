"""Joins of a large fact table with a smaller side, and key salting.

``join_small`` broadcasts the small side only after checking that it really is
small: one job counts its rows and sums their size in bytes (text by its
encoded length, numbers and dates by their width), with one partial result per
task. Beyond either bound the join falls back to a shuffle join, where
adaptive execution splits a hot key's partition. ``salted_join`` spreads hot keys explicitly when the
smaller side is itself too large to copy to every worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField

from epiframe.session import materialize

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024

# Bytes a value of a fixed-width type takes.
_WIDTHS = {
    "boolean": 1, "tinyint": 1, "smallint": 2, "int": 4, "date": 4, "float": 4,
    "bigint": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8,
}


def _value_bytes(field: StructField):
    col = F.col(f"`{field.name}`")
    kind = field.dataType.simpleString()
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(col), F.lit(0))
    if kind in _WIDTHS:
        return F.lit(_WIDTHS[kind])
    if kind.startswith("decimal"):
        return F.lit(16)
    return F.coalesce(F.octet_length(F.to_json(F.struct(col))), F.lit(0))


def fits_broadcast(
    small: DataFrame,
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> bool:
    """True when ``small`` has at most ``max_rows`` rows taking at most ``max_bytes``.

    One job counts the rows and sums the bytes of their values; every task
    sends one partial count and sum, whatever the size of the side.
    """
    sizes = [_value_bytes(f) for f in small.schema.fields]
    row_bytes = sum(sizes[1:], sizes[0]) if sizes else F.lit(0)
    rows, size = small.agg(
        F.count(F.lit(1)), F.coalesce(F.sum(row_bytes), F.lit(0))
    ).first()
    return rows <= max_rows and size <= max_bytes


def join_small(
    fact: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
    derived: bool = False,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``fact`` with ``small`` on the columns ``on``, broadcasting a checked side.

    ``derived`` marks a small side computed from a large input (for example
    per-key statistics): it is materialized once so that the size check and
    the join do not both recompute it. With ``null_safe`` a NULL key matches a
    NULL key. Only ``inner`` and ``left`` joins keep the fact side whole, which
    is what broadcasting the right side supports.
    """
    on = list(on)
    if derived:
        small = materialize(small)
    side = F.broadcast(small) if fits_broadcast(small, max_broadcast_rows, max_broadcast_bytes) else small
    if not null_safe:
        return fact.join(side, on, how)
    return join_null_safe(fact, side, on, how)


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on the columns ``on`` where a NULL key part matches a NULL.

    The key columns appear once, taken from ``left`` (so ``how`` should keep
    the left side: inner, left, left_semi or left_anti). Spark plans the
    null-safe equality as an ordinary equi-join key, so hash and sort-merge
    joins apply as usual.
    """
    on = list(on)
    renamed = right.select(*[F.col(c).alias(f"_k_{c}") for c in on], *[c for c in right.columns if c not in on])
    cond = None
    for c in on:
        term = left[c].eqNullSafe(renamed[f"_k_{c}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined if how in ("left_semi", "semi", "left_anti", "anti") else joined.drop(*[f"_k_{c}" for c in on])


def salt_bucket(df: DataFrame, buckets: int, by: Sequence[str] | None = None):
    """A deterministic bucket in ``0..buckets-1`` from a hash of the row (or of ``by``)."""
    cols = [F.col(c) for c in (by or df.columns)]
    return F.pmod(F.xxhash64(*cols), F.lit(int(buckets))).cast("int")


def add_salt(df: DataFrame, key: str, buckets: int = 5, by: Sequence[str] | None = None) -> DataFrame:
    """Tag rows with ``salt`` in ``0..buckets-1`` and ``salted_key = key || '_' || salt``.

    The salt is a hash of the row's content, so rerunning gives the same salts
    and exact repeats share one. A NULL key gives a NULL ``salted_key``.
    """
    salted = df.withColumn("salt", salt_bucket(df, buckets, by))
    return salted.withColumn(
        "salted_key",
        F.when(F.col(key).isNotNull(), F.concat(F.col(key), F.lit("_"), F.col("salt").cast("string"))),
    )


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    buckets: int = 5,
    dim_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Inner equi-join on ``key`` with every key spread over ``buckets`` shuffle partitions.

    Each fact row gets a hash salt; each dimension row is copied once per salt.
    Joining on ``(key, salt)`` sends a hot key's fact rows to ``buckets``
    different tasks while every copy finds its single dimension row, so the
    result equals the plain inner join. Helper columns are dropped.
    """
    keep = [c for c in (dim_columns or dim.columns) if c != key]
    salted_fact = fact.withColumn("_salt", salt_bucket(fact, buckets))
    copies = dim.select(key, *keep).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(int(buckets) - 1)))
    )
    joined = salted_fact.join(copies.hint("merge"), [key, "_salt"], "inner")
    return joined.select(*fact.columns, *keep)

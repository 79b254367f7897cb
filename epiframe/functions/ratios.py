"""Ratio expressions with explicit zero-denominator policies.

Reports differ in what a zero denominator means, and each keeps its own
policy:

* ``"nonzero"``  - the ratio where the denominator is not 0, else 0;
* ``"positive"`` - the ratio where the denominator is above 0, else 0;
* ``"null"``     - NULL where the denominator is 0 or unknown.

Ratios are computed as ``(numerator / denominator) * scale`` in that order, so
floating-point results agree with other engines evaluating the same formula.
Division never raises, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: ColumnLike, denominator: ColumnLike, scale: float = 1.0, zero: str = "null") -> Column:
    """``numerator / denominator * scale`` under the zero policy ``zero``."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    value = F.try_divide(num, den)
    if scale != 1.0:
        value = value * F.lit(float(scale))
    if zero == "null":
        return F.when(den != 0, value)
    if zero == "nonzero":
        return F.when(den != 0, value).otherwise(F.lit(0.0))
    if zero == "positive":
        return F.when(den > 0, value).otherwise(F.lit(0.0))
    raise ValueError(f"unknown zero policy {zero!r}")


def percentage(numerator: ColumnLike, denominator: ColumnLike, zero: str = "positive") -> Column:
    return ratio(numerator, denominator, 100.0, zero)


def per_thousand(numerator: ColumnLike, denominator: ColumnLike, zero: str = "null") -> Column:
    return ratio(numerator, denominator, 1000.0, zero)


def round_half_up(value: ColumnLike, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals."""
    return F.round(_col(value), digits)


def growth_pct(current: ColumnLike, previous: ColumnLike) -> Column:
    """``(current - previous) / previous * 100``; NULL when previous is 0 or NULL."""
    cur = _col(current).cast("double")
    prev = _col(previous).cast("double")
    return F.when(prev != 0, F.try_divide(cur - prev, prev) * F.lit(100.0))

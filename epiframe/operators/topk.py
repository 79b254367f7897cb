"""Deterministic top-k and ordered reports.

``orderBy`` directly followed by ``limit`` plans as a single top-k node: each
task keeps only its best ``k`` rows and the partial lists are merged, so no
full sort of the input happens. Ties are always broken by the natural key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def top_k(df: DataFrame, k: int, by: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` in the order ``by``; all rows if fewer."""
    return df.orderBy(*by).limit(int(k))

"""Normal form of place names, for matching names that differ only in spelling details."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _folded(names: pd.Series) -> pd.Series:
    """Trimmed, without trailing '*', case-folded and decomposed (NFD); Spark has neither of the last two."""

    def fold(name: str | None) -> str | None:
        if name is None:
            return None
        return unicodedata.normalize("NFD", name.strip().rstrip("*").strip().casefold())

    return names.map(fold)


def normal_name(c: str | Column) -> Column:
    """Drop trailing '*', trim white space, fold case and strip accents.

    Accents are removed by decomposing the text and dropping combining marks,
    so ``'Côte '``, ``'COTE* '`` and ``'cote'`` share the normal form ``'cote'``.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(_folded(col), r"\p{M}+", "")

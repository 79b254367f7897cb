"""Column cleaning: blank counts to zero, text to numbers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, IntegerType


def zero(c: str | Column) -> Column:
    """A count with blank read as 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(0))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (LongType, IntegerType, DoubleType))]


WHITE_SPACE = " \t\n\x0b\f\r\u00a0"


def trimmed(text: str | Column) -> Column:
    """``text`` without white space of any kind at its ends."""
    return F.trim(F.col(text) if isinstance(text, str) else text, F.lit(WHITE_SPACE))


def fill_numeric_nulls(df: DataFrame, value: int = 0, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace blank numeric cells by ``value``; text and dates stay blank.

    NaN and infinite values are values, not blanks, and are kept.
    """
    targets = list(columns) if columns is not None else numeric_columns(df)
    if not targets:
        return df
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(value).cast(types[c])) for c in targets}
    )


def text_to_long(c: str | Column) -> Column:
    """Text to a 64-bit integer through a decimal number.

    ``'12'`` and ``'12.0'`` both give 12; empty or unparseable text gives NULL.
    Fractions are truncated toward zero.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col).try_cast("decimal(38,10)").try_cast("bigint")


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns in place; text bound for an integer goes through a decimal."""
    out = {}
    for name, target in types.items():
        if target in ("bigint", "long", "int", "integer") and df.schema[name].dataType.simpleString() == "string":
            out[name] = text_to_long(name).try_cast(target)
        else:
            out[name] = F.col(name).try_cast(target)
    return df.withColumns(out)

"""Shared helpers: build small tables and compare result rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, SparkSession

from epiframe.schemas import spec

TABLES = (
    "county_daily", "country_daily", "province_daily", "global_daily", "country_latest", "country_profile", "country_snapshots",
)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A table with the full declared schema of ``name``; unspecified columns are blank."""
    s = spec(name)
    data = [tuple(_coerce(r.get(c), t.simpleString()) for c, t in s.columns) for r in rows]
    return spark.createDataFrame(data, s.schema)


def _coerce(v, kind):
    if v is None:
        return None
    if kind == "date" and isinstance(v, str):
        return dt.date.fromisoformat(v)
    if kind == "double":
        return float(v)
    return v


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}")
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def as_dicts(df: DataFrame) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con

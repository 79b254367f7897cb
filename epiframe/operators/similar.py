"""The most similar series of each series, by correlation.

Series are standardised, so that the correlation of two is the product of their
vectors. They are dealt into blocks, and every pair of blocks is multiplied as
one task's matrix product. Each product keeps the best few per series, so the
matrix of all pairs never exists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.session import materialize

BLOCK = 1_000


def _standardised(series: np.ndarray) -> np.ndarray:
    values = np.stack([np.asarray(s, dtype=float) for s in series])
    values -= values.mean(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _best_of(names: np.ndarray, others: np.ndarray, products: np.ndarray, keep: int) -> pd.DataFrame:
    """Per row of ``products``, its ``keep`` largest values; ties by the order of ``others``."""
    order = np.argsort(-products, axis=1, kind="stable")[:, :keep]
    rows = np.repeat(np.arange(len(names)), order.shape[1])
    found = pd.DataFrame(
        {"name": names[rows], "other": others[order.ravel()], "correlation": products[rows, order.ravel()]}
    )
    return found[found["correlation"] > -np.inf]


def _compare_blocks(keep: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                names, others = np.array(row.names, dtype=object), np.array(row.other_names, dtype=object)
                products = np.clip(_standardised(row.series) @ _standardised(row.other_series).T, -1, 1)
                if row.block == row.other_block:
                    products = (products + products.T) / 2
                    np.fill_diagonal(products, -np.inf)
                else:
                    yield _best_of(others, names, products.T, keep)
                yield _best_of(names, others, products, keep)

    return compare


def most_similar(series: DataFrame, name: str, values: str, keep: int = 5, block: int = BLOCK) -> DataFrame:
    """The ``keep`` best correlated other series of each: ``name, rank, other, correlation``.

    ``series`` has one row per name, with arrays of equal length. A constant
    series has no correlation and is left out. Ties go to the name first in
    binary order.
    """
    varied = materialize(
        series.select(F.col(name).alias("name"), F.col(values).alias("values")).where(
            F.array_min("values") < F.array_max("values")
        )
    )
    blocks = -(-varied.count() // block)
    if not blocks:
        return varied.select("name", F.lit(0).alias("rank"), F.col("name").alias("other"), F.lit(0.0).alias("correlation"))
    packed = (
        varied.groupBy(F.pmod(F.xxhash64("name"), F.lit(blocks)).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("name", "values"))).alias("all"))
        .select("block", F.col("all.name").alias("names"), F.col("all.values").alias("series"))
    )
    packed = materialize(packed)
    visits = packed.withColumn("other_block", F.explode(F.sequence("block", F.lit(blocks - 1).cast("long"))))
    others = packed.select(*[F.col(c).alias(f"other_{c}") for c in packed.columns])
    # One row is a product of two blocks, so each is a task of its own.
    pairs = visits.join(others, "other_block").repartition("block", "other_block")
    found = pairs.mapInPandas(_compare_blocks(keep), "name string, other string, correlation double")
    best = Window.partitionBy("name").orderBy(F.col("correlation").desc(), "other")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)
    return ranked.select("name", "rank", "other", "correlation")

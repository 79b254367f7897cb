"""Connected components of a link table that never leaves the cluster.

Alternates two steps until the links stop changing: every node passes its
smallest neighbour to its larger neighbours, then to its smaller ones. Chains
shorten by half or more each time, so a few rounds reach stars around the
smallest node of each component. Minima are combined before they are shuffled,
so a node with most of the links costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.session import materialize


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    mark = F.pmod(F.xxhash64("node", "root"), F.lit(1 << 40))
    return tuple(links.agg(F.count(F.lit(1)), F.sum(mark), F.bit_xor(F.xxhash64("root", "node"))).first())


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node in its neighbourhood."""
    both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    smallest = both.groupBy("node").agg(F.min("root").alias("least"))
    smallest = smallest.withColumn("least", F.least("node", "least"))
    return (
        both.join(smallest, "node")
        .where(F.col("root") > F.col("node"))
        .select(F.col("root").alias("node"), F.col("least").alias("root"))
    )


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(smallest, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(smallest.select("node", F.col("least").alias("root"))).where(F.col("node") != F.col("root"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for all nodes but the roots.

    Links have no direction; repeats, loops and links with a NULL end change nothing.
    """
    current = materialize(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
    )
    before, now = None, _state(current)
    while now != before:
        current = materialize(_smaller_to_smallest(_larger_to_smallest(current).distinct()).distinct())
        before, now = now, _state(current)
    return current

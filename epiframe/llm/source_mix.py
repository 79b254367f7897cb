"""Mix the sources of a corpus to target weights.

Every source gets a budget of words. A budget is spent in whole passes over the
source first; what is left buys a weighted sample without replacement, drawn by
the exponential keys of Efraimidis and Spirakis: ``-ln(u) / quality``, smallest
first, until the words run out. Running sums go over key ranges of even size, so
one source may hold most of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.llm.text import count_spaced_words, read_documents
from epiframe.operators.joins import join_null_safe
from epiframe.session import materialize


def markup_quality(text: Column) -> Column:
    """A weight in (0, 1] that falls as symbols of markup and noise outnumber the words."""
    symbols = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[#$%&*|<>{}\\^~=]"))
    return 1.0 / (1.0 + symbols / (count_spaced_words(text) + 1))


def allot_budgets(
    totals: DataFrame, weights: Sequence[float] = (5, 2, 1), volume: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources by code point, NULL last, take the ``weights`` in turn and share
    ``volume`` times all words by weight. No target exceeds ``most`` times its
    source; the excess goes to the other sources by weight. Sources fill up in
    the order of size over weight, so running sums over that order give the
    final share in one pass. The windows hold one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"),
    )
    everyone = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy("fills_at", F.col("source").isNull(), "source")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    ranked = totals.withColumn("weight", weight).withColumn(
        "fills_at", most * F.col("source_size") / F.col("weight")
    )
    left = volume * F.sum("source_size").over(everyone) - F.coalesce(
        most * F.sum("source_size").over(earlier), F.lit(0.0)
    )
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    shared = ranked.withColumn("place", F.row_number().over(order)).withColumn("level", left / weight_left)
    # The first source that its share doesn't fill sets the level for all after it.
    first = F.min(F.when(F.col("level") < F.col("fills_at"), F.struct("place", "level"))).over(everyone)
    target = F.when(
        first.isNull() | (F.col("place") < first["place"]), most * F.col("source_size")
    ).otherwise(first["level"] * F.col("weight"))
    return shared.select("source", "source_size", target.cast("double").alias("target"))


def in_key_ranges(keyed: DataFrame) -> DataFrame:
    """Add ``range``, which rises with ``key`` within a source.

    Spark samples the keys for the borders, so ranges are even whatever the
    qualities are. Where the borders fall changes no running sum.
    """
    return materialize(
        keyed.repartitionByRange("source", "key").withColumn("range", F.spark_partition_id()), required=True
    )


def mix_sources(
    docs: DataFrame,
    quality: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    volume: float = 1.5,
    most: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """Words taken from every document so that the sources meet their budgets.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``,
    ``repeats`` (whole passes) and ``quality``, one row per row of ``docs``.
    ``quality`` weighs a document's chance in the partial pass; by default it
    falls with the share of markup symbols. The last document that the words
    reach is cut to fit. NULL text has size 0 and is never taken; a NULL source
    is a source of its own. The draw hashes the identifier, so reruns agree;
    rows that repeat an identifier tie and are told apart by size only.
    """
    weight = markup_quality(F.col(text_col)) if quality is None else quality
    weight = F.greatest(F.coalesce(weight.cast("double"), F.lit(1.0)), F.lit(1e-6))
    sized = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            count_spaced_words(F.col(text_col)).alias("size"),
            weight.alias("quality"),
        )
    )
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = in_key_ranges(sized.withColumn("key", -F.log(uniform) / F.col("quality")))

    sums = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    totals = sums.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    earlier = (
        Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = sums.select(
        "source", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("range_start")
    )
    plan = join_null_safe(starts, allot_budgets(totals, weights, volume, most), ["source"])

    within = (
        Window.partitionBy("source", "range")
        .orderBy("key", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before = F.col("range_start") + F.coalesce(F.col("sum_before"), F.lit(0))
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budget = F.round(F.col("target") - F.col("repeats") * F.col("source_size")).cast("long")
    return (
        join_null_safe(keyed.withColumn("sum_before", F.sum("size").over(within)), plan, ["source", "range"])
        .withColumn("repeats", repeats.cast("long"))
        .withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), budget - before)))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("repeats") * F.col("size") + F.col("part")).cast("long").alias("taken"),
            "repeats",
            "quality",
        )
    )


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with fixed shares per source takes."""
    return mix_sources(read_documents(spark, root))

"""Find benchmark passages in a corpus with a positional inverted index.

Test items are cut into windows of consecutive words. Each window names its
rarest terms, by their count over the whole corpus, and only those terms get
posting lists. A posting less its term's offset in the window is a place where
the window could start; where the lists of all chosen terms name the same
place, the text itself is compared word by word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.llm.text import ascii_lower, plain_words, read_documents, sent_whole
from epiframe.operators.joins import join_null_safe
from epiframe.session import materialize


def item_windows(
    items: DataFrame, length: int = 10, id_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """Distinct windows of the items' words: ``window``, ``terms`` and the ``items`` that hold it.

    An item of fewer words than ``length`` is one window; one without words has none.
    """
    last = F.greatest(F.size("words") - length, F.lit(0))
    return (
        items.select(
            F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"),
            F.transform(plain_words(F.col(text_col)), ascii_lower).alias("words"),
        )
        .where(F.size("words") > 0)
        .select("item", "words", F.explode(F.sequence(F.lit(0), last)).alias("start"))
        .select("item", F.slice("words", F.col("start") + 1, F.lit(length)).alias("terms"))
        .groupBy("terms")
        .agg(F.collect_set("item").alias("items"))
        .select(F.xxhash64("terms").alias("window"), "terms", "items")
    )


def _anchors(tokens: DataFrame, windows: DataFrame, anchors: int) -> DataFrame:
    """The rarest ``anchors`` terms of every window with their offsets, by counts over all ``tokens``.

    A window with a term that the corpus lacks can't occur and is left out.
    ``anchor`` is the term's bit, ``all_anchors`` the bits of all of them.
    """
    placed = windows.select("window", F.size("terms").alias("length"), F.posexplode("terms").alias("offset", "term"))
    vocabulary = materialize(placed.select("term").distinct())
    uses = tokens.join(sent_whole(vocabulary), "term").groupBy("term").agg(F.count(F.lit(1)).alias("uses"))
    by_window = Window.partitionBy("window")
    return (
        placed.join(uses, "term")
        .withColumn("known", F.count(F.lit(1)).over(by_window))
        .withColumn("rank", F.row_number().over(by_window.orderBy("uses", "term", "offset")))
        .where((F.col("known") >= F.col("length")) & (F.col("rank") <= anchors))
        .select(
            "term",
            "window",
            "offset",
            F.expr("shiftleft(1, rank - 1)").alias("anchor"),
            F.expr(f"shiftleft(1, least(length, {int(anchors)})) - 1").alias("all_anchors"),
        )
    )


def find_items(
    docs: DataFrame,
    items: DataFrame,
    length: int = 10,
    anchors: int = 2,
    near_share: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Where windows of ``length`` words of the test items occur in each document.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence),
    ``matches`` (``start``, ``length`` and ``items`` of each exact occurrence,
    in text order), ``items`` (distinct identifiers as sorted text) and
    ``n_near``: places where the window's rarest terms stand at their distance
    and at least ``near_share`` of its words lie in the same span, in any order.
    One row per row of ``docs``; NULL and empty texts have no words. A NULL
    item identifier counts as empty text.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("version")
    )
    tokens = texts.select(
        "doc_id", "version", F.posexplode(plain_words(F.col("text"))).alias("position", "word")
    ).select("doc_id", "version", "position", ascii_lower(F.col("word")).alias("term"))
    windows = materialize(item_windows(items, length, item_id_col, item_text_col))
    index = materialize(_anchors(tokens, windows, anchors))

    places = (
        tokens.join(sent_whole(index), "term")
        .withColumn("start", F.col("position") - F.col("offset"))
        .groupBy("doc_id", "version", "window", "start", "all_anchors")
        .agg(F.bit_or("anchor").alias("found"))
        .where((F.col("found") == F.col("all_anchors")) & (F.col("start") >= 0))
        .join(sent_whole(windows), "window")
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("start", F.size("terms").alias("length"), "terms", "items")).alias("places"))
    )

    def there(place):
        return F.transform(F.slice("words", place["start"] + 1, place["length"]), ascii_lower)

    def is_near(place):
        shared = F.size(F.array_intersect(there(place), place["terms"]))
        return shared >= near_share * F.size(F.array_distinct(place["terms"]))

    def cover(done, match):
        end = match["start"] + match["length"]
        new = F.greatest(F.lit(0), end - F.greatest(done["end"], match["start"]))
        return F.struct(F.greatest(done["end"], end).alias("end"), (done["words"] + new).alias("words"))

    exact = F.filter("places", lambda place: there(place) == place["terms"])
    matches = F.array_sort(F.transform(exact, lambda m: F.struct(m["start"], m["length"], m["items"])))
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return (
        join_null_safe(texts, places, ["doc_id", "version"], "left")
        .select("doc_id", "places", plain_words(F.col("text")).alias("words"))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            matches.alias("matches"),
            F.coalesce(F.size(F.filter("places", is_near)), F.lit(0)).alias("n_near"),
        )
        .select(
            "doc_id",
            "n_words",
            F.coalesce(F.aggregate("matches", nothing, cover)["words"], F.lit(0)).cast("long").alias("n_hit"),
            "matches",
            F.coalesce(
                F.array_sort(F.array_distinct(F.flatten(F.transform("matches", lambda m: m["items"])))),
                F.array().cast("array<string>"),
            ).alias("items"),
            F.greatest("n_near", F.lit(0)).cast("long").alias("n_near"),
        )
    )


def run_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    found = find_items(read_documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )

"""Spelling variants: words one edit apart, each led to its commonest form.

Two words one edit apart share most pairs of adjacent letters. All pairs are
ordered from rare to common. A word's prefix is its three rarest pairs and all
pairs as rare as those; two of them that don't overlap are its pivots. One edit
spoils at most one pivot, so of two such words the one whose prefix ends
earlier has a pivot in the other's prefix. The edit lies on one side of that
pivot, and the other side is equal in both words: this is what words are joined
on, and it limits lengths and positions as well. The edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.text import ascii_lower
from epiframe.session import materialize

# Letters of western European languages.
LETTERS = r"[A-Za-zÀ-ÿ]+"
# Pairs of letters are counted in so many buckets, whatever the alphabet.
PAIR_BUCKETS = 1 << 16
PREFIX = 3


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``run`` for every run of letters in the texts, A-Z in lower case; none for NULL."""
    runs = F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(LETTERS), F.lit(0))
    return docs.select(id_col, F.explode(runs).alias("run"))


def count_words(runs: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and its number of occurrences ``n``, for words that are long and common enough."""
    words = runs.where(F.char_length("run") >= min_letters).groupBy(F.col("run").alias("word"))
    return words.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def choose_pivots(places: list[int], cost: list[int]) -> tuple[int, int]:
    """The two of ``places`` (ascending) at least two apart whose summed cost is least.

    ``apart`` is the cheapest place that is at least two before the current one.
    """
    best, apart, waiting = None, None, []
    for place, price in zip(places, cost, strict=True):
        while waiting and waiting[0][1] <= place - 2:
            apart = min(apart or waiting[0], waiting[0])
            waiting.pop(0)
        if apart and (best is None or apart[0] + price < best[0]):
            best = (apart[0] + price, apart[1], place)
        waiting.append((price, place))
    return best[1], best[2]


def _pair_bucket(pair: str) -> int:
    return crc32(pair.encode("utf-8", "surrogatepass")) % PAIR_BUCKETS


def _pair_counts(words: DataFrame) -> np.ndarray:
    """How many words have a pair in each bucket; at most ``PAIR_BUCKETS`` rows reach the driver."""
    starts = F.sequence(F.lit(1), F.char_length("word") - 1)
    pairs = words.where(F.char_length("word") > 1).select(
        F.explode(F.transform(starts, lambda i: F.substring("word", i, F.lit(2)))).alias("pair")
    )
    bucket = F.crc32(F.col("pair").cast("binary")) % PAIR_BUCKETS
    counts = np.zeros(PAIR_BUCKETS, dtype=np.int64)
    for row in pairs.groupBy(bucket.alias("bucket")).count().collect():
        counts[row["bucket"]] = row["count"]
    return counts


def _with_pivots(words: DataFrame) -> DataFrame:
    """``words`` with ``reach`` (the rank its prefix ends at) and the places of ``prefix`` and ``pivots``."""
    counts = _pair_counts(words)
    ranks = np.empty(PAIR_BUCKETS, dtype=np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(PAIR_BUCKETS)
    shared = words.sparkSession.sparkContext.broadcast((counts, ranks))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, ranks = shared.value
        known: dict[str, int] = {}
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"], strict=True):
                buckets = []
                for pair in map(str.__add__, word, word[1:]):
                    if pair not in known:
                        known[pair] = _pair_bucket(pair)
                    buckets.append(known[pair])
                rank = ranks[buckets]
                reach = np.partition(rank, PREFIX - 1)[PREFIX - 1]
                prefix = np.flatnonzero(rank <= reach).tolist()
                pivots = choose_pivots(prefix, [int(counts[buckets[i]]) for i in prefix])
                rows.append((word, n, int(reach), prefix, pivots))
            yield pd.DataFrame(rows, columns=["word", "n", "reach", "prefix", "pivots"])

    schema = "word string, n long, reach long, prefix array<int>, pivots array<int>"
    return words.select("word", "n").mapInPandas(choose, schema)


def _sides(words: DataFrame, places: str) -> DataFrame:
    """The text up to and including the pair at each place, and the text from it on."""
    at = words.select("word", "n", "reach", F.explode(places).alias("at"))
    left = F.substring("word", F.lit(1), F.col("at") + 2)
    right = F.substring("word", F.col("at") + 1, F.char_length("word"))
    sides = F.array(
        F.struct(F.lit("left").alias("side"), left.alias("part")),
        F.struct(F.lit("right").alias("side"), right.alias("part")),
    )
    return at.select("word", "n", "reach", F.inline(sides))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words exactly one edit apart, in both directions: ``word, near, near_n``.

    ``words`` holds distinct words of four letters or more with their ``n``.
    """
    chosen = materialize(_with_pivots(words), required=True)
    lengths = F.array(*[F.char_length("word") + d for d in (-1, 0, 1)])
    pivots = _sides(chosen, "pivots").select("*", F.explode(lengths).alias("length"))
    prefixes = _sides(chosen, "prefix").select(
        "side", "part", F.char_length("word").alias("length"),
        F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("reach").alias("other_reach"),
    )
    found = pivots.join(prefixes, ["side", "part", "length"]).where(
        (F.col("reach") <= F.col("other_reach"))
        & (F.col("word") != F.col("other"))
        & (F.levenshtein("word", "other", 1) == 1)
    )
    both = F.array(
        F.struct(F.col("word"), F.col("other").alias("near"), F.col("other_n").alias("near_n")),
        F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return found.select(F.inline(both)).distinct()


def _follow(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` reached by following ``form`` to its end.

    Each round doubles the steps taken. A form is far commoner than its word,
    so chains are short and never return.
    """
    current = materialize(forms.select("word", F.col("form").alias("root")), required=True)
    while True:
        ahead = current.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        moved = current.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root"), "ahead")
        moved = materialize(moved, required=True)
        current = moved.drop("ahead")
        if moved.where(F.col("ahead").isNotNull()).isEmpty():
            return current


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Every word with its form, the commonest word one edit away if that is ``ratio`` times as common.

    ``words`` holds distinct words of four letters or more and their
    occurrences ``n`` (see ``count_words``). Of equally common forms the first
    in code point order counts. ``root`` is the last word reached from form to
    form, the word itself without one. ``n_near`` counts the words one edit
    away, ``form_n`` is the form's ``n``. An empty table gives an empty table.
    """
    words = materialize(words.select("word", "n"), required=True)
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    common = -F.col("best.less") >= ratio * F.col("n")
    judged = materialize(
        words.join(best, "word", "left").select(
            "word",
            F.when(common, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        ),
        required=True,
    )
    roots = _follow(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

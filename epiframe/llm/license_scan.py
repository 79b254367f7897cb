"""Find license notices by diagonal voting.

Every pair of neighbouring words in the corpus is hashed and joined to the same
pair in the license templates. A match votes for its diagonal, the word at which
the template would start. A diagonal with all votes is a verbatim notice;
neighbouring diagonals are merged, so that a notice with words added or left out
still gathers its votes. Its pairs are then aligned with the template in order,
and it counts if enough of the template is covered by one alignment.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.llm.text import ascii_lower, plain_words, read_documents, sent_whole
from epiframe.operators.joins import join_null_safe

# Phrases that name a license; each verbatim place is counted.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# Opening words of well-known notices, matched loosely, with the label they give.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("cc-by", "licensed under cc by"),
    ("cc-by", "creative commons attribution"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("proprietary", "all rights reserved"),
)

# A template's votes are kept as bits of one number.
_MOST_PAIRS = 63


def _pairs(words):
    return F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
        F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
        lambda a, b: F.xxhash64(a, b),
    )


def template_pairs(
    spark: SparkSession, phrases: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]]
) -> DataFrame:
    """Hashed word pairs of the templates with their place; long notices are cut into parts."""
    rows = [(f"phrase {i}", label, True, text.split()) for i, (label, text) in enumerate(phrases)]
    for i, (label, text) in enumerate(notices):
        words = text.split()
        for start in range(0, max(1, len(words) - 1), _MOST_PAIRS):
            rows.append((f"notice {i} {start}", label, False, words[start : start + _MOST_PAIRS + 1]))
    table = spark.createDataFrame(rows, "template string, label string, is_phrase boolean, words array<string>")
    return table.select(
        "template",
        "label",
        "is_phrase",
        (F.size("words") - 1).alias("pairs"),
        F.posexplode(_pairs(F.col("words"))).alias("place", "pair"),
    )


def align(starts: Sequence[int], votes: Sequence[int], drift: int) -> tuple[int, int, int]:
    """The most template pairs that follow each other in the text too, and the words they span.

    A word of the text stands for one word of the template at most, and a step
    moves to a diagonal at most ``drift`` words away.
    """
    hits = sorted(
        (int(s) + place, place) for s, v in zip(starts, votes, strict=True) for place in range(_MOST_PAIRS) if int(v) >> place & 1
    )
    chains: dict[tuple[int, int], tuple[int, int]] = {}
    best = (0, 0, 0)
    for at, place in hits:
        chains = {k: c for k, c in chains.items() if k[0] >= at - _MOST_PAIRS - drift}
        before = [
            c
            for (a, p), c in chains.items()
            if (a, p) == (at - 1, place - 1) or (a < at - 1 and p < place - 1 and abs(at - place - a + p) <= drift)
        ]
        count, begin = max(before, default=(0, at))
        chains[at, place] = (count + 1, begin)
        best = max(best, (count + 1, begin, at + 2))
    return best


def _uncovered(spans):
    """``spans`` without notices inside a longer one, or a fuller one of equal length, of another label."""

    def covers(other, span):
        size, other_size = span["end"] - span["start"], other["end"] - other["start"]
        better = (other_size > size) | ((other_size == size) & (other["share"] > span["share"]))
        around = (other["start"] <= span["start"]) & (other["end"] >= span["end"])
        return ~other["is_phrase"] & (other["label"] != span["label"]) & around & better

    return F.filter(spans, lambda span: span["is_phrase"] | ~F.exists(spans, lambda other: covers(other, span)))


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    drift: int = 2,
    least_share: float = 0.75,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """License notices per document.

    ``phrases`` and ``notices`` are (label, lower-case words) of two words or
    more. Returns ``doc_id``, ``n_words``, ``spans`` (``start``, ``end``,
    ``label``, ``is_phrase`` and ``share`` of the template found; the end is
    exclusive), one row per row of ``docs``. Phrases are verbatim; a notice
    needs ``least_share`` of its word pairs on diagonals at most ``drift``
    words apart, in the order of the template, and gives way to a longer notice
    of another label around it. NULL and empty texts have no words and no spans.
    """

    @F.pandas_udf("found int, start int, end int")
    def aligned(starts: pd.Series, votes: pd.Series) -> pd.DataFrame:
        rows = [align(s, v, drift) for s, v in zip(starts, votes, strict=True)]
        return pd.DataFrame(rows, columns=["found", "start", "end"])

    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("version")
    )
    templates = sent_whole(template_pairs(docs.sparkSession, phrases, notices))
    words = plain_words(ascii_lower(F.coalesce(F.col("text"), F.lit(""))))
    template = ["template", "label", "is_phrase", "pairs"]
    diagonals = (
        texts.select("doc_id", "version", words.alias("words"))
        .select("doc_id", "version", F.posexplode(_pairs(F.col("words"))).alias("position", "pair"))
        .join(templates, "pair")
        .groupBy("doc_id", "version", *template, (F.col("position") - F.col("place")).alias("start"))
        .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("votes"))
    )
    in_order = Window.partitionBy("doc_id", "version", "template").orderBy("start")
    apart = F.col("is_phrase") | (F.col("start") - F.lag("start", 1, -1000000).over(in_order) > drift)
    enough = F.when(F.col("is_phrase"), 1.0).otherwise(least_share)
    found = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("merged", F.sum("apart").over(in_order))
        .groupBy("doc_id", "version", *template, "merged")
        .agg(
            F.bit_or("votes").alias("all_votes"),
            F.collect_list("start").alias("starts"),
            F.collect_list("votes").alias("votes"),
        )
        .where(F.bit_count("all_votes") / F.col("pairs") >= enough)
        .withColumn("aligned", aligned("starts", "votes"))
        .withColumn("share", F.col("aligned.found") / F.col("pairs"))
        .where(F.col("share") >= enough)
        .groupBy("doc_id", "version")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        F.col("aligned.start").alias("start"),
                        F.col("aligned.end").alias("end"),
                        "label",
                        "is_phrase",
                        "share",
                    )
                )
            ).alias("spans")
        )
        .withColumn("spans", _uncovered(F.col("spans")))
    )
    counted = texts.select("doc_id", "version", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    return join_null_safe(counted, found, ["doc_id", "version"], "left").select("doc_id", "n_words", "spans")


def _labels(spans):
    return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")


def run_license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License labels per document, with the places that name one of the common licenses."""
    found = scan_licenses(read_documents(spark, root)).withColumn(
        "spans", F.coalesce("spans", F.from_json(F.lit("[]"), "array<struct<start:int,end:int,label:string,is_phrase:boolean,share:double>>"))
    )
    named = F.filter("spans", lambda s: s["is_phrase"])
    starts = F.transform("named", lambda s: s["start"].cast("long"))
    return found.withColumn("named", named).select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _labels("named").alias("base_labels"),
        _labels("spans").alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )

"""Near duplicates by SimHash, compared on vertical bit planes.

A text's fingerprint takes each bit by majority over the hashes of its word
shingles. Fingerprints within the radius agree on at least one choice of whole
blocks, so they meet in a bucket of that choice. A bucket stores its
fingerprints as bit planes, 64 of them to a machine word: one XOR per plane
compares 64 at once, carry-save counters add the differing bits, and words in
which every distance has passed the radius are dropped on the way.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.components import connected_components
from epiframe.llm.text import read_documents, sent_whole
from epiframe.session import materialize

BITS = 64
# Distinct fingerprints a bucket should hold on average.
BUCKET_ROWS = 1000
# A fuller bucket is cut into blocks of this size, and every two blocks meet in a group of their own.
BLOCK_ROWS = 8000
# Pairs compared at once; bounds the memory of a comparison.
_PAIRS_AT_ONCE = 1 << 22
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], seed) for a, b in spans], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * ones > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(
    docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint, for every row of ``docs``."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), of_texts(F.col(text_col)).alias("bits"))


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Plane ``b`` holds bit ``b`` of every value, 64 values to a word; the tail is zero."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    padded = np.zeros((BITS, -(-len(values) // 64) * 64), dtype=np.uint8)
    padded[:, : len(values)] = bits
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def close_pairs(queries: np.ndarray, planes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of queries and stored values that differ in at most ``radius`` bits.

    The zero tail of the last word takes part; the caller drops positions past the end.
    """
    words = planes.shape[1]
    query, word = np.repeat(np.arange(len(queries)), words), np.tile(np.arange(words), len(queries))
    counters = [np.zeros(len(query), dtype=np.uint64) for _ in range(radius.bit_length() + 1)]
    passed = np.zeros(len(query), dtype=np.uint64)
    for plane in range(BITS):
        flip = np.where((queries >> np.uint64(plane)) & np.uint64(1), _ALL, np.uint64(0))
        carry = planes[plane][word] ^ flip[query]
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        passed |= carry
        if plane % 8 == 7:
            far, equal = passed.copy(), np.full(len(query), _ALL)
            for i in reversed(range(len(counters))):
                if radius >> i & 1:
                    equal &= counters[i]
                else:
                    far |= equal & counters[i]
                    equal &= ~counters[i]
            keep = np.flatnonzero(far != _ALL)
            query, word, passed, far = query[keep], word[keep], passed[keep], far[keep]
            counters = [c[keep] for c in counters]
    near = np.unpackbits((~far).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, bit = np.nonzero(near)
    return query[row], word[row] * 64 + bit


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the sets of each pair; a set's label is its smallest position."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        if not apart.any():
            return labels
        parent = np.arange(len(labels))
        np.minimum.at(parent, high[apart], low[apart])
        while (parent[parent] != parent).any():
            parent = parent[parent]
        labels = parent[labels]


def linked_sets(values: np.ndarray, radius: int) -> np.ndarray:
    """For every fingerprint the smallest position it reaches over steps within ``radius`` bits.

    Once a set holds many of the values, its members are compared with the rest
    only, so a dense bucket costs little more than a sparse one.
    """
    count = len(values)
    labels = np.arange(count)
    done, step = 0, min(count, 64)
    while done < count:
        batch = np.arange(done, min(count, done + step))
        largest = np.bincount(labels).argmax()
        inside = labels == largest
        if inside.sum() * 8 < count:
            inside = np.zeros(count, dtype=bool)
        for rows, columns in (
            (batch[inside[batch]], np.flatnonzero(~inside)),
            (batch[~inside[batch]], np.arange(count)),
        ):
            if len(rows) and len(columns):
                a, b = close_pairs(values[rows], bit_planes(values[columns]), radius)
                real = b < len(columns)
                labels = _merge(labels, rows[a[real]], columns[b[real]])
        done += len(batch)
        step = max(64, _PAIRS_AT_ONCE // count)
    return labels


def block_choices(count: int, radius: int) -> list[list[tuple[int, int]]]:
    """Choices of bit blocks, one of which any two fingerprints within ``radius`` share.

    With ``radius + k`` blocks, ``k`` of them agree. ``k`` grows with the
    number of fingerprints, so that the buckets stay at ``BUCKET_ROWS``.
    Blocks are (first bit, width); a choice is cut to the width it needs.
    """
    needed = max(1, math.ceil(math.log2(max(2, count / BUCKET_ROWS))))
    agree = next(k for k in range(1, BITS) if BITS // (radius + k) * k >= needed or radius + k == BITS)
    width = BITS // (radius + agree)
    blocks = [(i * width, width) for i in range(radius + agree)]
    choices = []
    for choice in combinations(blocks, agree):
        share = [(needed + i) // agree for i in range(agree)]
        choices.append([(first, min(size, max(1, s))) for (first, size), s in zip(choice, share, strict=True)])
    return choices


def _bucket_keys(count: int, radius: int):
    keys = []
    for i, choice in enumerate(block_choices(count, radius)):
        parts = [F.shiftrightunsigned("bits", first).bitwiseAND(F.lit((1 << width) - 1)) for first, width in choice]
        keys.append(F.struct(F.lit(i).alias("choice"), F.xxhash64(*parts).alias("blocks")))
    return F.explode(F.array(*keys))


def comparison_groups(distinct: DataFrame, count: int, radius: int) -> DataFrame:
    """``bits`` and ``group``: fingerprints within ``radius`` bits share at least one group.

    A group is a bucket, or two blocks of a bucket that holds more than ``BLOCK_ROWS``.
    """
    placed = distinct.select("bits", _bucket_keys(count, radius).alias("bucket"))
    full = materialize(
        placed.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > BLOCK_ROWS)
        .select("bucket", F.ceil(F.col("rows") / BLOCK_ROWS).alias("blocks"))
    )
    blocks = F.coalesce("blocks", F.lit(1))
    return (
        placed.join(sent_whole(full), "bucket", "left")
        .withColumn("block", F.pmod(F.xxhash64("bits"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        # A block meets itself within every pair that it is part of.
        .where((F.col("block") != F.col("other")) | (blocks == 1))
        .select(
            "bits",
            F.struct("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).alias("group"),
        )
    )


def near_copies(
    docs: DataFrame,
    shingle: int = 4,
    radius: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every row of ``docs`` with its fingerprint and the group it falls into.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest identifier reachable over fingerprints that
    differ in at most ``radius`` bits. Texts without words have fingerprint 0
    and link like any other. A NULL identifier is never a group's smallest
    unless the group has no other; rows that repeat share their group.
    """
    marked = materialize(fingerprints(docs, shingle, id_col, text_col))
    distinct = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("least")))
    count = distinct.count()

    def link(group: pd.DataFrame) -> pd.DataFrame:
        bits = np.sort(group["bits"].to_numpy(dtype="int64"))
        first = linked_sets(bits.view(np.uint64), radius)
        moved = np.flatnonzero(first != np.arange(len(bits)))
        return pd.DataFrame({"a": bits[moved], "b": bits[first[moved]]})

    links = (
        comparison_groups(distinct, count, radius)
        .groupBy("group")
        .applyInPandas(link, "a long, b long")
    )
    roots = connected_components(links)
    members = distinct.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("group")
    )
    smallest = members.groupBy("group").agg(F.min("least").alias("component_id"))
    groups = members.join(smallest, "group").select("bits", "component_id")
    return marked.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def run_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose wording differs in a few places only."""
    return near_copies(read_documents(spark, root))

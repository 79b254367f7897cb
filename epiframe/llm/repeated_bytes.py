"""Remove long byte strings that occur earlier in the corpus, with suffix arrays.

Every string of ``length`` bytes picks the short gram with the smallest hash in
it, so equal strings pick the same gram at the same place. Grams are sorted over
the cluster, and only those that occur again matter. The bytes around a gram
that its strings cover are its context. Equal contexts are reduced to their
first occurrence; contexts that differ but share a gram are gathered in shards,
where a suffix array (induced sorting) and its common prefixes tell exactly
which strings occur before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.suffix_array import common_prefixes, suffix_array
from epiframe.llm.text import read_documents, sent_whole
from epiframe.session import materialize

GRAM = 20
# Text that one suffix array sorts at once.
SHARD_BYTES = 1 << 21
# A gram with more different contexts than this has its strings dealt by content.
MOST_CONTEXTS = 5000
# Stands for a NULL identifier, so that such rows come last.
_NO_ID = (1 << 63) - 1
# Tells texts apart that share an identifier or have none; ``version`` hashes the text.
_KEY = ["doc_id", "version"]

_CODES = np.random.default_rng(5).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer text comes."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, count: int) -> None:
        if len(self.up) < count:
            size = 1 << count.bit_length()
            for name, base in (("up", _BASE), ("down", _UNBASE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))


_POWERS = _Powers()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def gram_places(data: bytes, length: int, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Grams that strings of ``length`` bytes pick in ``data``.

    Returns for each picked gram its hash, its position, the first and the last
    start of the strings that pick it, and a hash of its context.
    """
    count = len(data) - length + 1
    if count < 1:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    _POWERS.reach(len(data) + 1)
    up, down = _POWERS.up, _POWERS.down
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[np.frombuffer(data, dtype=np.uint8)] * up[: len(data)], out=sums[1:])
    hashes = _mixed((sums[gram:] - sums[:-gram]) * down[: len(sums) - gram])
    # The place in the low half breaks ties towards the left, alike in equal strings.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width, done = length - gram + 1, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[: len(least) - step], least[step:])
        done += step
    picked = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], picked[1:] != picked[:-1])))
    last = np.append(first[1:], count) - 1
    at = picked[first]
    context = (sums[last + length] - sums[first]) * down[first]
    context = _mixed(context + (at - first).astype(np.uint64) * np.uint64(_UNBASE) + (last - first).astype(np.uint64))
    return hashes[at].view(np.int64), at, first, last, context.view(np.int64)


_PLACES = "gram long, context long, doc_id long, version long, first int, last int"


def _places_of(length: int):
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in range(6)]
            ids, versions = (batch.column(c).to_numpy(zero_copy_only=False) for c in _KEY)
            for doc_id, version, text in zip(ids, versions, batch.column("content"), strict=True):
                gram, _, first, last, context = gram_places(text.as_py(), length)
                key = (np.full(len(gram), doc_id), np.full(len(gram), version))
                row = (gram, context, *key, first.astype(np.int32), last.astype(np.int32))
                for column, values in zip(columns, row, strict=True):
                    column.append(values)
            types = (np.int64, np.int64, np.int64, np.int64, np.int32, np.int32)
            arrays = [np.concatenate(c).astype(t) if c else np.zeros(0, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["gram", "context", *_KEY, "first", "last"])

    return places


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose gram a neighbour shares, of a partition sorted by gram.

    The first and the last gram of the partition stay: they may go on next door.
    """
    held = outermost = before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        grams = batch.column("gram").to_numpy()
        outermost = grams[0] if outermost is None else outermost
        same = grams[1:] == grams[:-1]
        keep = same | np.concatenate(([grams[0] == before], same))[:-1] | (grams[:-1] == outermost)
        yield batch.slice(0, len(grams) - 1).filter(pa.array(keep))
        held, before = batch.slice(len(grams) - 1), grams[-2] if len(grams) > 1 else before
    if held is not None:
        yield held


def ranges_before(contexts: list[bytes], docs: np.ndarray, firsts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Byte ranges of the contexts whose strings of ``length`` bytes occur in an earlier one.

    A context is known by its document and its first byte there. Returns
    documents, begins and ends; ranges may overlap.
    """
    text = np.frombuffer(b"\0".join(contexts) + b"\0", dtype=np.uint8).astype(np.int64) + 2
    stops = np.cumsum([len(c) + 1 for c in contexts]) - 1
    starts = np.concatenate(([0], stops[:-1] + 1))
    text[stops] = 1
    whole = np.repeat(stops, np.diff(np.append(starts, len(text)))) - np.arange(len(text)) >= length
    array = suffix_array(np.append(text, 0), 258, length)[1:]
    array = array[whole[array]]
    runs = np.cumsum(common_prefixes(text, array, length) < length)
    owner = np.searchsorted(starts, array, side="right") - 1
    order = np.lexsort((firsts[owner] + array - starts[owner], docs[owner], runs))
    earlier = np.concatenate(([False], runs[order][1:] == runs[order][:-1]))
    again = np.sort(array[order[earlier]])
    if not len(again):
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
    breaks = np.flatnonzero(np.diff(again) > 1)
    begins, ends = again[np.append(0, breaks + 1)], again[np.append(breaks, len(again) - 1)]
    owner = np.searchsorted(starts, begins, side="right") - 1
    shift = firsts[owner] - starts[owner]
    return docs[owner], begins + shift, ends + shift + length


def _sharded(length: int):
    def shard(rows: list[tuple]) -> pa.RecordBatch:
        _, ids, versions, firsts, contexts = zip(*rows, strict=True)
        keys = np.array(list(zip(ids, versions, strict=True)), dtype=[(c, np.int64) for c in _KEY])
        keys, docs = np.unique(keys, return_inverse=True)
        docs, begins, ends = ranges_before(list(contexts), docs, np.array(firsts, dtype=np.int64), length)
        columns = [*(np.ascontiguousarray(keys[c][docs]) for c in _KEY), begins, ends]
        return pa.RecordBatch.from_arrays([pa.array(a) for a in columns], names=[*_KEY, "begin", "end"])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("gram", *_KEY, "first", "bytes")]
            for row in zip(*columns, strict=True):
                if size >= SHARD_BYTES and row[0] != rows[-1][0]:
                    yield shard(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[-1])
        if rows:
            yield shard(rows)

    return shards


def _dealt_by_content(contexts: DataFrame, length: int) -> DataFrame:
    """The same ranges for grams with so many contexts that one task can't gather them."""
    strings = contexts.select(
        *_KEY, "first", "bytes", F.explode(F.sequence(F.lit(0), F.length("bytes") - length)).alias("offset")
    ).select(
        *_KEY,
        (F.col("first") + F.col("offset")).cast("long").alias("begin"),
        F.md5(F.substring("bytes", F.col("offset") + 1, F.lit(length))).alias("string"),
    )
    origins = strings.groupBy("string").agg(F.min(F.struct(*_KEY, "begin")).alias("origin"))
    ranges = strings.select(*_KEY, "begin", (F.col("begin") + length).alias("end"))
    return _all_but(ranges, origins.select("origin.*"))


def _all_but(ranges: DataFrame, origins: DataFrame) -> DataFrame:
    """``ranges`` without those that start like one of ``origins``.

    Rows meet by document and start, so a passage that most documents share
    spreads over the cluster; a join by its content would not.
    """
    marked = ranges.withColumn("is_origin", F.lit(False)).union(
        origins.select(*_KEY, "begin", F.lit(0).cast("long").alias("end"), F.lit(True).alias("is_origin"))
    )
    return (
        marked.groupBy(*_KEY, "begin")
        .agg(F.max("end").alias("end"), F.max("is_origin").alias("is_origin"))
        .where(~F.col("is_origin"))
        .select(*_KEY, "begin", "end")
    )


_CUT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _cut(data: bytes, begins: np.ndarray | None, ends: np.ndarray | None) -> tuple[int, int, int, str, bytes]:
    if begins is None or not len(begins):
        return len(data), 0, 0, hashlib.sha256(data).hexdigest(), data
    order = np.argsort(begins, kind="stable")
    begins, ends = np.asarray(begins)[order], np.maximum.accumulate(np.asarray(ends)[order])
    fresh = np.concatenate(([True], begins[1:] > ends[:-1]))
    begins, ends = begins[fresh], ends[np.append(np.flatnonzero(fresh)[1:], len(ends)) - 1]
    kept = b"".join(data[a:b] for a, b in zip(np.append(0, ends), np.append(begins, len(data)), strict=True))
    return len(data), len(data) - len(kept), len(begins), hashlib.sha256(kept).hexdigest(), kept


def _without_ranges(data: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = [_cut(d, b, e) for d, b, e in zip(data, begins, ends, strict=True)]
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _one_of_equal_rows(texts: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """``texts`` with one row for each key, and what is left of the other rows: nothing.

    Rows that share both identifier and text can't be told apart, so any of them
    may come first. The others repeat it whole. Texts shorter than ``length``
    repeat nothing and stay as they are.
    """
    long_texts = F.length("content") >= length
    counts = texts.where(long_texts).groupBy(*_KEY).agg(F.count(F.lit(1)).alias("rows"))
    equal = materialize(counts.where("rows > 1"))
    if equal.isEmpty():
        return texts, texts.limit(0).select("doc_id", F.lit(0).alias("n_bytes"))
    keys = sent_whole(equal.select(*_KEY))
    first = texts.join(keys, _KEY, "left_semi").groupBy(*_KEY).agg(F.first("content").alias("content"))
    first = materialize(first)
    sizes = first.select(*_KEY, F.length("content").alias("n_bytes"))
    # Dealt out in parts of a thousand rows: one text may fill much of the corpus.
    parts = F.explode(F.sequence(F.lit(1), F.col("rows") - 1, F.lit(1000)))
    others = (
        equal.join(sizes, _KEY)
        .select("doc_id", "n_bytes", "rows", parts.alias("part"))
        .repartition("doc_id", "part")
        .withColumn("row", F.explode(F.sequence("part", F.least(F.col("part") + 999, F.col("rows") - 1))))
    )
    return texts.join(keys, _KEY, "left_anti").unionByName(first), others.select("doc_id", "n_bytes")


def remove_repeated(
    docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document without the bytes that a string of ``length`` bytes covers which starts earlier.

    Earlier means in a document with a smaller identifier, or further ahead in
    the same one; strings never cross documents. Every row is a document of its
    own: different texts with one identifier come in the order of a hash, and of
    rows that are equal one comes first. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``, the
    remaining UTF-8 bytes, one row per row of ``docs``. NULL and empty texts have
    no bytes. Identifiers are whole numbers; a NULL comes last.
    """
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc_id"),
        F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("content"),
    ).withColumn("version", F.xxhash64("content"))
    texts, others = _one_of_equal_rows(texts, length)
    places = materialize(
        texts.mapInArrow(_places_of(length), _PLACES)
        .repartitionByRange("gram", *_KEY)
        .sortWithinPartitions("gram")
        .mapInArrow(_repeated, _PLACES)
    )
    origins = places.groupBy("gram", "context").agg(F.min(F.struct(*_KEY, "first", "last")).alias("origin"))
    copies = _all_but(
        places.select(
            *_KEY, F.col("first").cast("long").alias("begin"), (F.col("last") + length).cast("long").alias("end")
        ),
        origins.select("origin.doc_id", "origin.version", F.col("origin.first").cast("long").alias("begin")),
    )

    differing = origins.groupBy("gram").agg(F.count(F.lit(1)).alias("contexts")).where("contexts > 1")
    wanted = (
        origins.join(differing, "gram")
        .groupBy(*[F.col(f"origin.{c}").alias(c) for c in _KEY])
        .agg(F.collect_list(F.struct("gram", "contexts", "origin.first", "origin.last")).alias("wanted"))
    )

    def with_bytes(place):
        size = place["last"] - place["first"] + length
        data = F.substring(F.col("content"), place["first"] + 1, size)
        return F.struct(place["gram"], place["contexts"], place["first"], data.alias("bytes"))

    contexts = (
        texts.join(wanted, _KEY)
        .select(*_KEY, F.explode(F.transform("wanted", with_bytes)).alias("place"))
        .select(*_KEY, "place.*")
    )
    narrow = (
        contexts.where(F.col("contexts") <= MOST_CONTEXTS)
        .select("gram", *_KEY, "first", "bytes")
        .repartition("gram")
        .sortWithinPartitions("gram")
        .mapInArrow(_sharded(length), "doc_id long, version long, begin long, end long")
    )
    wide = _dealt_by_content(contexts.where(F.col("contexts") > MOST_CONTEXTS), length)
    ranges = (
        copies.union(narrow)
        .union(wide)
        .groupBy(*_KEY)
        .agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    )
    cut = F.pandas_udf(_without_ranges, _CUT)
    kept = texts.join(ranges, _KEY, "left").select("doc_id", cut("content", "begins", "ends").alias("cut"))
    emptied = others.select(
        "doc_id",
        F.col("n_bytes").cast("long").alias("n_bytes"),
        F.col("n_bytes").cast("long").alias("n_removed"),
        F.lit(1).cast("long").alias("n_spans"),
        F.lit(hashlib.sha256(b"").hexdigest()).alias("kept_sha256"),
        F.lit(b"").alias("kept"),
    )
    return (
        kept.select("doc_id", "cut.*").union(emptied).withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))
    )


def run_remove_repeated(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, and a digest of the rest."""
    return remove_repeated(read_documents(spark, root)).drop("kept")

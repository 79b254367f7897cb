"""Score documents by masked pseudo-likelihood.

A small network predicts every word from the words on both sides of it; the sum
of those conditional log-probabilities scores a document. All words of the
corpus are counted in a table that stays on the cluster and grows with it. The
most frequent ones are leaves of a binary tree in which words with like neighbours
stand together, and the network predicts every turn on the way to a word. So it
decides a dozen times for a word instead of weighing all of them. Of any other word
the network predicts a class of endings, and the table tells the word's share of
its class.

The corpus is dealt into even parts by the content of its rows. A copy of the
network learns from each part and Spark averages the copies, so scores do not
depend on how the files are split, and only one set of weights reaches the driver.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.text import read_documents
from epiframe.session import materialize

# Words that the network tells apart: BRANCHES * LEAVES, a power of two each.
BRANCHES, LEAVES = 64, 64
OWN_WORDS = BRANCHES * LEAVES
# A longer word is never one of them, which bounds what the tasks are sent.
OWN_WORD_BYTES = 64
ENDINGS, ENDING_BYTES = 32, 3
# Most frequent words whose counts every task knows. Others are looked up by a join.
KNOWN_WORDS = 1 << 16
EDGE = OWN_WORDS + ENDINGS
# Frequent words whose places beside a word tell its branch.
MARKERS = 64
WIDTH = 16
# Places of the words that a word is predicted from.
WINDOW = (-2, -1, 1, 2)
WORDS_PER_COPY = 1_000_000
_BATCH = 8192
# Larger logits count as this.
_SURE = 50.0
# Words of short texts that are handled together.
_BUNDLE = 1 << 16
# The network decides between own and other words, then on the branch and leaf of the one
# or on the ending of the other. Each table's last row is the bias, its columns are the inner
# nodes of a binary tree: 2i and 2i + 1 are below node i, and the leaves follow the last one.
_SHAPES = {
    "near": (len(WINDOW), EDGE + 1, WIDTH),
    "kind": (WIDTH + 1, 2),
    "branch": (WIDTH + 1, BRANCHES),
    "ending": (WIDTH + 1, ENDINGS),
    "leaf": (BRANCHES, WIDTH + 1, LEAVES),
}
# Weights that travel in one row.
_ROW = 64


def split_words(text: str | None) -> list[bytes]:
    """The space-separated words of ``text``, ASCII case aside."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` (UTF-8) and ``uses`` for every word of ``docs``."""

    def tally(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses: Counter[bytes] = Counter()
        for frame in frames:
            for text in frame["text"]:
                uses.update(split_words(text))
                if len(uses) > 200_000:
                    yield pd.DataFrame({"word": list(uses), "uses": list(uses.values())})
                    uses.clear()
        yield pd.DataFrame({"word": list(uses), "uses": list(uses.values())})

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(tally, "word binary, uses long")
    return materialize(counted.groupBy("word").agg(F.sum("uses").alias("uses")))


def _ending(word: Column) -> Column:
    """The class of a word's last bytes, as ``WordTree.types`` finds it."""
    tail = F.when(F.octet_length(word) > ENDING_BYTES, F.substring(word, -ENDING_BYTES, ENDING_BYTES)).otherwise(word)
    return F.pmod(F.crc32(tail), F.lit(ENDINGS))


class WordTree:
    """The type of every word: its rank for own words, else the class of its ending.

    ``words`` are the most frequent ones, in order; the first of them are own words.
    ``leaves`` tells where the network has each type.
    """

    def __init__(self, words: list[bytes], uses: np.ndarray, ending_uses: np.ndarray):
        self.rank_of = {word: i for i, word in enumerate(words)}
        own = min(len(words), OWN_WORDS)
        self.uses = np.zeros(OWN_WORDS)
        self.uses[:own] = uses[:own]
        self.ending_uses = ending_uses
        self.leaves = np.arange(EDGE + 1, dtype=np.int16)
        # By rank; the last item stands for all words without one.
        self.type_by_rank = np.array([*range(own), *map(_ending_type, words[own:]), -1], dtype=np.int16)
        # Logarithm of a word's share of its class.
        self.share_by_rank = np.zeros(len(words) + 1)
        self.share_by_rank[own:-1] = np.log(
            (uses[own:] + 0.5) / (ending_uses[self.type_by_rank[own:-1] - OWN_WORDS] + 1)
        )

    def ranks(self, words: list[bytes]) -> np.ndarray:
        """Places of ``words`` among the most frequent ones, else -1."""
        return np.fromiter(map(self.rank_of.get, words, repeat(-1)), dtype=np.int32, count=len(words))

    def types(self, words: list[bytes], ranks: np.ndarray | None = None) -> np.ndarray:
        """Types of ``words``, whose ``ranks`` may be given."""
        ranks = self.ranks(words) if ranks is None else ranks
        found = self.type_by_rank[ranks]
        for i in np.flatnonzero(ranks < 0).tolist():
            found[i] = _ending_type(words[i])
        return found

    def regrow(self, beside: np.ndarray) -> None:
        """Order the leaves so that words with like rows of ``beside`` stand together.

        Every node halves its words along the direction in which their
        neighbours differ most.
        """
        shares = np.sqrt(beside / np.maximum(beside.sum(axis=1, keepdims=True), 1))

        def halve(rows: np.ndarray) -> np.ndarray:
            if len(rows) == 1:
                return rows
            part = shares[rows] - shares[rows].mean(axis=0)
            # Either product has that direction; the smaller one is faster.
            if len(rows) < part.shape[1]:
                along = np.linalg.eigh(part @ part.T)[1][:, -1]
            else:
                along = part @ np.linalg.eigh(part.T @ part)[1][:, -1]
            rows, half = rows[np.argsort(along.round(9), kind="stable")], len(rows) // 2
            return np.concatenate((halve(rows[:half]), halve(rows[half:])))

        order = halve(np.arange(OWN_WORDS))
        self.leaves[order] = np.arange(OWN_WORDS)


def _ending_type(word: bytes) -> int:
    return OWN_WORDS + zlib.crc32(word[-ENDING_BYTES:]) % ENDINGS


def most_used(vocabulary: DataFrame) -> list[tuple[bytes, int]]:
    """The most frequent words and their uses: up to ``KNOWN_WORDS``, or ``OWN_WORDS`` if too many are equal."""
    short = vocabulary.where(F.octet_length("word") <= OWN_WORD_BYTES)
    least, words = None, 0
    for row in sorted(short.groupBy("uses").agg(F.count("*").alias("words")).collect(), reverse=True):
        words += row["words"]
        if words > KNOWN_WORDS:
            break
        least = row["uses"]
    found = [] if least is None else short.where(F.col("uses") >= least).collect()
    if len(found) < OWN_WORDS:
        found = short.orderBy(F.desc("uses"), "word").limit(OWN_WORDS).collect()
    return sorted(((bytes(r["word"]), r["uses"]) for r in found), key=lambda known: (-known[1], known[0]))


def plant_tree(vocabulary: DataFrame) -> WordTree:
    """The most frequent words, with leaves in the order of their uses."""
    known = most_used(vocabulary)
    ending_uses = np.zeros(ENDINGS)
    for row in vocabulary.groupBy(_ending(F.col("word")).alias("ending")).agg(F.sum("uses").alias("uses")).collect():
        ending_uses[row["ending"]] = row["uses"]
    for word, uses in known[:OWN_WORDS]:
        ending_uses[_ending_type(word) - OWN_WORDS] -= uses
    return WordTree([word for word, _ in known], np.array([uses for _, uses in known], dtype=float), ending_uses)


def type_words(docs: DataFrame, tree: WordTree, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with the types of its words.

    ``shares`` sums the logarithms of the known words' shares of their classes;
    ``rare`` has the words whose counts ``tree`` doesn't know, and ``row`` is a key.
    """

    def read(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = split_words(text)
            ranks = tree.ranks(words)
            rare = b" ".join([words[i] for i in np.flatnonzero(ranks < 0).tolist()])
            rows.append((len(words), tree.types(words, ranks).tobytes(), tree.share_by_rank[ranks].sum(), rare))
        return pd.DataFrame(rows, columns=["n_words", "types", "shares", "rare"])

    typed = F.pandas_udf(read, "n_words long, types binary, shares double, rare binary")
    return materialize(
        docs.select(F.col(id_col).alias("doc_id"), typed(F.col(text_col)).alias("typed"))
        .select("doc_id", "typed.*")
        .withColumn("row", F.monotonically_increasing_id())
    )


def grow_tree(docs: DataFrame, vocabulary: DataFrame, text_col: str = "text") -> WordTree:
    """The tree over the most frequent words, by their neighbours in all of ``docs``."""
    tree = plant_tree(vocabulary)
    sort_leaves(tree, type_words(docs, tree, text_col, text_col))
    return tree


def sort_leaves(tree: WordTree, typed: DataFrame) -> None:
    """Order the leaves of ``tree`` by the words' neighbours in all ``typed`` rows."""
    cells = OWN_WORDS * 2 * MARKERS

    def look_beside(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(cells, dtype=np.int64)
        edge = np.array([EDGE], dtype=np.int16)
        for frame in frames:
            for bundle in _bundles(np.frombuffer(types, dtype=np.int16) for types in frame["types"]):
                # An edge before and after each text.
                types = np.concatenate([edge, *(part for text in bundle for part in (text, edge))]).astype(np.int64)
                left, right = types[:-1], types[1:]
                after = (right < OWN_WORDS) & (left < MARKERS)
                before = (left < OWN_WORDS) & (right < MARKERS)
                places = np.concatenate(
                    (right[after] * 2 * MARKERS + left[after], (left[before] * 2 + 1) * MARKERS + right[before])
                )
                np.add.at(counts, places, 1)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"cell": used, "uses": counts[used]})

    seen = (
        typed.select("types")
        .mapInPandas(look_beside, "cell long, uses long")
        .groupBy("cell")
        .agg(F.sum("uses").alias("uses"))
        .toPandas()
    )
    beside = np.zeros(cells)
    beside[seen["cell"].to_numpy(dtype=np.int64)] = seen["uses"]
    tree.regrow(beside.reshape(OWN_WORDS, 2 * MARKERS))


class WindowNetwork:
    """The turns to a word's leaf from the types around it: one table per place, tanh, a logit per turn."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights
        self.squares = {name: np.full(w.shape, 1e-6, dtype=np.float32) for name, w in weights.items()}

    @classmethod
    def untrained(cls, tree: WordTree, seed: int = 3) -> WindowNetwork:
        """Predicts every word by its count alone."""
        rng = np.random.default_rng(seed)
        weights = {name: np.zeros(shape, dtype=np.float32) for name, shape in _SHAPES.items()}
        weights["near"] = rng.normal(0, 0.1, _SHAPES["near"]).astype(np.float32)
        leaves = tree.uses[np.argsort(tree.leaves[:OWN_WORDS])].reshape(BRANCHES, LEAVES) + 1e-3
        endings = tree.ending_uses + 1e-3
        weights["kind"][-1] = _turns(np.array([leaves.sum(), endings.sum()]))
        weights["branch"][-1] = _turns(leaves.sum(axis=1))
        weights["ending"][-1] = _turns(endings)
        weights["leaf"][:, -1] = _turns(leaves)
        return cls(weights)

    @classmethod
    def from_flat(cls, values: np.ndarray) -> WindowNetwork:
        sizes = [int(np.prod(shape)) for shape in _SHAPES.values()]
        parts = np.split(values[: sum(sizes)].astype(np.float32), np.cumsum(sizes)[:-1])
        return cls({name: part.reshape(_SHAPES[name]) for name, part in zip(_SHAPES, parts, strict=True)})

    def flat(self) -> np.ndarray:
        return np.concatenate([self.weights[name].ravel() for name in _SHAPES])

    def _step(self, name: str, slope: np.ndarray, rate: float) -> None:
        """Move weights against ``slope``, less the steeper their slopes have been."""
        squares = self.squares[name]
        squares += slope * slope
        slope *= rate
        slope /= np.sqrt(squares)
        self.weights[name] -= slope

    def _steps(self, texts: list[np.ndarray], rate: float = 0.0) -> Iterator[np.ndarray]:
        """Log-probabilities of the types, batch by batch; learns from each batch if ``rate`` is set."""
        w = self.weights
        edge = np.full(2, EDGE, dtype=np.int16)
        line = np.concatenate([edge, *(part for text in texts for part in (text, edge))])
        places = np.flatnonzero(line != EDGE)
        for start in range(0, len(places), _BATCH):
            part = places[start : start + _BATCH]
            # Sorted by type, the words of a branch stand together, and own words before others.
            order = np.argsort(line[part], kind="stable")
            part = part[order]
            truth = line[part].astype(np.int64)
            around = [line[part + place].astype(np.int64) for place in WINDOW]
            hidden = np.ones((len(part), WIDTH + 1), dtype=np.float32)
            seen = sum(table.take(near, axis=0) for table, near in zip(w["near"], around, strict=True))
            np.tanh(seen, out=hidden[:, :-1])
            ends = np.searchsorted(truth, np.arange(BRANCHES + 1) * LEAVES)
            groups = [(b, slice(ends[b], ends[b + 1])) for b in np.flatnonzero(np.diff(ends))]
            own, other = slice(0, ends[-1]), slice(ends[-1], None)
            leaf, turns = truth[own] % LEAVES, np.empty((ends[-1], LEAVES), dtype=np.float32)
            for b, rows in groups:
                np.matmul(hidden[rows], w["leaf"][b], out=turns[rows])
            choices = (
                ("kind", slice(None), (truth >= OWN_WORDS).astype(np.int64)),
                ("branch", own, truth[own] // LEAVES),
                ("ending", other, truth[other] - OWN_WORDS),
            )
            if rate:
                _miss(turns, leaf)
                back, slopes = np.zeros_like(hidden), {"leaf": np.zeros_like(w["leaf"])}
                for b, rows in groups:
                    np.matmul(turns[rows], w["leaf"][b].T, out=back[rows])
                    np.matmul(hidden[rows].T, turns[rows], out=slopes["leaf"][b])
                for name, rows, choice in choices:
                    turns = hidden[rows] @ w[name]
                    _miss(turns, choice)
                    back[rows] += turns @ w[name].T
                    slopes[name] = hidden[rows].T @ turns
                back *= 1 - hidden * hidden
                slopes["near"] = _sum_by_type(around, back[:, :-1])
                for name, slope in slopes.items():
                    self._step(name, slope, rate)
            else:
                found = np.zeros(len(truth))
                found[own] = _log_probability(turns, leaf)
                for name, rows, choice in choices:
                    found[rows] += _log_probability(hidden[rows] @ w[name], choice)
                result = np.empty(len(truth))
                result[order] = found
                yield result

    def log_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """Of the type of every word of ``texts``, in order, given the words around it."""
        return np.concatenate([np.zeros(0), *self._steps(texts)])

    def learn(self, texts: list[np.ndarray], rate: float = 0.15) -> None:
        """One pass of gradient steps over ``texts``."""
        for _ in self._steps(texts, rate):
            pass


def _turns(uses: np.ndarray) -> np.ndarray:
    """Logits of turning right at the inner nodes above leaves with these ``uses`` (last axis)."""
    leaves = uses.shape[-1]
    below = np.concatenate((np.zeros_like(uses), uses), axis=-1)
    logits = np.zeros(uses.shape)
    for node in range(leaves - 1, 0, -1):
        left, right = below[..., 2 * node], below[..., 2 * node + 1]
        below[..., node] = left + right
        logits[..., node] = np.log(right / left)
    return logits


@cache
def _ways(leaves: int) -> tuple[np.ndarray, np.ndarray]:
    """Inner nodes above each of ``leaves`` leaves, level by level, and -1 where the way turns right."""
    nodes = (np.arange(leaves) + leaves) >> np.arange(leaves.bit_length() - 1)[:, None]
    return nodes >> 1, (1 - 2 * (nodes & 1)).astype(np.float32)


def _way(turns: np.ndarray, leaf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of ``turns`` on the way to each row's leaf, -1 where it turns right, and the odds against each turn."""
    nodes, sides = _ways(turns.shape[1])
    cells, side = nodes.take(leaf, axis=1), sides.take(leaf, axis=1)
    cells += np.arange(0, turns.size, turns.shape[1])
    against = side * turns.ravel().take(cells)
    return cells, side, np.exp(np.minimum(against, _SURE, out=against), out=against)


def _log_probability(turns: np.ndarray, leaf: np.ndarray) -> np.ndarray:
    """Of each row's leaf."""
    against = _way(turns, leaf)[2]
    return -np.log((1 + against).prod(axis=0, dtype=np.float64))


def _miss(turns: np.ndarray, leaf: np.ndarray) -> None:
    """Turn logits into the gradient of the loss of each row's leaf."""
    cells, side, against = _way(turns, leaf)
    turns.fill(0)
    turns.reshape(-1)[cells] = side * against / (1 + against)


def _sum_by_type(around: list[np.ndarray], back: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``back`` for every type at every place."""
    # Two numbers are added at a time, as the parts of a complex one.
    pairs = np.ascontiguousarray(back).view(np.complex64).ravel()
    slopes = np.zeros(_SHAPES["near"], dtype=np.float32)
    for slope, near in zip(slopes, around, strict=True):
        cells = near[:, None] * (WIDTH // 2) + np.arange(WIDTH // 2)
        np.add.at(slope.view(np.complex64).reshape(-1), cells.ravel(), pairs)
    return slopes


def _bundles(texts: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """``texts`` in lists of about ``_BUNDLE`` words; a longer text may end a list."""
    bundle, words = [], 0
    for text in texts:
        bundle.append(text)
        words += len(text) + 1
        if words >= _BUNDLE:
            yield bundle
            bundle, words = [], 0
    if bundle:
        yield bundle


def train_network(typed: DataFrame, tree: WordTree) -> WindowNetwork:
    """Learn from every word of ``typed`` rows: a copy per even part, averaged by the words it saw."""
    start, leaves = WindowNetwork.untrained(tree), tree.leaves
    copies = int((tree.uses.sum() + tree.ending_uses.sum()) // WORDS_PER_COPY) + 1
    names = [f"w{i}" for i in range(_ROW)]

    def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        copy, seen = WindowNetwork({name: w.copy() for name, w in start.weights.items()}), 0
        texts = (leaves[np.frombuffer(types, dtype=np.int16)] for frame in frames for types in frame["types"])
        for bundle in _bundles(texts):
            copy.learn(bundle)
            seen += sum(map(len, bundle))
        if seen:
            values = copy.flat()
            table = np.append(values, np.zeros(-len(values) % _ROW, dtype=np.float32)).reshape(-1, _ROW)
            yield pd.DataFrame({"place": np.arange(len(table)), "seen": float(seen), "weights": list(table)})

    # The order of a part is set by its rows, so the copies are the same for any split of the files.
    parts = (
        typed.select("types", F.xxhash64("doc_id", "types").alias("mark"))
        .repartition(copies, "mark")
        .sortWithinPartitions("mark")
        .select("types")
    )
    # Moved as they are, weights take half the room of their sums.
    rows = (
        parts.mapInPandas(train, "place long, seen double, weights array<float>")
        .repartition("place")
        .groupBy("place")
        .agg(
            F.sum("seen").alias("seen"),
            *[F.sum(F.col("weights")[i] * F.col("seen")).alias(name) for i, name in enumerate(names)],
        )
        .toPandas()
        .sort_values("place")
    )
    if rows.empty:
        return start
    return WindowNetwork.from_flat((rows[names].to_numpy() / rows[["seen"]].to_numpy()).ravel())


@dataclass
class WordModel:
    """A network over the tree of frequent words, and the table of all words."""

    vocabulary: DataFrame
    tree: WordTree
    network: WindowNetwork
    # What the model learned from, and the types of its words, which need not be found again.
    source: tuple[DataFrame, str, str] | None = None
    typed: DataFrame | None = None


def fit_word_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> WordModel:
    """Count, sort into a tree and learn to predict all words of ``docs``."""
    vocabulary = count_words(docs, text_col)
    tree = plant_tree(vocabulary)
    typed = type_words(docs, tree, id_col, text_col)
    sort_leaves(tree, typed)
    return WordModel(vocabulary, tree, train_network(typed, tree), (docs, id_col, text_col), typed)


def score_likelihood(
    docs: DataFrame, model: WordModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (sum over all words) and ``mean_log_likelihood``.

    One row per row of ``docs``. NULL and empty texts have no words, a sum of 0
    and a NULL mean. A word that the model never saw counts as half a use.
    """
    tree, network, leaves = model.tree, model.network, model.tree.leaves
    source = model.source
    if source and source[0] is docs and source[1:] == (id_col, text_col):
        typed = model.typed
    else:
        typed = type_words(docs, tree, id_col, text_col)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = []
        for bundle in _bundles(leaves[np.frombuffer(types, dtype=np.int16)] for types in texts):
            ends = np.cumsum([0, *map(len, bundle)])
            total = np.append(0, np.cumsum(network.log_probabilities(bundle)))
            sums.extend(total[ends[1:]] - total[ends[:-1]])
        return pd.Series(sums, dtype=float)

    rows = materialize(typed.select("doc_id", "row", "n_words", (score("types") + F.col("shares")).alias("known")))
    # No word that the tasks don't know is frequent, so no key of this join is hot.
    ending_uses = F.element_at(F.lit([float(n) for n in tree.ending_uses]), (_ending(F.col("word")) + 1).cast("int"))
    shares = (
        typed.select("row", F.explode(F.split(F.col("rare").cast("string"), " ")).alias("word"))
        .where("word != ''")
        .select("row", F.col("word").cast("binary").alias("word"))
        .join(model.vocabulary, "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log((F.coalesce("uses", F.lit(0)) + 0.5) / (ending_uses + 1))).alias("shares"))
    )
    return (
        rows.join(shares, "row", "left")
        .withColumn("log_likelihood", F.col("known") + F.coalesce("shares", F.lit(0.0)))
        .select(
            "doc_id", "n_words", "log_likelihood", F.try_divide("log_likelihood", "n_words").alias("mean_log_likelihood")
        )
    )


def run_pseudo_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How well each document's words follow from their neighbours, by a model of the whole corpus."""
    docs = read_documents(spark, root)
    return score_likelihood(docs, fit_word_model(docs))

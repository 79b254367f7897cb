"""A quality classifier that reads every passage of a document.

Labels belong to whole documents, but junk often fills a part only. Each text
is cut into passages; a gated attention network learns from the document labels
which passages decide, and the document's score comes from the passages
weighted by that attention (attention-based multiple-instance learning).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.text import read_documents

PASSAGE_WORDS = 64
# Labelled documents the model is fitted on; more change the result little.
FIT_ROWS = 8000
REJECT_BELOW = 0.7

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _MARK, _SYMBOL, _BEYOND = range(8)


def _byte_classes() -> np.ndarray:
    kinds = np.full(256, _SYMBOL, dtype=np.uint8)
    kinds[128:] = _BEYOND
    for chars, kind in (
        (b"abcdefghijklmnopqrstuvwxyz", _LOWER),
        (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", _UPPER),
        (b"0123456789", _DIGIT),
        (b" ", _SPACE),
        (b".,;:'\"()-", _STOP),
        (b"!?", _MARK),
    ):
        kinds[list(chars)] = kind
    return kinds


_CLASSES = _byte_classes()
FEATURES = 12


def passage_features(text: str | None) -> np.ndarray:
    """One row of numbers per passage of ``PASSAGE_WORDS`` words; one row of zeros without words."""
    words = (text or "").split()
    rows = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), FEATURES), dtype=np.float32)
    for i, start in enumerate(range(0, len(words), PASSAGE_WORDS)):
        passage = words[start : start + PASSAGE_WORDS]
        data = np.frombuffer(" ".join(passage).encode("utf-8", "surrogatepass"), dtype=np.uint8)
        rows[i, :8] = np.bincount(_CLASSES[data], minlength=8) / len(data)
        rows[i, 8] = len(set(passage)) / len(passage)
        rows[i, 9] = np.log1p(len(data) / len(passage)) / 4
        rows[i, 10] = len(passage) / PASSAGE_WORDS
        rows[i, 11] = 1.0
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Gated attention over passages: encoder, two gates, attention weights and a logistic output."""

    def __init__(self, hidden: int = 16, gate: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.weights = {
            "encode": rng.normal(0, 0.5, (FEATURES, hidden)),
            "gate": rng.normal(0, 0.3, (hidden, gate)),
            "open": rng.normal(0, 0.3, (hidden, gate)),
            "attend": rng.normal(0, 0.3, gate),
            "out": rng.normal(0, 0.3, hidden),
            "bias": np.zeros(1),
        }
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        self.fitted = False

    def _forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w, sizes = self.weights, np.diff(np.append(starts, len(passages)))
        x = (passages - self.mean) / self.scale
        h = np.tanh(x @ w["encode"])
        t, s = np.tanh(h @ w["gate"]), _sigmoid(h @ w["open"])
        energy = (t * s) @ w["attend"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
        a = energy / np.repeat(np.add.reduceat(energy, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"x": x, "h": h, "t": t, "s": s, "a": a, "z": z, "p": _sigmoid(z @ w["out"] + w["bias"]), "sizes": sizes}

    def score(self, documents: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for each document, given its passages."""
        if not documents:
            return np.zeros(0)
        starts = np.cumsum([0] + [len(d) for d in documents[:-1]])
        return self._forward(np.concatenate(documents), starts)["p"]

    def _gradients(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(passages, starts)
        error = (f["p"] - labels) / len(labels)
        to_doc = np.repeat(error, f["sizes"])[:, None] * w["out"]
        to_a = (to_doc * f["h"]).sum(axis=1)
        mean_a = np.repeat(np.add.reduceat(f["a"] * to_a, starts), f["sizes"])
        to_energy = (f["a"] * (to_a - mean_a))[:, None]
        to_t = to_energy * w["attend"] * f["s"] * (1 - f["t"] ** 2)
        to_s = to_energy * w["attend"] * f["t"] * f["s"] * (1 - f["s"])
        to_h = f["a"][:, None] * to_doc + to_t @ w["gate"].T + to_s @ w["open"].T
        return {
            "encode": f["x"].T @ (to_h * (1 - f["h"] ** 2)),
            "gate": f["h"].T @ to_t,
            "open": f["h"].T @ to_s,
            "attend": (f["t"] * f["s"]).T @ to_energy[:, 0],
            "out": f["z"].T @ error,
            "bias": error.sum(keepdims=True),
        }

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, steps: int = 1200, batch: int = 256) -> AttentionModel:
        """Fit by Adam on random batches of documents; without any, the score stays near one half."""
        if not documents:
            return self
        self.fitted = True
        rng = np.random.default_rng(11)
        everything = np.concatenate(documents)
        self.mean, self.scale = everything.mean(axis=0), everything.std(axis=0) + 1e-3
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(documents), min(batch, len(documents)))
            starts = np.cumsum([0] + [len(documents[i]) for i in chosen[:-1]])
            rate = 0.01 * (1 - step / (steps + 1)) + 1e-4
            grads = self._gradients(np.concatenate([documents[i] for i in chosen]), starts, labels[chosen])
            for k, g in grads.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                self.weights[k] = self.weights[k] - rate * change
        return self


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    fit_rows: int = FIT_ROWS,
) -> AttentionModel:
    """Fit the classifier on at most ``fit_rows`` labelled documents, picked by a hash of the identifier.

    Rows of ``labels`` without an identifier or a label are left out. Every
    passage of a picked document takes part.
    """
    picked = (
        labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("label"))
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(fit_rows)
    )

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([passage_features(t).tobytes() for t in texts])

    rows = (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .join(F.broadcast(picked), "doc_id")
        .select("doc_id", "label", features("text").alias("passages"))
        .collect()
    )
    rows.sort(key=lambda r: (r.doc_id, r.label, r.passages))
    documents = [np.frombuffer(r.passages, dtype=np.float32).reshape(-1, FEATURES) for r in rows]
    return AttentionModel().fit(documents, np.array([r.label for r in rows]))


def quality_score(model: AttentionModel, text_col: str = "text"):
    """A column with the probability that a text is good; NULL and empty texts are scored too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scores = [model.score([passage_features(t) for t in texts[i : i + 256]]) for i in range(0, len(texts), 256)]
        return pd.Series(np.concatenate(scores) if scores else np.zeros(0))

    return score(F.col(text_col))


def held_out(id_col: str = "doc_id"):
    """True for the quarter of identifiers that no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_passage_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out quarter."""
    docs = read_documents(spark, root)
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    model = fit_quality(docs, labels.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= REJECT_BELOW).cast("int")
    )

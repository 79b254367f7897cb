"""Language identification by naive Bayes over hashed character n-grams.

A text is the bag of its character sequences of one to four letters. Each
sequence is hashed into one of ``BUCKETS`` columns, so the model is a matrix of
fixed size per language, whatever the alphabet. Scoring adds the rows of
log-probabilities that a text's sequences select.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.passage_quality import held_out
from epiframe.llm.text import read_documents

BUCKETS = 1 << 16
LONGEST = 4
# Documents per language the model is fitted on, about; more change the result little.
FIT_DOCUMENTS = 20_000
MAX_LANGUAGES = 1_000
# Characters counted at a time, which bounds the memory a very long text takes.
PIECE = 1 << 18
UNDETERMINED = "und"

_FACTOR = np.uint32(0x01000193)
_MIX = np.uint32(0x9E3779B1)


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """The buckets of all n-grams in ``text``, without regard to case, in pieces of bounded length."""
    text = text.lower()
    for start in range(0, len(text), PIECE):
        piece = text[start : start + PIECE + LONGEST - 1]
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        begins = min(PIECE, len(codes))
        grams = np.zeros(begins, dtype=np.uint32)
        for length in range(min(LONGEST, len(codes))):
            begins = min(begins, len(codes) - length)
            grams = (grams[:begins] + codes[length : length + begins] + np.uint32(1)) * _FACTOR
            yield ((grams * _MIX) >> np.uint32(16)).astype(np.intp)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """``log_probs`` has a row per language and a column per bucket; ``priors`` the log share of documents."""

    languages: list[str]
    log_probs: np.ndarray
    priors: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        total = self.priors.copy()
        for buckets in ngram_buckets(text):
            total += [row[buckets].sum() for row in self.log_probs]
        best = int(total.argmax())
        return self.languages[best], float(1.0 / np.exp(total - total[best]).sum())


def _count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per language, how often the texts of a batch hit each bucket."""
    for batch in batches:
        for language, texts in batch.groupby("language")["text"]:
            row, waiting, size = np.zeros(BUCKETS, dtype=np.int64), [], 0
            for text in texts:
                for buckets in ngram_buckets(text):
                    waiting.append(buckets)
                    size += len(buckets)
                    if size > PIECE:
                        row += np.bincount(np.concatenate(waiting), minlength=BUCKETS)
                        waiting, size = [], 0
            if waiting:
                row += np.bincount(np.concatenate(waiting), minlength=BUCKETS)
            hit = np.flatnonzero(row)
            yield pd.DataFrame({"language": language, "bucket": hit, "n": row[hit]})


def fit_language(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    fit_documents: int = FIT_DOCUMENTS,
) -> LanguageModel:
    """Learn the languages that ``language_col`` names.

    Rows without a language, and texts without letters, teach nothing. A
    language with more than ``fit_documents`` documents is learned from about
    that many, picked by a hash of their identifier. Without any labelled text
    the model knows no language and predicts ``und``.
    """
    labelled = docs.select(
        F.col(language_col).alias("language"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("draw")
    ).dropna(subset=["language", "text"])
    sizes = dict(labelled.groupBy("language").count().orderBy("language").limit(MAX_LANGUAGES + 1).collect())
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"{language_col} names more than {MAX_LANGUAGES} languages")
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros(0))
    languages = list(sizes)
    kept_in_1024 = F.create_map(
        *[F.lit(x) for k in languages for x in (k, -(-1024 * fit_documents // sizes[k]))]
    )
    counts = np.zeros((len(languages), BUCKETS))
    row_of = {language: i for i, language in enumerate(languages)}
    picked = labelled.where(F.pmod("draw", F.lit(1024)) < kept_in_1024[F.col("language")])
    totals = (
        picked.select("language", "text")
        .mapInPandas(_count_ngrams, "language string, bucket int, n long")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
    )
    for language, bucket, n in totals.toLocalIterator():
        counts[row_of[language], bucket] = n
    smoothed = counts + 0.5
    documents = np.array([sizes[k] for k in languages], dtype=float)
    return LanguageModel(
        languages,
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32),
        np.log(documents / documents.sum()),
    )


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability the model gives that language.

    A NULL text and one without letters get ``und`` and score 0. Columns of
    these names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    found = predict(F.col(text_col))
    rest = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.select(*[F.col(f"`{c}`") for c in rest], found.alias("_found")).select(
        *[F.col(f"`{c}`") for c in rest], "_found.lang_pred", "_found.score"
    )


def run_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labels outside the held-out quarter."""
    docs = read_documents(spark, root)
    model = fit_language(docs.where(~held_out()))
    return predict_language(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")

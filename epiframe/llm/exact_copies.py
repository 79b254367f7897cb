"""Exact duplicates of whole texts, found by sorting the corpus by content.

Splitters sampled from the corpus deal the texts into ranges, each range is
sorted, and every text is compared in full with its neighbour, so equal texts
meet without a digest deciding. Splitters hold the first characters of a text
and a hash of the rest, so the sample stays small however long the texts are.
The range key ends with the identifier: a text
that a third of all documents repeat is spread over many ranges, each range
reduces its run to one row, and only those rows meet again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.text import SPACES, read_documents

SPLITTER_CHARS = 32


def normalised(text: Column) -> Column:
    """NULL as empty text and every run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the row that stays of its group of equal texts.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    The smallest identifier of equal texts stays. Empty and NULL texts are one
    group. A NULL identifier never stays unless its whole group has none, and
    rows that repeat an identifier together with its text share one decision.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("content"))
    digest = F.sha2(F.encode("content", "UTF-8"), 256)
    # max() of the digest, text itself, makes Spark aggregate by walking the
    # sorted rows and comparing neighbours instead of hashing them.
    groups = (
        texts.repartitionByRange(F.left("content", F.lit(SPLITTER_CHARS)), F.xxhash64("content"), "doc_id")
        .sortWithinPartitions("content", "doc_id")
        .withColumn("text_sha256", digest)
        .groupBy("content")
        .agg(
            F.min("doc_id").alias("keep_id"),
            F.count(F.lit(1)).alias("group_size"),
            F.max("text_sha256").alias("text_sha256"),
        )
        .select("text_sha256", "keep_id", "group_size")
    )
    return (
        texts.select("doc_id", digest.alias("text_sha256"))
        .join(groups, "text_sha256")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def run_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another one's text, white space aside, and which one stays."""
    return exact_copies(read_documents(spark, root))

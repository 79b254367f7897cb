"""Turn raw documents into a training mix, stage by stage.

Low-quality documents go first, then exact copies, near copies and documents
with benchmark passages; what is left is mixed to the target weights of its
sources. Every stage works on all that the one before it kept.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.contamination import find_items
from epiframe.llm.exact_copies import exact_copies
from epiframe.llm.passage_quality import REJECT_BELOW, fit_quality, held_out, quality_score
from epiframe.llm.simhash import near_copies
from epiframe.llm.source_mix import mix_sources
from epiframe.session import fresh_dir

# A number of its own for every row: identifiers may be missing or repeated.
ROW = "_pipeline_row"
KEY = "_pipeline_key"


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for every row; it holds once the result is stored."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``KEY``, which sorts rows by identifier, NULL last, and is never shared."""
    return docs.withColumn(KEY, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW))


def _keep(docs: DataFrame, decided: DataFrame, row: str) -> DataFrame:
    return docs.join(decided.select(F.col(row).alias(ROW)), ROW, "left_semi").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the passage classifier, fitted on the labelled ones, doesn't reject.

    Without a labelled document there is nothing to judge by, and all are kept.
    """
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").where(~held_out())
    model = fit_quality(docs, labels)
    if not model.fitted:
        warnings.warn("no document has a quality label; all documents are kept", stacklevel=2)
        return number_rows(docs)
    return number_rows(docs.where(quality_score(model) >= REJECT_BELOW))


def keep_one_of_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest identifier of each group of equal texts."""
    return _keep(docs, exact_copies(_keyed(docs), id_col=KEY).where("kept"), f"doc_id.{ROW}")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest identifier of each group of near copies."""
    groups = near_copies(_keyed(docs), id_col=KEY)
    return _keep(docs, groups.where(F.col("doc_id") == F.col("component_id")), f"doc_id.{ROW}")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    items = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return _keep(docs, find_items(docs, items, id_col=ROW).where("n_hit = 0"), "doc_id")


def mix_to_targets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of the mix with ``taken``, the words to take of each, repeats counted.

    The draw goes by identifier and text, which no two rows share once copies
    are gone, and not by row number, so it is the same however the rows are stored.
    A column of the mix that ``docs`` has already gets ``mix_`` before its name.
    """
    docs = docs.drop(ROW).withColumn(KEY, F.struct("doc_id", F.xxhash64("text").alias("version")))
    taken = mix_sources(docs, id_col=KEY).where("taken > 0")
    given, names = {c.lower() for c in docs.columns}, {}
    for name in ("size", "source_size", "target", "taken", "repeats"):
        names[name] = name
        while names[name] in given:
            names[name] = f"mix_{names[name]}"
    added = taken.select(F.col("doc_id").alias(KEY), *[F.col(c).alias(new) for c, new in names.items()])
    return docs.join(added, KEY).drop(KEY)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_one_of_exact_copies),
    ("near dedup", keep_one_of_near_copies),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mix", mix_to_targets),
]


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each is stored, and the stage before it removed again.

    Rows are decided one by one: a missing or repeated identifier joins no rows,
    of equal rows one stays, and a NULL text counts as empty. An empty table of
    documents, labels or benchmark items gives a result like any other.
    """
    folder = fresh_dir(spark, "corpus")
    docs, previous = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet"), None
    for i, (_, stage) in enumerate(STAGES):
        current = f"{folder}/{i}"
        stage(spark, docs, root).write.parquet(current)
        if previous:
            _remove(spark, previous)
        docs, previous = spark.read.parquet(current), current
    return docs

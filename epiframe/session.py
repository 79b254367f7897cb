"""Where jobs keep their output and how they cut long lineages.

Jobs never create a session or change its settings; they take the caller's.
Durable intermediate data goes to the shared folder the cluster names in
``spark.checkpoint.dir`` so that a lost executor never loses it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when it is not set."""
    value = spark.conf.get(_CHECKPOINT_KEY, None)
    if value:
        return value.rstrip("/")
    value = spark.sparkContext.getCheckpointDir()
    return value.rstrip("/") if value else None


def require_checkpoint_dir(spark: SparkSession) -> str:
    value = checkpoint_dir(spark)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value


def zones_root(spark: SparkSession, source_root: str) -> str:
    """Default root of the staging/curated/analytics zones for one input root.

    It lives under the shared checkpoint folder and is keyed by the input path,
    so rerunning a job on the same input replaces its earlier output while
    different inputs never share a zone.
    """
    key = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{require_checkpoint_dir(spark)}/epiframe-zones/{key}"


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    return f"{require_checkpoint_dir(spark)}/epiframe-runs/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, required: bool = False) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Without a configured checkpoint folder the lazy frame is returned (the
    result is the same, only recomputed by each consumer) unless ``required``,
    in which case a clear error is raised.
    """
    if required:
        require_checkpoint_dir(df.sparkSession)
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df

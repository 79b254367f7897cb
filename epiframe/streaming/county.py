"""Structured Streaming jobs over arriving county files.

Both jobs read Parquet files of county rows as they arrive and keep their
progress in a checkpoint folder, so a stopped job resumes where it stopped.
Each micro-batch is appended to a Parquet table and changes nothing stored, so a
stop at any point, even in the middle of a write, loses and doubles no row:

* ``county_stream_ingest`` keeps one row per county and date. Batches are reduced
  by the rule of ``dedupe_county_daily`` (largest counts), and so are all of them
  together when the table is read: a late revision updates its pair, and a batch
  that arrives twice changes nothing.
* ``state_daily_stream_totals`` keeps running sums per state and date in
  Spark's state store (update mode) and appends the updated totals under the
  number of their batch; readers take the newest. Late rows, however late, are
  added to their date; there is no watermark because no date is ever final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from epiframe.functions.cleaning import zero
from epiframe.operators.merge import append_batch, read_appended, read_merged
from epiframe.plans.county_quality import dedupe_county_daily
from epiframe.schemas import COUNTY_DAILY
from epiframe.session import zones_root
from epiframe.streaming.progress import feed, resumed

STATE_TOTALS_SCHEMA = StructType(
    [
        StructField("province_state", StringType(), True),
        StructField("date", DateType(), True),
        StructField("confirmed", LongType(), True),
        StructField("deaths", LongType(), True),
    ]
)


def county_source(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None, file_pattern: str | None = None
) -> DataFrame:
    """A stream of county rows from the Parquet files arriving in ``folder``, oldest first.

    By default each micro-batch takes every file that arrived since the last
    one, so a backlog becomes one batch with few files. ``files_per_trigger`` caps the
    files per batch when batches must stay small. ``file_pattern`` (a glob
    such as ``county_daily*.parquet``) limits the stream to matching file
    names when the folder also holds other tables.
    """
    reader = spark.readStream.schema(COUNTY_DAILY.schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(folder)


def _run(writer, checkpoint: str, once: bool, interval: str):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def county_stream_ingest(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    once: bool = True,
    file_pattern: str | None = None,
    interval: str = "30 seconds",
):
    """Stage arriving county rows into ``table_path``, one row per (uid, date).

    With ``once`` the job processes every file present and stops; otherwise
    it keeps running, starting a micro-batch every ``interval``, and the
    streaming query is returned.
    """

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(dedupe_county_daily(batch, by_date=True), table_path, COUNTY_DAILY.schema, batch_id)

    writer = county_source(spark, source, files_per_trigger, file_pattern).writeStream.foreachBatch(add_batch)
    return _run(writer, checkpoint, once, interval)


def state_daily_stream_totals(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    once: bool = True,
    file_pattern: str | None = None,
    interval: str = "30 seconds",
):
    """Maintain per-(state, date) sums of county confirmed and deaths in ``table_path``."""
    totals = (
        county_source(spark, source, files_per_trigger, file_pattern)
        .filter(F.col("date").isNotNull())
        .groupBy("province_state", "date")
        .agg(F.sum(zero("confirmed")).alias("confirmed"), F.sum(zero("deaths")).alias("deaths"))
    )

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, table_path, STATE_TOTALS_SCHEMA, batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(add_batch)
    return _run(writer, checkpoint, once, interval)


def read_staged_county(spark: SparkSession, table_path: str) -> DataFrame:
    """The staged county table: one row per (uid, date) over all batches."""
    return dedupe_county_daily(read_appended(spark, table_path, COUNTY_DAILY.schema))


def read_state_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest totals of each state and date."""
    return read_merged(spark, table_path, STATE_TOTALS_SCHEMA, ["province_state", "date"])


# ---- runners over a folder of outbreak tables --------------------------------


def _run_county(spark: SparkSession, root: str, name: str, job) -> str:
    """Run ``job`` on what is new in the county feed of ``root``; returns the path of its table."""
    where = feed(spark, root, "county_daily")
    run = resumed(
        spark, root, "county_daily", f"{zones_root(spark, root)}/{name}",
        lambda folder: job(spark, table_path=f"{folder}/table", checkpoint=f"{folder}/progress", **where),
    )
    return f"{run}/table"


def run_county_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the county feed of ``root`` into a staged table and return it."""
    return read_staged_county(spark, _run_county(spark, root, "county-stream", county_stream_ingest))


def run_state_daily_stream_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stream the county feed of ``root`` into per-state daily totals and return them."""
    return read_state_totals(spark, _run_county(spark, root, "state-stream", state_daily_stream_totals))


STATE_DAILY_STREAM_TOTALS_SQL = """
SELECT province_state, date, CAST(SUM(COALESCE(confirmed, 0)) AS BIGINT) AS confirmed,
       CAST(SUM(COALESCE(deaths, 0)) AS BIGINT) AS deaths
FROM county_daily WHERE date IS NOT NULL GROUP BY province_state, date
"""

"""Staging: raw outbreak tables to typed Parquet with blank counts as zero.

Each ingest job reads one raw table (Parquet with the declared schema, or a
raw CSV file bound by header name), replaces blank numeric cells by 0, keeps
text and dates exactly as given and overwrites ``staging/<table>``.
``staging_ingest_all`` stages all six tables and records a small manifest per
table once its data is committed, so a rerun skips the tables that are complete
and whose input hasn't changed since, and redoes only the rest.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.functions.cleaning import fill_numeric_nulls
from epiframe.schemas import TABLES, spec
from epiframe.session import zones_root
from epiframe.sources.sinks import observed_rows, small_frame, with_row_count, write_all, write_parquet
from epiframe.sources.tables import input_state, read_raw_csv, read_table, table_path

ALL_TABLES = ("county_daily", "country_daily", "province_daily", "global_daily", "country_latest", "country_profile")


def stage(df: DataFrame, table: str) -> DataFrame:
    """The staged form of a raw table: declared columns, blank numbers as 0."""
    return fill_numeric_nulls(df.select(*spec(table).column_names), columns=spec(table).numeric_columns)


def ingest_table(spark: SparkSession, raw: DataFrame, table: str, out_root: str) -> tuple[int, DataFrame]:
    """Stage ``raw`` as ``<out_root>/staging/<table>``; returns rows written and the staged table."""
    path = f"{out_root}/staging/{table}"
    # The table is incomplete from the first file that the overwrite touches.
    _record(spark, out_root, table, [])
    rows = write_parquet(stage(raw, table), path)
    return rows, spark.read.schema(spec(table).schema).parquet(path)


def ingest_csv(spark: SparkSession, src: str, table: str, out_root: str, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Stage a raw CSV file of ``table`` (raw or snake_case headers) and return the staged table."""
    return ingest_table(spark, read_raw_csv(spark, src, spec(table), date_format), table, out_root)[1]


_MANIFEST_SCHEMA = "table string, input string, rows_read bigint, rows_written bigint"


def _record(spark: SparkSession, out_root: str, table: str, rows: list[tuple]) -> None:
    """Replace the completion record of ``table``; without rows it counts as incomplete."""
    record = small_frame(spark, rows, _MANIFEST_SCHEMA) if rows else spark.createDataFrame([], _MANIFEST_SCHEMA)
    record.drop("table").coalesce(1).write.mode("overwrite").parquet(f"{out_root}/staging/_completed/table={table}")


def _manifests(spark: SparkSession, out_root: str) -> str:
    """Folder of per-table completion records, one ``table=<name>`` partition each (created if missing)."""
    path = f"{out_root}/staging/_completed"
    spark.createDataFrame([], _MANIFEST_SCHEMA).write.mode("append").partitionBy("table").parquet(path)
    return path


def _stage_one(spark: SparkSession, root: str, table: str, out_root: str, state: str) -> int:
    raw, read_obs = with_row_count(read_table(spark, root, table))
    rows_written, _ = ingest_table(spark, raw, table, out_root)
    rows_read = observed_rows(read_obs)
    _record(spark, out_root, table, [(table, state, int(rows_read), int(rows_written))])
    return rows_written


def staging_ingest_all(spark: SparkSession, root: str, out_root: str, tables=ALL_TABLES) -> DataFrame:
    """Stage every raw table under ``out_root/staging``, resuming after a stop.

    Tables still to stage are written as concurrent Spark jobs, each to its
    own paths. A table counts as complete once its completion record is
    committed; the record is written only after the table's data is
    committed, so a partly written table is never taken as complete and is
    simply staged again. Returns one row per table: rows read from the raw
    table and rows written to staging.
    """
    manifest = _manifests(spark, out_root)
    recorded = spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest)
    done = {r["table"]: r["input"] for r in recorded.select("table", "input").collect()}
    states = {t: input_state(spark, table_path(root, t)) for t in tables}
    todo = [t for t in tables if done.get(t) != states[t]]
    write_all({t: partial(_stage_one, spark, root, t, out_root, states[t]) for t in todo})
    recorded = spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest)
    return recorded.filter(F.col("table").isin(list(tables))).select("table", "rows_read", "rows_written")


# ---- runners over a folder of outbreak tables --------------------------------


def _run(table: str):
    def run(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
        return ingest_table(spark, read_table(spark, root, table), table, out_root or zones_root(spark, root))[1]

    run.__name__ = f"run_ingest_{table}"
    run.__doc__ = f"Stage the raw {table} table of ``root`` and return the staged table."
    return run


run_ingest_county_daily = _run("county_daily")
run_ingest_country_daily = _run("country_daily")
run_ingest_province_daily = _run("province_daily")
run_ingest_global_daily = _run("global_daily")
run_ingest_country_latest = _run("country_latest")
run_ingest_country_profile = _run("country_profile")


def run_staging_ingest_all(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return staging_ingest_all(spark, root, out_root or zones_root(spark, root))


# ---- reference SQL (DuckDB) over views named after the tables ----------------


def staged_sql(table: str) -> str:
    """DuckDB text of a staged table: every numeric column with blanks as 0."""
    t = TABLES[table]
    cols = [f"COALESCE({c}, 0) AS {c}" if c in t.numeric_columns else c for c in t.column_names]
    return f"SELECT {', '.join(cols)} FROM {table}"


INGEST_COUNTY_DAILY_SQL = staged_sql("county_daily")
INGEST_COUNTRY_DAILY_SQL = staged_sql("country_daily")
INGEST_PROVINCE_DAILY_SQL = staged_sql("province_daily")
INGEST_GLOBAL_DAILY_SQL = staged_sql("global_daily")
INGEST_COUNTRY_LATEST_SQL = staged_sql("country_latest")
INGEST_COUNTRY_PROFILE_SQL = staged_sql("country_profile")

STAGING_INGEST_ALL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", COUNT(*) AS rows_read, COUNT(*) AS rows_written FROM {t}" for t in ALL_TABLES
)

"""Stage delivered CSV files and report what staging changed in them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from epiframe.functions.cleaning import fill_numeric_nulls
from epiframe.plans.ingest import ingest_table
from epiframe.schemas import COUNTRY_LATEST_FILE, spec
from epiframe.sources.sinks import small_frame, write_all, write_parquet
from epiframe.sources.tables import read_raw_csv

_REPORT = "`table` string, `column` string, rows bigint, blanks_filled bigint, blanks_left bigint, total decimal(38,0)"


def _stage_file(spark: SparkSession, table: str, path: str, out_root: str, multi_line: bool) -> list[tuple]:
    given = spec(table)
    counts = [c for c, t in given.columns if t.simpleString() == "bigint"]
    seen = Observation()
    raw = read_raw_csv(spark, path, given, multi_line=multi_line).observe(
        seen,
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"blank {c}") for c in given.column_names],
        *[F.sum(F.col(c).cast("decimal(20,0)")).alias(f"total {c}") for c in counts],
    )
    ingest_table(spark, raw, table, out_root)
    found = seen.get
    report = []
    for c in given.column_names:
        blank, number = found[f"blank {c}"], c in given.numeric_columns
        total = (found[f"total {c}"] or 0) if c in counts else None
        report.append((table, c, found["rows"], blank if number else 0, 0 if number else blank, total))
    return report


def stage_csv_files(spark: SparkSession, files: dict[str, str], out_root: str, multi_line: bool = True) -> DataFrame:
    """Stage the CSV file (or folder of files) of each table and report per column what became of its blanks.

    Everything reported is counted while the staged table is written.
    ``multi_line`` keeps line breaks within text; a file that has some is read
    by one task. Turn it off where no text has any, to save a look at the files.
    """
    reports = write_all({t: partial(_stage_file, spark, t, path, out_root, multi_line) for t, path in files.items()})
    return small_frame(spark, [row for report in reports.values() for row in report], _REPORT)


def stage_country_latest_csv(spark: SparkSession, path: str, out_root: str, multi_line: bool = True) -> DataFrame:
    """Stage the country snapshot file with its two ratio columns, where it has them."""
    staged = fill_numeric_nulls(read_raw_csv(spark, path, COUNTRY_LATEST_FILE, multi_line=multi_line))
    out = f"{out_root}/staging/country_latest_file"
    write_parquet(staged, out)
    return spark.read.schema(staged.schema).parquet(out)

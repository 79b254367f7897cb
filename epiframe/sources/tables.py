"""Readers for raw and staged outbreak tables.

Parquet tables are read with their declared schema, so no footer has to be
sampled to learn the types and every reader sees the same columns even when
files of an older layout are mixed in.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epiframe.schemas import TableSpec, spec


_GLOB_CHARS = "\\{}[]*?"


def literal_path(path: str) -> str:
    """``path`` with glob characters escaped, so a reader takes it literally."""
    return "".join("\\" + c if c in _GLOB_CHARS else c for c in path)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one outbreak table ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(spec(name).schema).parquet(table_path(root, name))


def input_state(spark: SparkSession, path: str) -> str:
    """Size, file count and time of the last change of a table's files."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    summary = files.getContentSummary(place)
    changed = files.getFileStatus(place).getModificationTime()
    return f"{summary.getLength()} {summary.getFileCount()} {changed}"


_TEXT_OPTIONS = {
    "header": "true",
    "escape": '"',  # a quote inside quoted text is doubled, as in the delivered files
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Stands for quoted empty text while a file is read; Spark would take it for a blank cell.
_EMPTY = "\ue000empty\ue000"


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Headered CSV bound to a fixed schema by position; bad cells become NULL."""
    return (
        spark.read.options(**_TEXT_OPTIONS)
        .option("mode", "PERMISSIVE")
        .option("dateFormat", date_format)
        .schema(schema)
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV whose types Spark infers with an extra pass over the data."""
    return spark.read.options(**_TEXT_OPTIONS).option("inferSchema", "true").csv(path)


def _files_with_broken_lines(spark: SparkSession, path: str) -> dict[str, bool]:
    """Each CSV file of ``path``, and whether quoted text in it may hold a line break.

    Such text leaves an odd number of quotes on the line where it begins. Lines
    end with a line feed here, so any other carriage return counts as a break too.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_path").alias("file"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    broken = (quotes % 2 == 1) | F.rtrim("value", F.lit("\r")).contains("\r")
    found = lines.groupBy("file").agg(F.max(broken).alias("broken")).collect()
    return {literal_path(unquote(row["file"])): row["broken"] for row in found}


def read_csv_strings(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Headered CSV with every column read as text, to be cast afterwards.

    Quoted empty text (``""``) stays apart from a blank cell, which is NULL.
    ``multi_line`` keeps line breaks inside quoted text. Only a file that has
    some is then read by one task; many tasks share any other large file.
    """
    reader = spark.read.options(**_TEXT_OPTIONS).options(multiLine=multi_line, emptyValue=_EMPTY)
    text = reader.csv(path)
    if multi_line:
        broken = _files_with_broken_lines(spark, path)
        whole, shared = [f for f in broken if broken[f]], [f for f in broken if not broken[f]]
        if shared:
            reader = reader.schema(text.schema)
            text = reader.option("multiLine", False).csv(shared)
            text = text.union(reader.option("multiLine", True).csv(whole)) if whole else text
    cells = [F.col(f"`{c}`") for c in text.columns]
    return text.select(*[F.when(c == _EMPTY, "").otherwise(c).alias(n) for c, n in zip(cells, text.columns)])


def read_raw_csv(
    spark: SparkSession, path: str, table: TableSpec, date_format: str = "yyyy-MM-dd", multi_line: bool = False
) -> DataFrame:
    """Read a raw outbreak CSV by header name and type it by the table spec.

    Columns are matched by their raw header (``Country/Region``,
    ``New cases``...) or by their snake_case name, so surplus columns are
    ignored and the order of columns in the file does not matter. Counts pass
    through ``double`` so that text such as ``12.0`` still yields 12; text
    that is not a number becomes NULL. A missing required column raises, a
    missing optional one is left out. For ``multi_line`` see ``read_csv_strings``.
    """
    from epiframe.functions.cleaning import text_to_long

    raw = read_csv_strings(spark, path, multi_line)
    present = set(raw.columns)
    by_name = {}
    for header, name in table.raw_headers.items():
        if header in present:
            by_name[name] = header
    for name in table.column_names:
        if name not in by_name and name in present:
            by_name[name] = name
    missing = [n for n in table.column_names if n not in by_name and n not in table.optional]
    if missing:
        raise ValueError(f"{path}: columns missing for {table.name}: {missing}")
    cols = []
    for name, dtype in table.columns:
        if name not in by_name:
            continue
        src = F.col(f"`{by_name[name]}`")
        kind = dtype.simpleString()
        if kind == "bigint":
            cols.append(text_to_long(src).alias(name))
        elif kind == "double":
            cols.append(src.try_cast("double").alias(name))
        elif kind == "date":
            cols.append(F.try_to_date(src, date_format).alias(name))
        else:
            cols.append(src.alias(name))
    return raw.select(*cols)

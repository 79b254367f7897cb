"""Column expressions and readers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators.joins import fits_broadcast

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# ASCII white space; a run of anything else is a space-separated word.
SPACES = r"[\x20\x09-\x0D]+"
SPACED_WORD = r"[^\x20\x09-\x0D]+"
# Letters, digits and everything beyond ASCII.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    ``lower`` does just that to text without other letters and is far faster.
    """
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def plain_words(text: Column) -> Column:
    """The words of letters and digits in ``text``, in order; none for NULL."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PLAIN_WORD), F.lit(0))


def count_spaced_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SPACED_WORD)).cast("long")


def sent_whole(small: DataFrame) -> DataFrame:
    """``small`` marked for broadcast if its measured size allows."""
    return F.broadcast(small) if fits_broadcast(small, max_bytes=MAX_BROADCAST_BYTES) else small

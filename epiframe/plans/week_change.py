"""Check the weekly change that country snapshots report against their own counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.sources.tables import read_table, table_path

_GIVEN = ("country", "snapshot_date", "confirmed", "confirmed_last_week", "week_change", "week_pct_increase")


def week_change_faults(snapshots: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Snapshot rows whose week change or weekly percentage disagrees with their counts.

    Rows without both counts can't be checked; a blank change or percentage is
    no fault. From zero, any change is an infinite percentage; NaN never agrees.
    """
    last, change, pct = F.col("confirmed_last_week"), F.col("expected_change"), F.col("week_pct_increase")
    expected_pct = F.when(last != 0, change / last * 100).when(change == 0, 0.0).otherwise(
        F.signum(change) * F.lit(float("inf"))
    )
    agrees = ~F.isnan(pct) & ((pct == F.col("expected_pct")) | (F.abs(pct - F.col("expected_pct")) <= tolerance))
    wrong_change = F.coalesce(F.col("week_change") != change, F.lit(False))
    wrong_pct = F.coalesce(~agrees, F.lit(False))
    fault = (
        F.when(wrong_change & wrong_pct, "both").when(wrong_change, "week_change").when(wrong_pct, "week_pct_increase")
    )
    return (
        snapshots.select(*_GIVEN)
        .where("confirmed IS NOT NULL AND confirmed_last_week IS NOT NULL")
        .withColumn("expected_change", F.col("confirmed") - last)
        .withColumn("expected_pct", expected_pct)
        .withColumn("fault", fault)
        .where("fault IS NOT NULL")
        .select(*_GIVEN[:5], "expected_change", "week_pct_increase", "expected_pct", "fault")
    )


def run_snapshot_week_change_check(spark: SparkSession, root: str) -> DataFrame:
    """Faulty rows of the latest snapshot, which has no date, and of all weekly ones."""
    latest = read_table(spark, root, "country_latest").withColumn("snapshot_date", F.lit(None).cast("date"))
    weekly = spark.read.parquet(table_path(root, "country_snapshots"))
    return week_change_faults(latest.select(*_GIVEN).union(weekly.select(*_GIVEN)))

"""Quality control and de-duplication of the raw county feed.

``validate_county_daily`` counts rule violations, ``quarantine_county_rows``
splits the feed into clean and quarantined rows, ``dedupe_county_daily``
reduces it to one row per county and date, and ``upsert_county_batch`` merges
a batch of new and revised rows into the staged table. All reductions are
grouped aggregates with map-side combining, so exact repeats and a hot county
collapse before any shuffle. They carry numbers only: the long text that
describes a county stands for a hash or a number while rows are grouped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.operators.joins import join_small
from epiframe.operators.merge import merge_into, newest_rows, read_appended
from epiframe.operators.reduce import largest_per_key
from epiframe.operators.windows import downward_revisions, previous_non_blank
from epiframe.schemas import COUNTY_DAILY
from epiframe.session import materialize, zones_root
from epiframe.sources.sinks import write_all, write_parquet
from epiframe.sources.tables import read_table

RULES = (
    "blank_date",
    "blank_confirmed",
    "blank_deaths",
    "repeated_row",
    "conflicting_key",
    "deaths_over_confirmed",
    "cumulative_drop",
)

# Columns describing a county (everything but its key and counts).
DESCRIPTIVE = [c for c in COUNTY_DAILY.column_names if c not in ("uid", "date", "confirmed", "deaths")]
# Descriptions sent to every task, if they also fit in bytes.
_MAX_DESCRIPTIONS = 4_000_000


def _description() -> Column:
    """A hash of a row's descriptive columns, which are equal or not within one county."""
    # Blank cells alone don't enter Spark's hash, so it also takes which cells are blank.
    return F.xxhash64(*DESCRIPTIVE, *[F.col(c).isNull() for c in DESCRIPTIVE])


def validate_county_daily(county_daily: DataFrame) -> DataFrame:
    """One row per rule with its number of violations (0 if none); all seven rules always present."""
    rows = county_daily.select("uid", "date", "confirmed", "deaths", _description().alias("_description"))
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    pairs = distinct_rows.groupBy("uid", "date").agg(
        F.count(F.lit(1)).alias("_variants"),
        F.sum(F.col("_copies") - 1).alias("_repeats"),
        F.max("confirmed").alias("_confirmed"),
    )
    dated = F.col("date").isNotNull()
    prior = previous_non_blank("_dated_confirmed", ["uid"], ["date"])
    flagged = pairs.withColumn("_dated_confirmed", F.when(dated, F.col("_confirmed"))).withColumn(
        "_drop", dated & F.col("_confirmed").isNotNull() & (F.col("_confirmed") < prior)
    )
    # Rules on single rows need no groups.
    by_row = county_daily.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"blank_{c}") for c in ("date", "confirmed", "deaths")],
        F.count_if(F.col("deaths") > F.col("confirmed")).alias("deaths_over_confirmed"),
    )
    totals = flagged.agg(
        F.sum("_repeats").alias("repeated_row"),
        F.count(F.when(dated & (F.col("_variants") >= 2), True)).alias("conflicting_key"),
        F.count(F.when(F.col("_drop"), True)).alias("cumulative_drop"),
    ).crossJoin(by_row)
    pairs_expr = ", ".join(f"'{r}', CAST(COALESCE({r}, 0) AS BIGINT)" for r in RULES)
    return totals.selectExpr(f"stack({len(RULES)}, {pairs_expr}) AS (rule, violations)")


def quarantine_reason(df: DataFrame):
    """The first rule a raw county row breaks, or NULL for a clean row."""
    lat, lon = F.col("lat"), F.col("lon")
    return (
        F.when(F.col("date").isNull(), "blank_date")
        .when(F.col("confirmed").isNull(), "blank_confirmed")
        .when((F.col("confirmed") < 0) | (F.col("deaths") < 0), "negative_count")
        .when(F.col("deaths") > F.col("confirmed"), "deaths_over_confirmed")
        .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), "bad_coordinates")
    )


def quarantine_county_rows(spark: SparkSession, county_daily: DataFrame, out_root: str) -> DataFrame:
    """Write clean rows to ``staging/county_daily_clean`` and rule breakers to ``quarantine/county_daily``.

    Returns the quarantined rows with their reason. Every input row lands in
    exactly one of the two tables.
    """
    tagged = county_daily.select(*COUNTY_DAILY.column_names).withColumn("reason", quarantine_reason(county_daily))
    quarantine_path = f"{out_root}/quarantine/county_daily"
    write_all({
        "clean": partial(
            write_parquet, tagged.filter(F.col("reason").isNull()).drop("reason"), f"{out_root}/staging/county_daily_clean"
        ),
        "quarantined": partial(write_parquet, tagged.filter(F.col("reason").isNotNull()), quarantine_path),
    })
    return spark.read.parquet(quarantine_path)


def _without_text(county: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``county`` with the number of each row's description instead of its text, and the numbered descriptions.

    A county has few descriptions; they are numbered in their order, blanks first.
    """
    in_order = Window.partitionBy("uid").orderBy(*[F.col(c).asc_nulls_first() for c in DESCRIPTIVE])
    described = materialize(
        county.select("uid", *DESCRIPTIVE).distinct()
        .withColumns({"_number": F.row_number().over(in_order), "_description": _description()})
    )
    rows = county.select(*[c for c in county.columns if c not in DESCRIPTIVE], _description().alias("_description"))
    numbers = described.select("uid", "_description", "_number")
    numbered = join_small(rows, numbers, ["uid", "_description"], max_broadcast_rows=_MAX_DESCRIPTIONS, null_safe=True)
    return numbered.drop("_description"), described.drop("_description")


def _with_text(rows: DataFrame, described: DataFrame) -> DataFrame:
    """The county rows that ``_without_text`` took apart."""
    whole = join_small(rows, described, ["uid", "_number"], max_broadcast_rows=_MAX_DESCRIPTIONS, null_safe=True)
    return whole.select(*COUNTY_DAILY.column_names)


def dedupe_county_daily(county_daily: DataFrame, by_date: bool = False) -> DataFrame:
    """One row per (uid, date) with non-blank date; counts are the largest non-blank values.

    The descriptive columns come together from one row of the pair. Applying
    the reduction to its own output returns it unchanged. Rows are reduced
    without their text. ``by_date`` also sorts them by date within each
    partition before they get it back, when they take a fraction of the memory.
    """
    rows, described = _without_text(county_daily.select(*COUNTY_DAILY.column_names).filter(F.col("date").isNotNull()))
    reduced = rows.groupBy("uid", "date").agg(
        F.max("confirmed").alias("confirmed"), F.max("deaths").alias("deaths"), F.min("_number").alias("_number")
    )
    if by_date:
        # Spark drops a sort right below a join, but not one below an observation.
        reduced = reduced.sortWithinPartitions("date").observe("county_days", F.count(F.lit(1)).alias("rows"))
    return _with_text(reduced, described)


def county_downward_revisions(county_daily: DataFrame) -> DataFrame:
    """Every downward revision of a county's cumulative confirmed or deaths.

    The feed is first reduced to one row per county and date (largest
    non-blank counts, as in ``dedupe_county_daily``); then, per county and
    measure, each non-blank value lower than the previous non-blank one is a
    revision. The window runs per county, bounded by its number of days.
    """
    days = largest_per_key(county_daily, ["uid", "date"], ["confirmed", "deaths"], blank_as_zero=False)
    return downward_revisions(days, ["uid"], ["confirmed", "deaths"])


def stage_deduped_county(county_daily: DataFrame, out_root: str) -> int:
    """Write the de-duplicated county table to ``staging/county_daily_dedup``."""
    return write_parquet(dedupe_county_daily(county_daily), f"{out_root}/staging/county_daily_dedup")


def upsert_county_batch(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Merge a reduced batch (one row per uid and date) into the staged county table.

    Batch rows replace stored rows with the same (uid, date); other batch
    rows are inserted. Merging the same batch again changes nothing, also
    after a merge that stopped midway.
    """
    merge_into(spark, table_path, batch, COUNTY_DAILY.schema)
    rows, described = _without_text(read_appended(spark, table_path, COUNTY_DAILY.schema))
    return _with_text(newest_rows(rows, ["uid", "date"], ["_number", "confirmed", "deaths"]), described)


# ---- runners over a folder of outbreak tables --------------------------------


def run_county_downward_revisions(spark: SparkSession, root: str) -> DataFrame:
    return county_downward_revisions(read_table(spark, root, "county_daily"))


def run_validate_county_daily(spark: SparkSession, root: str) -> DataFrame:
    return validate_county_daily(read_table(spark, root, "county_daily"))


def run_quarantine_county_rows(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return quarantine_county_rows(spark, read_table(spark, root, "county_daily"), out_root or zones_root(spark, root))


def run_dedupe_county_daily(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out = out_root or zones_root(spark, root)
    stage_deduped_county(read_table(spark, root, "county_daily"), out)
    return spark.read.schema(COUNTY_DAILY.schema).parquet(f"{out}/staging/county_daily_dedup").select(
        *COUNTY_DAILY.column_names
    )


# ---- reference SQL (DuckDB) over views named after the tables ----------------

VALIDATE_COUNTY_DAILY_SQL = """
WITH r AS (SELECT uid, iso2, iso3, code3, fips, admin2, province_state, country, lat, lon, combined_key, date,
                  confirmed, deaths, COUNT(*) AS copies
           FROM county_daily GROUP BY ALL),
p AS (SELECT uid, date, COUNT(*) AS variants, MAX(confirmed) AS c FROM r GROUP BY uid, date),
q AS (SELECT *, LAST_VALUE(c IGNORE NULLS) OVER (PARTITION BY uid ORDER BY date
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM p WHERE date IS NOT NULL AND c IS NOT NULL)
SELECT * FROM (VALUES
  ('blank_date', (SELECT COUNT(*) FROM county_daily WHERE date IS NULL)),
  ('blank_confirmed', (SELECT COUNT(*) FROM county_daily WHERE confirmed IS NULL)),
  ('blank_deaths', (SELECT COUNT(*) FROM county_daily WHERE deaths IS NULL)),
  ('repeated_row', (SELECT CAST(COALESCE(SUM(copies - 1), 0) AS BIGINT) FROM r)),
  ('conflicting_key', (SELECT COUNT(*) FROM p WHERE date IS NOT NULL AND variants >= 2)),
  ('deaths_over_confirmed', (SELECT COUNT(*) FROM county_daily WHERE deaths > confirmed)),
  ('cumulative_drop', (SELECT COUNT(*) FROM q WHERE c < prev))
) t(rule, violations)
"""

QUARANTINE_COUNTY_ROWS_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN date IS NULL THEN 'blank_date'
                 WHEN confirmed IS NULL THEN 'blank_confirmed'
                 WHEN confirmed < 0 OR deaths < 0 THEN 'negative_count'
                 WHEN deaths > confirmed THEN 'deaths_over_confirmed'
                 WHEN lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 THEN 'bad_coordinates' END AS reason
  FROM county_daily) t
WHERE reason IS NOT NULL
"""

# The descriptive columns of the smallest row, comparing field by field with
# blanks first (the order Spark uses inside a struct).
_DESCRIPTIVE_MIN = "MIN(STRUCT_PACK(" + ", ".join(f"n_{c} := {c} IS NOT NULL, {c} := {c}" for c in DESCRIPTIVE) + "))"

DEDUPE_COUNTY_DAILY_SQL = f"""
SELECT uid, {", ".join(f"d.{c}" for c in DESCRIPTIVE)}, date, confirmed, deaths
FROM (SELECT uid, date, MAX(confirmed) AS confirmed, MAX(deaths) AS deaths, {_DESCRIPTIVE_MIN} AS d
      FROM county_daily WHERE date IS NOT NULL GROUP BY uid, date) t
"""

COUNTY_DOWNWARD_REVISIONS_SQL = """
WITH d AS (SELECT uid, date, MAX(confirmed) AS confirmed, MAX(deaths) AS deaths
           FROM county_daily WHERE date IS NOT NULL GROUP BY uid, date),
l AS (SELECT uid, date, 'confirmed' AS measure, confirmed AS value FROM d WHERE confirmed IS NOT NULL
      UNION ALL SELECT uid, date, 'deaths', deaths FROM d WHERE deaths IS NOT NULL),
p AS (SELECT *, LAG(value) OVER (PARTITION BY uid, measure ORDER BY date) AS previous_value FROM l)
SELECT uid, date, measure, previous_value, value, previous_value - value AS "drop"
FROM p WHERE value < previous_value
"""

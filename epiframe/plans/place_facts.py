"""One table of facts over all daily feeds: the world, countries, provinces and counties."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators.reduce import largest_per_key
from epiframe.session import zones_root
from epiframe.sources.sinks import write_parquet
from epiframe.sources.tables import read_table

# What identifies a place of each level.
LEVELS = {
    "world": ("global_daily", ()),
    "country": ("country_daily", ("country",)),
    "province": ("province_daily", ("country", "province_state")),
    "county": ("county_daily", ("uid",)),
}
_PLACE = {"country": "string", "province_state": "string", "uid": "long"}
_COUNTS = ("confirmed", "deaths", "recovered")


def place_facts(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per place and date of every feed, with its largest non-blank counts.

    ``feeds`` maps the names of ``LEVELS`` to their tables. Places keep their
    exact text, a blank province is a place of its own, and rows without a date
    are dropped. No level is computed from another.
    """
    parts = []
    for level, place in ((level, LEVELS[level][1]) for level in feeds):
        given = [c for c in _COUNTS if c in feeds[level].columns]
        days = largest_per_key(feeds[level], [*place, "date"], given, blank_as_zero=False)
        parts.append(
            days.select(
                F.lit(level).alias("level"),
                *[(F.col(c) if c in place else F.lit(None)).cast(t).alias(c) for c, t in _PLACE.items()],
                "date",
                *[(F.col(c) if c in given else F.lit(None)).cast("long").alias(c) for c in _COUNTS],
            )
        )
    return reduce(DataFrame.unionByName, parts)


def run_curated_place_facts(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store the facts under ``curated/place_facts`` and return the stored table."""
    path = f"{out_root or zones_root(spark, root)}/curated/place_facts"
    facts = place_facts({level: read_table(spark, root, table) for level, (table, _) in LEVELS.items()})
    write_parquet(facts, path)
    return spark.read.schema(facts.schema).parquet(path)


# ---- reference SQL (DuckDB) over views named after the tables ----------------


def _level_sql(level: str) -> str:
    table, place = LEVELS[level]
    columns = ", ".join(c if c in place else f"NULL AS {c}" for c in _PLACE)
    recovered = "NULL" if level == "county" else "MAX(recovered)"
    return (
        f"SELECT '{level}' AS level, {columns}, date, MAX(confirmed) AS confirmed, MAX(deaths) AS deaths, "
        f"{recovered} AS recovered FROM {table} WHERE date IS NOT NULL GROUP BY {', '.join([*place, 'date'])}"
    )


CURATED_PLACE_FACTS_SQL = " UNION ALL ".join(map(_level_sql, LEVELS))

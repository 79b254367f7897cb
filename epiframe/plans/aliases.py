"""Countries under other names: suggested profile names, and renaming by a table of confirmed pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.functions.names import normal_name
from epiframe.operators.joins import join_small
from epiframe.sources.tables import read_table


def _pairs(names: DataFrame, name: str) -> DataFrame:
    """The distinct pairs of adjacent characters in each name's normal form, with their number."""
    normal = names.withColumn(f"{name}_form", normal_name(name))
    starts = F.sequence(F.lit(1), F.char_length(f"{name}_form") - 1)
    pairs = F.array_distinct(F.transform(starts, lambda i: F.substring(f"{name}_form", i, F.lit(2))))
    return (
        normal.where(F.char_length(f"{name}_form") > 1)
        .withColumn("pairs", pairs)
        .select(name, F.char_length(f"{name}_form").alias(f"{name}_length"), F.size("pairs").alias(f"{name}_size"),
                F.explode("pairs").alias("pair"))
    )


def suggest_names(names: DataFrame, known: DataFrame, min_similarity: float = 0.5, keep: int = 3) -> DataFrame:
    """The ``keep`` most similar ``known`` names for each of ``names``: ``name, rank, profile_name, similarity``.

    Both frames hold distinct texts in a column ``name``. Similarity is the
    share of the shorter name's distinct pairs of adjacent characters that the
    other has too, in normal form. An index of pairs brings together only names
    that share one. The shorter of two equally similar names comes first.
    """
    given = _pairs(names.select("name").dropna(), "name")
    index = _pairs(known.select(F.col("name").alias("profile_name")).dropna(), "profile_name")
    shared = given.join(index, "pair").groupBy("name", "name_size", "profile_name", "profile_name_size", "profile_name_length")
    similarity = F.col("count") / F.least("name_size", "profile_name_size")
    similar = shared.count().withColumn("similarity", similarity).where(F.col("similarity") >= min_similarity)
    best = Window.partitionBy("name").orderBy(F.desc("similarity"), "profile_name_length", "profile_name")
    ranked = similar.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)
    return ranked.select("name", "rank", "profile_name", "similarity")


def country_alias_suggestions(
    country_daily: DataFrame, country_latest: DataFrame, country_profile: DataFrame, min_similarity: float = 0.5
) -> DataFrame:
    """Profile names for every panel and snapshot country without an identical profile name.

    A name without a similar profile has no row. Confirm the right pairs and
    pass them to the continent reports as ``aliases``.
    """
    profiles = country_profile.select(F.col("country").alias("name")).distinct()
    names = country_daily.select(F.col("country").alias("name")).union(country_latest.select("country")).distinct()
    return suggest_names(names.join(profiles, "name", "left_anti"), profiles, min_similarity)


def rename_countries(df: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """``df`` with each ``country`` that ``aliases`` names replaced by its ``profile_name``.

    ``aliases`` holds confirmed pairs (``name``, ``profile_name``); of several
    for a name the smallest counts.
    """
    if aliases is None:
        return df
    pairs = aliases.groupBy(F.col("name").alias("country")).agg(F.min("profile_name").alias("_alias"))
    renamed = join_small(df, pairs, ["country"], "left").withColumn("country", F.coalesce("_alias", "country"))
    return renamed.select(*df.columns)


def run_country_alias_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return country_alias_suggestions(*[read_table(spark, root, t) for t in ("country_daily", "country_latest", "country_profile")])


# ---- reference SQL (DuckDB) over views named after the tables ----------------

COUNTRY_ALIAS_SUGGESTIONS_SQL = """
WITH p AS (SELECT DISTINCT country AS name FROM country_profile),
n AS (SELECT country AS name FROM country_daily UNION SELECT country FROM country_latest EXCEPT SELECT name FROM p),
f AS (SELECT name, LOWER(TRIM(STRIP_ACCENTS(TRIM(RTRIM(TRIM(name), '*'))))) AS form FROM (FROM p UNION FROM n)),
g AS (SELECT name, form, LIST_DISTINCT(LIST_TRANSFORM(RANGE(1, LENGTH(form)), lambda i: SUBSTRING(form, i, 2))) AS pairs FROM f),
s AS (SELECT a.name, b.name AS profile_name, LENGTH(b.form) AS size,
             LENGTH(LIST_INTERSECT(a.pairs, b.pairs)) / LEAST(LENGTH(a.pairs), LENGTH(b.pairs)) AS similarity
      FROM g a JOIN g b ON a.name IN (FROM n) AND b.name IN (FROM p) AND LENGTH(a.pairs) > 0 AND LENGTH(b.pairs) > 0)
SELECT name, CAST(ROW_NUMBER() OVER (PARTITION BY name ORDER BY similarity DESC, size, profile_name) AS INT) AS rank,
       profile_name, similarity
FROM s WHERE similarity >= 0.5 QUALIFY rank <= 3
"""

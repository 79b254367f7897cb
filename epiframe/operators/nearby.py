"""Sums over all points within a distance on the Earth.

Points are placed in space, where the date line and the poles are like any other
place, and dealt into cubes as wide as the distance. A point then only meets
those of its own and the adjacent cubes. The points of a crowded cube are dealt
into blocks, and each block meets the neighbourhood as a group of its own.
"""

from __future__ import annotations

from math import pi, sin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
BLOCK = 1_000


def sum_within(
    points: DataFrame, radius_km: float, id_col: str, value: str,
    lat: str = "lat", lon: str = "lon", block: int = BLOCK,
) -> DataFrame:
    """Per point, how many others lie within ``radius_km`` and the sum of their ``value``: ``id_col, others, total``.

    ``points`` holds one row per identifier. A point without another one nearby
    has no row. Distances run along the surface of a sphere.
    """
    # The straight line through the Earth (of radius 1) that belongs to the distance.
    chord = 2 * sin(min(radius_km / EARTH_RADIUS_KM, pi) / 2)
    north, east = F.radians(lat), F.radians(lon)
    placed = points.select(
        F.col(id_col).alias("id"), F.col(value).alias("value"),
        (F.cos(north) * F.cos(east)).alias("x"), (F.cos(north) * F.sin(east)).alias("y"), F.sin(north).alias("z"),
    )
    width = max(chord, 1e-9)
    cube = [F.floor(F.col(c) / width) for c in ("x", "y", "z")]
    homes = placed.withColumn("cube", F.struct(*[c.alias(n) for c, n in zip(cube, ("i", "j", "k"), strict=True)]))
    blocks = homes.groupBy("cube").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    spread = homes.join(blocks, "cube").select(
        "cube", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("part"), F.struct("id", "x", "y", "z").alias("a")
    )
    around = placed.select(F.struct("id", "value", "x", "y", "z").alias("b"), *[
        F.explode(F.array(*[c + d for d in (-1, 0, 1)])).alias(n) if n == "i" else c.alias(n)
        for c, n in zip(cube, ("i", "j", "k"), strict=True)
    ])
    for axis in ("j", "k"):
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + d for d in (-1, 0, 1)])))
    visits = (
        around.select("b", F.struct("i", "j", "k").alias("cube"))
        .join(blocks, "cube")
        .select("cube", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("part"), "b")
    )
    apart = sum(((F.col(f"a.{c}") - F.col(f"b.{c}")) ** 2 for c in "xyz"), F.lit(0.0))
    near = spread.join(visits, ["cube", "part"]).where((F.col("a.id") != F.col("b.id")) & (apart <= chord**2))
    return near.groupBy(F.col("a.id").alias(id_col)).agg(
        F.count(F.lit(1)).alias("others"), F.sum("b.value").alias("total")
    )

"""Sums over nearby points against all pairs, the poles and the date line included."""

import random
from math import acos, cos, radians, sin

import pytest

from epiframe.operators.nearby import sum_within


def _km(a, b):
    (p, q), (r, s) = [map(radians, x) for x in (a, b)]
    return 6371 * acos(max(-1, min(1, sin(p) * sin(r) + cos(p) * cos(r) * cos(q - s))))


@pytest.mark.parametrize("radius, block", [(100, 1000), (100, 3), (2500, 5), (30_000, 50)])
def test_sums_equal_all_pairs(spark, radius, block):
    draw = random.Random(radius)
    places = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)]
    places += [(draw.uniform(89, 90), draw.uniform(-180, 180)) for _ in range(30)]
    places += [(draw.uniform(-1, 1), draw.choice([-180, 179]) + draw.random()) for _ in range(40)]
    places += [(10.0, 20.0)] * 5 + [(-90.0, 0.0), (-90.0, 90.0)]
    points = [(i, i % 7, *p) for i, p in enumerate(places)]
    found = sum_within(
        spark.createDataFrame(points, "id long, cases long, lat double, lon double"), radius, "id", "cases", block=block
    ).collect()
    expected = {}
    for i, _, *a in points:
        near = [n for j, n, *b in points if i != j and _km(a, b) <= radius]
        if near:
            expected[i] = (len(near), sum(near))
    assert {r.id: (r.others, r.total) for r in found} == expected
    assert len(found) == len(expected)

"""Changed rows between deliveries equal an exact comparison, repeats and blanks included."""

import random
from collections import Counter

from epiframe.operators.changes import changed_rows

SCHEMA = "place string, day int, a long, b long, x double"


def _rows(seed):
    draw = random.Random(seed)
    cells = [None, 0, 1, 5]
    return [
        (draw.choice(["p", "q", None]), draw.choice([None, *range(9)]), draw.choice(cells), draw.choice(cells),
         draw.choice([None, 0.5, float("nan")]))
        for _ in range(150)
    ]


def _counted(rows):
    return Counter(tuple("nan" if v != v else v for v in r) for r in rows)


def test_changes_equal_an_exact_comparison(spark):
    first = _rows(1)
    second = first[10:] + first[30:35] + _rows(2)[:8]
    second[0] = (*second[0][:2], second[0][3], second[0][2], second[0][4])
    before, after = (spark.createDataFrame(r, SCHEMA) for r in (first, second))
    found = {tuple("nan" if v != v else v for v in r) for r in changed_rows(before, after, ["place", "day"]).collect()}
    old, new = _counted(first), _counted(second)
    assert found == {(*row, old[row], new[row]) for row in old | new if old[row] != new[row]}
    swapped = changed_rows(after, before, ["place", "day"])
    assert {(*r[:-2], r[-1], r[-2]) for r in found} == {tuple("nan" if v != v else v for v in r) for r in swapped.collect()}
    exact = before.exceptAll(after).count() + after.exceptAll(before).count()
    assert sum(abs(r[-1] - r[-2]) for r in found) == exact
    assert changed_rows(before, before.repartition(3), ["place", "day"]).count() == 0


def test_swapped_blanks_are_a_change(spark):
    before = spark.createDataFrame([("p", 1, None, 5, None)], SCHEMA)
    after = spark.createDataFrame([("p", 1, 5, None, None)], SCHEMA)
    assert changed_rows(before, after, ["place"]).count() == 2


def test_many_differing_groups_are_found_without_sorting_whole_rows(spark, monkeypatch):
    monkeypatch.setattr("epiframe.operators.joins.fits_broadcast", lambda *_: False)
    before, after = (spark.createDataFrame(_rows(seed), SCHEMA) for seed in (1, 3))
    changed = changed_rows(before, after, ["place", "day"])
    plan = changed._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    was, now = _counted(_rows(1)), _counted(_rows(3))
    expected = {(*row, was[row], now[row]) for row in was | now if was[row] != now[row]}
    assert {tuple("nan" if v != v else v for v in r) for r in changed.collect()} == expected

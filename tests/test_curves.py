"""Most similar series against numpy, over one block and over many."""

import numpy as np
import pytest

from epiframe.operators.similar import most_similar


@pytest.mark.parametrize("block", [1000, 4])
def test_best_correlations_equal_numpy(spark, block):
    rng = np.random.default_rng(1)
    values = np.cumsum(rng.normal(size=(23, 12)), axis=1)
    values[3] = 2.0  # constant: no correlation
    values[9], values[11] = values[5] * 3, values[5] + 1  # the same shape
    names = [f"s{i:02}" for i in range(len(values))]
    frame = spark.createDataFrame([(n, v.tolist()) for n, v in zip(names, values, strict=True)], "name string, v array<double>")
    found = {(r.name, r.rank): (r.other, r.correlation) for r in most_similar(frame, "name", "v", 5, block).collect()}
    varied = [i for i in range(len(values)) if i != 3]
    assert len(found) == 5 * len(varied)
    exact = dict(zip(varied, np.corrcoef(values[varied]), strict=True))
    for i in varied:
        best = sorted((-round(exact[i][k], 9), names[j]) for k, j in enumerate(varied) if j != i)[:5]
        assert [-b[0] for b in best] == pytest.approx([found[names[i], r][1] for r in range(1, 6)], abs=1e-8)
    for (name, _), (other, correlation) in found.items():
        assert all(correlation == c for (n, _), (o, c) in found.items() if (n, o) == (other, name))


def test_without_varied_series_nothing_is_similar(spark):
    frame = spark.createDataFrame([("a", [1.0, 1.0]), ("b", [2.0, 2.0])], "name string, v array<double>")
    assert most_similar(frame, "name", "v").count() == 0
    assert most_similar(frame.limit(0), "name", "v").columns == ["name", "rank", "other", "correlation"]

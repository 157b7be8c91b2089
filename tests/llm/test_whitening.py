"""Whitening against an eigenvector solver of numpy."""

import numpy as np
import pytest

from tallyspark.llm.whitening import fixed_point, leading_eigenpairs, whiten

SCHEMA = "vec_id bigint, embedding array<double>, n string"


def vectors(spark, rows):
    """Vectors with an extra column named like a result."""
    table = spark.createDataFrame([(i, r, "x") for i, r in enumerate(rows)], SCHEMA)
    return table.select("vec_id", "n", fixed_point(table["embedding"], 64, 1_000_000).alias("x"))


@pytest.mark.parametrize("outlier", [1.0, 1e3])
def test_eigenvectors_of_close_eigenvalues(outlier):
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.normal(size=(96, 96)))[0]
    values = np.sort(np.append(50 + 10 * rng.random(95), 60 * outlier))[::-1]
    matrix, passes = turn * values @ turn.T, []
    found, basis = leading_eigenpairs(lambda q: passes.append(1) or matrix @ q, 96, 24)
    assert np.allclose(found, values[:24], rtol=1e-12) and len(passes) < 200
    assert np.abs(np.abs((basis * turn[:, :24]).sum(0)) - 1).max() < 1e-12


def test_whitening_against_a_direct_solver(spark):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(300, 12)) * np.linspace(3, 1, 12) + 5
    odd = [None, [], [1.0, None] + [0.0] * 10, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0]]
    rows = data.tolist() + [data[0].tolist()] * 40 + odd
    result = whiten(vectors(spark, rows), components=8).toPandas().sort_values(["component", "vec_id"])
    x = np.floor(64 * np.array(rows[:340])) + 1_000_000
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    assert set(result.vec_id) == set(range(340)) and len(result) == 340 * 8
    sums = [int(s) for s in x.sum(0)]
    assert int(result.deviation.iloc[7]) == sum((340 * int(c) - s) ** 2 for c, s in zip(x[7], sums))
    for k in range(8):
        mine = result[result.component == k + 1]
        right = (x - x.mean(0)) @ basis[:, -1 - k] / values[-1 - k] ** 0.5
        assert np.allclose(mine.whitened, right * np.sign(right @ mine.whitened), atol=1e-8)
        assert np.allclose(mine.explained, values[-1 - k] / values.sum())
    assert result.identity_error.nunique() == 1 and result.identity_error.iloc[0] < 1e-10


def test_vectors_without_spread(spark):
    assert whiten(vectors(spark, [])).count() == 0
    assert whiten(vectors(spark, [None, [None]])).count() == 0
    assert whiten(vectors(spark, [[1.0, 2.0]] * 5)).count() == 0
    line = whiten(vectors(spark, [[0.0, 0.0], [1.0, 1.0]])).collect()
    assert [(r.component, round(abs(r.whitened), 9), r.explained) for r in line] == [(1, 1.0, pytest.approx(1))] * 2


def test_deviation_is_exact_beyond_64_bits(spark):
    rows = [[0.0], [float(1 << 40)]]
    found = whiten(vectors(spark, rows)).first()
    assert int(found.deviation) == (1 << 46) ** 2

"""Whitening against a dense eigendecomposition and exact integer arithmetic. All vectors are made up for the tests."""

import numpy as np
import pytest

from ordo.llm import whitening

GRIDS = {
    "spread": lambda rng: np.floor(256 * rng.normal(size=(400, 12)) * np.linspace(0.3, 2, 12)),
    "copies of few": lambda rng: np.repeat(np.eye(6), 5, axis=0),
    "one point": lambda rng: np.ones((5, 4)),
    "small whole numbers": lambda rng: rng.integers(0, 2, (300, 8)).astype(float),
    "dependent columns": lambda rng: np.tile(rng.integers(-50, 50, (100, 3)), 2).astype(float),
    "far from zero": lambda rng: 1e6 + rng.integers(0, 3, (50, 5)),
}


@pytest.mark.parametrize("name", GRIDS)
def test_rank_one_updates_keep_the_exact_spread(name):
    points = GRIDS[name](np.random.default_rng(6))
    one, other = whitening.Spectrum(points.shape[1]), whitening.Spectrum(points.shape[1])
    for i, point in enumerate(points):
        (one if i % 3 else other).add(point)
    one.join(other)
    off = points - points.mean(axis=0)
    tolerance = 1e-12 * max(1.0, (points**2).sum())
    assert np.allclose((one.axes * one.spread) @ one.axes.T, off.T @ off, rtol=0, atol=tolerance)
    assert np.allclose(one.axes.T @ one.axes, np.eye(points.shape[1]), atol=1e-12)
    assert one.n == len(points) and np.allclose(one.mean, points.mean(axis=0))


def whitened(spark, rows, **settings):
    df = spark.createDataFrame(rows, "id long, v array<double>, component string").repartition(5)
    found = {}
    for r in whitening.whiten(df, "id", "v", **settings).collect():
        found.setdefault((r.id, r.component), []).append(r)
    return found


def test_whitened_vectors_equal_a_dense_decomposition(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(300, 9)) * np.linspace(0.2, 2, 9)
    vectors[200:] = vectors[0]  # copies count once
    odd = [None, [1.0], [None] * 9, [float("nan")] * 9, [float("-inf")] * 9, []]
    rows = [(i, v.tolist(), "clashes") for i, v in enumerate(vectors)] + [(900 + i, v, None) for i, v in enumerate(odd)]
    found = whitened(spark, [*rows, (None, vectors[3].tolist(), None)], components=3)
    grid = np.floor(256 * vectors).astype(int)
    points = np.unique(grid, axis=0)
    n, sums = len(points), points.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(points.T, bias=True))
    assert set(found) == {(i, c) for i in [*range(300), None] for c in (1, 2, 3)}
    for c in (1, 2, 3):
        want = (grid - sums / n) @ axes[:, -c] / np.sqrt(values[-c])
        got = np.array([found[i, c][0].whitened for i in range(300)])
        assert np.allclose(got * np.sign(got[0] * want[0]), want, atol=1e-9)
        for i in (0, 7, 299):
            row = found[i, c][0]
            assert row.n == n and row.deviation == sum(int(d) ** 2 for d in n * grid[i] - sums)
            assert row.explained == pytest.approx(values[-c] / values.sum()) and row.identity_error < 1e-9


def test_too_little_or_too_much_spread(spark):
    same = [(i, [1.0, 2.0], None) for i in range(4)]
    assert not whitened(spark, same) and not whitened(spark, []) and not whitened(spark, [(1, [], None), (2, None, None)])
    line = whitened(spark, [(i, [float(i), 2.0 * i], None) for i in range(5)])
    assert {c for _, c in line} == {1}
    # Squared distances beyond a long are null, not wrong.
    huge = whitened(spark, [(i, [i * 2.0**40, 1.0], None) for i in range(5)])
    assert huge[0, 1][0].deviation is None and huge[2, 1][0].deviation == 0

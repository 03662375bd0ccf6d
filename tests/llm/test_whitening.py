"""Whitened components against a direct decomposition of the covariance."""

from __future__ import annotations

import math

import numpy as np
import pytest

from feedyard.llm.whitening import components, exact_deviation, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def table_of(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "x") for i, v in vectors], SCHEMA)


def test_components_equal_a_direct_decomposition(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((400, 40)) * np.linspace(0.3, 0.1, 40)).astype(np.float32)
    got = whiten(table_of(spark, enumerate(vectors)), wanted=5).toPandas()
    x = np.floor(vectors.astype(float) * 1024)
    near = x - x.mean(0)
    values, axes = np.linalg.eigh(near.T @ near / len(x))
    assert len(got) == 400 * 5 and got.identity_error.max() < 1e-12
    for k in range(5):
        own = got[got.component == k + 1].sort_values("vec_id")
        expected = near @ axes[:, -1 - k] / math.sqrt(values[-1 - k])
        assert min(np.abs(own.whitened - expected).max(), np.abs(own.whitened + expected).max()) < 1e-10
        assert own.explained.iloc[0] == pytest.approx(values[-1 - k] / values.sum(), rel=1e-12)
    whole = x.astype(int)
    assert own.deviation.tolist() == [int(((400 * row - whole.sum(0)) ** 2).sum()) for row in whole]


def test_a_flat_spectrum_still_ends():
    """Eigenvalues a thousandth apart need many filters but come out right."""
    rng = np.random.default_rng(4)
    axes = np.linalg.qr(rng.standard_normal((120, 120)))[0]
    values = 1 - np.arange(120) / 1000
    found, block = components((axes * values) @ axes.T, 120, 8)
    np.testing.assert_allclose(found, values[:8], rtol=1e-13)
    np.testing.assert_allclose(np.abs((block * axes[:, :8]).sum(0)), 1, atol=1e-12)


def test_odd_vectors(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (None, [2, 0]), (2, None), (3, [1, None]), (4, [math.nan, 1]), (5, [1, math.inf]), (6, [3]), (7, [])]
    got = whiten(table_of(spark, rows)).collect()
    assert sorted((str(r.vec_id), r.component) for r in got) == sorted((i, c) for i in ("1", "1", "None", "6", "7") for c in (1, 2))
    assert {r.n for r in got} == {5}
    # A missing component counts as 0: these two tables agree.
    full = whiten(table_of(spark, [(1, [1, 2]), (1, [1, 2]), (None, [2, 0]), (6, [3, 0]), (7, [0, 0])])).collect()
    assert sorted((str(r.vec_id), r.deviation) for r in got) == sorted((str(r.vec_id), r.deviation) for r in full)


def test_without_variance(spark):
    got = whiten(table_of(spark, [(1, [1, 2]), (2, [1, 2])])).collect()
    assert [(r.deviation, r.whitened, r.explained, r.identity_error) for r in got] == [(0, None, 0.0, 0.0)] * 4
    line = whiten(table_of(spark, [(1, [1, 0]), (2, [2, 0]), (3, [3, 0])])).collect()
    assert {(r.component, r.whitened is None) for r in line} == {(1, False), (2, True)}


def test_no_vectors(spark):
    assert whiten(table_of(spark, [(1, None)])).collect() == []


def test_deviations_beyond_64_bits_stop_there():
    x = np.array([[10 ** 5, 0]], np.int64)
    assert exact_deviation(x, 10 ** 5, np.zeros(2, np.int64)) == [2 ** 63 - 1]
    assert exact_deviation(x, 10, np.zeros(2, np.int64)) == [10 ** 12]

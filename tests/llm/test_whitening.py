from __future__ import annotations

import math

import numpy as np
import pytest

from tessera.llm.whitening import OFFSET, SCALE, fit_whitening, leading_components, polar_factor, whiten

SCHEMA = "vec_id long, embedding array<double>, whitened string"


def symmetric(values: list[float], seed: int = 0) -> np.ndarray:
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return turn @ np.diag(values) @ turn.T


def test_polar_factor_is_orthogonal_and_leaves_a_symmetric_rest():
    a = np.random.default_rng(1).standard_normal((30, 30))
    u = polar_factor(a)
    assert np.abs(u.T @ u - np.eye(30)).max() < 1e-13
    assert np.abs(u.T @ a - (u.T @ a).T).max() < 1e-12


@pytest.mark.parametrize(
    "values",
    [
        list(range(1, 41)),
        [1e6, 1e3, 1, 1e-3, 1e-6],
        [5.0, 5.0, 5.0, 1.0, 1.0],  # ties
        [3.0, 2.0, 1.0],  # one value right on the mean
        [2.0, 0.0, 0.0, 0.0],
        [7.0],
        [0.0, 0.0],
    ],
)
def test_components_reproduce_known_spectra(values):
    a = symmetric(values)
    found, vectors = leading_components(a, len(values))
    assert np.allclose(found, sorted(values, reverse=True), rtol=1e-12, atol=1e-14 * max(values))
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(a @ vectors - vectors * found).max() <= 1e-13 * max(values) * len(values)
    first, _ = leading_components(a, 2)
    assert np.allclose(first, found[:2])


def test_whitening_equals_a_direct_computation_and_takes_odd_rows(spark):
    draw = np.random.default_rng(2)
    vectors = [row.tolist() for row in draw.standard_normal((300, 6)) * [4, 2, 1, 1, 0.5, 0.2]]
    odd = [None, [None] * 6, [math.nan, *vectors[0][1:]], [math.inf] * 6, [], [1.0, 2.0]]
    rows = [*vectors, *[vectors[7]] * 200, *odd]
    table = spark.createDataFrame([(i % 450, v, "own") for i, v in enumerate(rows)], SCHEMA).repartition(5)
    model = fit_whitening(table, components=4)
    x = np.unique([[math.floor(SCALE * c) + OFFSET for c in v] for v in vectors], axis=0)
    covariance = np.cov(x.T, bias=True)
    values, turned = np.linalg.eigh(covariance)
    assert model.n == len(x) and model.sums.tolist() == x.sum(0).tolist()
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-10)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-10)
    assert np.abs(np.abs((model.components * turned[:, ::-1][:, :4]).sum(0)) - 1).max() < 1e-10
    assert model.identity_error < 1e-9

    found = whiten(table, model).select("vec_id", "embedding", "whitened.*").collect()
    assert len(found) == 500
    for row in found:
        own = np.array([math.floor(SCALE * c) + OFFSET for c in row.embedding])
        assert row.deviation == sum((model.n * int(a) - int(s)) ** 2 for a, s in zip(own, x.sum(0), strict=True))
        expected = (own - x.mean(0)) @ model.components / np.sqrt(model.variances)
        assert np.allclose(row["values"], expected, atol=1e-7)


def test_tables_without_two_vectors_and_very_large_entries(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], None), (2, [1.0, 2.0], None), (3, None, None)], SCHEMA)
    assert fit_whitening(table) is None
    assert fit_whitening(table.limit(0)) is None
    large = spark.createDataFrame([(1, [1e300, 0.0], None), (2, [-1e300, 1.0], None), (3, [1e15, 3.0], None)], SCHEMA)
    model = fit_whitening(large)
    rows = whiten(large, model).select("whitened.*").collect()
    assert len(rows) == 3 and all(row.deviation is None for row in rows) and np.isfinite([r["values"] for r in rows]).all()

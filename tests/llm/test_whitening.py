"""Whitened vectors agree with a plain eigenvector calculation, and sums are exact."""

import numpy as np
import pytest

from geopulse.llm.whitening import covariance, fit_whitening, stored, sums, whiten

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def rows_of(vectors):
    return [(i, v, "replaced") for i, v in enumerate(vectors)]


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(4)
    mixed = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) / 4 + 0.3).astype(np.float32).tolist()
    nan, inf = float("nan"), float("inf")
    odd = [None, [nan] * 6, [0.1, 0.2, None, 0.1, 0.2, 0.3], [inf] + [0.0] * 5]  # these don't count
    return mixed + mixed[:120] + [mixed[0]] * 50 + odd + [[-0.0] * 6, [0.0] * 6]


def test_components_and_sums(spark, vectors):
    df = spark.createDataFrame(rows_of(vectors), SCHEMA).repartition(5)
    good = {i: v for i, v in enumerate(vectors) if v and all(x is not None and np.isfinite(x) for x in v)}
    x = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in good.items()}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    fitted = fit_whitening(df)
    assert fitted.n == n and fitted.total == total.tolist() and fitted.identity_error < 1e-9
    assert np.allclose(fitted.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    found = {r.vec_id: r for r in whiten(df, fitted).collect()}
    assert found.keys() == good.keys()
    want = {i: ((v - total / n) @ axes[:, ::-1][:, :4]) / np.sqrt(values[::-1][:4]) for i, v in x.items()}
    signs = np.sign(np.array(found[0].whitened) * want[0])
    for i, r in found.items():
        assert np.allclose(np.array(r.whitened) * signs, want[i], atol=1e-9)
        assert r.deviation == int(((n * x[i] - total) ** 2).sum())


def test_covariance_is_exact_for_large_numbers(spark):
    draw = np.random.default_rng(5)
    x = (draw.integers(-(2**20), 2**20, (200, 3)) + 2**41).astype(object)
    fit = stored(spark.createDataFrame([(v,) for v in x.tolist()], "x array<long>"), "large")
    n, total = sums(fit, 3)
    assert (n, total) == (200, x.sum(axis=0).tolist())
    centred = n * x - x.sum(axis=0)
    want = (centred.T @ centred).astype(float) / n**3
    assert np.allclose(covariance(fit, n, total), want, rtol=1e-14)


def test_few_directions_and_no_vectors(spark):
    line = spark.createDataFrame(rows_of([[i / 10, i / 5] for i in range(-20, 20)]), SCHEMA)
    exact = spark.createDataFrame(rows_of([[i / 4, i / 2] for i in range(9)] + [[0.5]]), SCHEMA)
    assert len(fit_whitening(line).explained) == 2  # rounding down leaves a little spread beside the line
    assert len(fit_whitening(exact.where("size(embedding) = 2")).explained) == 1
    assert len(fit_whitening(exact).explained) == 2  # the short vector counts as (0.5, 0)
    same = spark.createDataFrame(rows_of([[1.0, 2.0]] * 3), SCHEMA)
    fitted = fit_whitening(same)
    assert fitted.n == 1 and fitted.explained == []
    assert [(r.whitened, r.deviation) for r in whiten(same, fitted).collect()] == [([], 0)] * 3
    assert fit_whitening(same.limit(0)) is None and fit_whitening(spark.createDataFrame([(1, None, "")], SCHEMA)) is None

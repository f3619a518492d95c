"""Whitened embeddings against plain NumPy.  All vectors are made up."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricebook.llm.whitening import cross_products, whitened_embeddings

SCHEMA = "vec_id bigint, embedding array<float>, steps string, n string, whitened string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "x", "x") for i, v in enumerate(vectors)], SCHEMA)


@settings(max_examples=100, deadline=None)
@given(st.integers(1, 200), st.integers(1, 6), st.sampled_from([1, 300, 2**31 - 1]), st.integers(0, 99))
def test_cross_products_are_exact(n, width, most, seed):
    steps = np.random.default_rng(seed).integers(-most, most, (n, width), endpoint=True)
    exact = steps.astype(object)
    assert (cross_products(steps) == exact.T @ exact).all()


def test_same_as_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 7)) * [5, 4, 3, 2, 1, 1, 1]).astype(np.float32)
    odd = [None, [], [1.0] * 6 + [None], [float("nan")] * 7, [float("inf")] + [0.0] * 6, [1.0, 2.0], [1e9] * 7]
    rows = [*vectors.tolist(), *odd, *[vectors[0].tolist()] * 50]
    got = whitened_embeddings(frame(spark, rows)).toPandas().sort_values(["vec_id", "component"])

    steps = np.floor(vectors.astype(np.float64) * 256).astype(np.int64)
    n, sums = len(steps), steps.sum(axis=0)
    covariance = np.cov(steps.T.astype(np.float64), bias=True)
    values, components = np.linalg.eigh(covariance)
    values, components = values[::-1][:4], components[:, ::-1][:, :4]
    whitened = (steps - sums / n) @ components / np.sqrt(values)
    found = got.whitened.to_numpy().reshape(-1, 4)
    assert len(found) == 350 and set(got.n) == {n}
    assert np.abs(found[300:] - found[0]).max() == 0
    assert np.allclose(np.abs(found[:300]), np.abs(whitened), atol=1e-9)
    assert (got.deviation.to_numpy().reshape(-1, 4)[:300, 0] == ((n * steps - sums) ** 2).sum(axis=1)).all()
    assert np.allclose(got.explained[:4], values / np.trace(covariance)) and got.identity_error.max() < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[]]])
def test_nothing_to_fit(spark, vectors):
    assert whitened_embeddings(frame(spark, vectors)).count() == 0


def test_without_variance(spark):
    rows = whitened_embeddings(frame(spark, [[1.0, 2.0]] * 3)).collect()
    assert len(rows) == 6 and {(row.n, row.deviation, row.whitened, row.explained) for row in rows} == {(1, 0, None, 0.0)}

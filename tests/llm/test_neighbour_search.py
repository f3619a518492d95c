"""Nearest vectors against a comparison of all with all.  All vectors are made up."""

import numpy as np
from pyspark.sql import functions as F

from pricebook.llm import neighbour_search
from pricebook.llm.neighbour_search import nearest

SCHEMA = "vec_id bigint, embedding array<double>, node string, near string, vector string"


def answers(spark, vectors, k=5):
    rows = spark.createDataFrame([(i, v, "x", "x", "x") for i, v in enumerate(vectors)], SCHEMA)
    got = {}
    for row in nearest(rows, F.col("vec_id") % 3 == 0, k).collect():
        got.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    return {query: sorted(found) for query, found in got.items()}


def all_compared(vectors, k=5):
    whole = {i: np.array(v) for i, v in enumerate(vectors) if v and len(v) == 4 and None not in v and np.isfinite(v).all() and any(v)}
    for i in whole:
        if i % 3 == 0:
            best = sorted((-float(whole[i] @ other), j) for j, other in whole.items() if j != i)[:k]
            yield i, [(place, j, -below) for place, (below, j) in enumerate(best, 1)]


def test_small_table_with_odd_vectors(spark):
    rng = np.random.default_rng(1)
    # Whole numbers, so that many scores tie; lengths differ, and one vector is in many copies.
    vectors = rng.integers(-3, 4, (60, 4)).astype(float).tolist() + [[2.0, 1.0, 0.0, 1.0]] * 40
    vectors += [None, [], [1.0], [0.0] * 4, [None] * 4, [float("nan")] * 4, [float("-inf")] * 4]
    assert answers(spark, vectors) == dict(all_compared(vectors))


def test_most_neighbours_are_found_by_refining(spark, monkeypatch):
    monkeypatch.setattr(neighbour_search, "BLOCK", 200)
    monkeypatch.setattr(neighbour_search, "BUNDLE", 700)
    vectors = np.random.default_rng(8).normal(size=(2000, 24))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    got, scores = answers(spark, vectors.tolist(), 20), vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    found = [len({j for _, j, _ in got[i]} & set(np.argsort(-scores[i])[:20])) / 20 for i in got]
    assert len(got) == 667 and np.mean(found) > 0.95


def test_few_or_no_vectors(spark):
    assert answers(spark, []) == {} and answers(spark, [[1.0, 0.0]]) == {}
    assert answers(spark, [[1.0, 0.0], [1.0, 0.0], [2.0, 0.0]]) == {0: [(1, 2, 2.0), (2, 1, 1.0)]}

"""Whitening and nearest vectors against plain matrix computations."""

import numpy as np
import pytest

from dockwise.llm import neighbours, whitening
from dockwise.llm.eigen import eigenvectors
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, vector string"
ODD = [None, [], [1.0, None], [float("nan"), 1.0], [float("inf"), 0.0]]


def table(spark, vectors, first=0):
    """Vectors followed by rows that no operator can use."""
    rows = [(first + i, [float(c) for c in v], "own") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(10_000 + i, v, None) for i, v in enumerate(ODD)], SCHEMA)


@pytest.mark.parametrize("values", [[2.0], [0.0] * 4, [3, 3, 3, 1, 0], [1.0] * 9, list(range(40)), [10.0 ** -i for i in range(12)]])
def test_eigenvectors_rebuild_the_matrix(values):
    rng = np.random.default_rng(len(values))
    basis = np.linalg.qr(rng.standard_normal((len(values),) * 2))[0]
    matrix = (basis * values) @ basis.T
    found, vectors = eigenvectors(matrix)
    scale = max(1, *values)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * scale)
    assert np.allclose((vectors * found) @ vectors.T, matrix, atol=1e-13 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_whitening_matches_a_plain_decomposition(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((80, 6)) @ rng.standard_normal((6, 6))).astype(np.float32)
    vectors = np.vstack([vectors, vectors[:30]])
    rows = whitening.whiten(table(spark, vectors), 4).orderBy("vec_id", "component").collect()
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    white = (x - sums / n) @ axes[:, ::-1] / np.sqrt(values[::-1])
    assert [(r.vec_id, r.component) for r in rows] == [(i, c) for i in range(len(vectors)) for c in range(1, 5)]
    assert {r.n for r in rows} == {n}
    assert [r.deviation for r in rows[::4]] == ((n * x - sums) ** 2).sum(1).tolist()
    assert np.allclose(np.abs([r.whitened for r in rows]), np.abs(white[:, :4]).ravel(), atol=1e-8)
    assert np.allclose([r.explained for r in rows[:4]], values[::-1][:4] / values.sum())
    assert max(r.identity_error for r in rows) < 1e-9


def test_whitening_of_vectors_without_variance(spark):
    rows = whitening.whiten(table(spark, [[1, 2]] * 3 + [[1, 2, 3]])).collect()
    assert len(rows) == 6 and {(r.n, r.deviation, r.whitened, r.explained) for r in rows} == {(1, 0, None, None)}
    assert whitening.whiten(table(spark, [])).count() == 0
    flat = whitening.whiten(table(spark, [[1, 5], [2, 5], [4, 5]])).collect()
    assert [r.whitened is None for r in flat] == [r.component == 2 for r in flat]


def plain_neighbours(ids, vectors, queries, k):
    found = {}
    for q in queries:
        scores = (vectors * vectors[ids == q][0]).sum(1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q]
        found[q] = [(int(ids[i]), float(scores[i])) for i in order[:k]]
    return found


def test_nearest_vectors_match_all_products(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((20, 16))
    vectors = (centres[rng.integers(20, size=1500)] + .3 * rng.standard_normal((1500, 16))).astype(np.float32)
    vectors[300:700] = vectors[0]  # a large group of equal vectors
    ids = np.arange(1500)
    rows = neighbours.nearest_vectors(table(spark, vectors), F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect()
    expected = plain_neighbours(ids, vectors.astype(float), ids[::20], 10)
    found = {q: [] for q in expected}
    for r in rows:
        assert r.rank == len(found[r.query_id]) + 1
        found[r.query_id].append((r.vec_id, r.score))
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= .95 * 10 * len(expected)
    assert found[0] == expected[0]
    for q, best in found.items():
        assert best == sorted(best, key=lambda b: (-b[1], b[0]))
        assert all(s == pytest.approx(float(vectors[i].astype(float) @ vectors[q].astype(float)), abs=1e-9) for i, s in best)


def test_few_and_odd_vectors(spark):
    df = table(spark, [[1, 0], [0, 0], [3, 1], [1, 0, 5], [-1, 0], [3, 1]]).union(table(spark, [[2, 2]]).limit(1))
    rows = neighbours.nearest_vectors(df, F.col("vec_id") % 4 == 0, 20).orderBy("query_id", "rank").collect()
    # Of the two vectors with id 0, the smaller one asks; it never finds its own id.
    assert [(r.query_id, r.vec_id, r.score) for r in rows] == [(0, 2, 3), (0, 5, 3), (0, 4, -1), (4, 0, -1), (4, 0, -2), (4, 2, -3), (4, 5, -3)]
    assert neighbours.nearest_vectors(table(spark, []), F.col("vec_id") >= 0).count() == 0


def test_the_threshold_is_reached_with_the_stated_confidence():
    rng = np.random.default_rng(4)
    inside = (np.abs(rng.standard_normal((20_000, 24))) <= 1).sum(1)
    threshold = neighbours.collision_threshold(24, 1.0, .97)
    assert (inside >= threshold).mean() >= .965 > (inside >= threshold + 1).mean()

"""Near copies and clusters of vectors against brute-force versions."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from employer_metrics.llm import vector_clusters, vector_links

SCHEMA = "vec_id bigint, embedding array<double>, label int, n_links string, id int, least string, component int"


def table(spark, rows):
    """Rows (vec_id, embedding, label), with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label, "x", 1, "y", 2) for i, v, label in rows], SCHEMA)


def turned(rng, x, cosine):
    """A vector at the given cosine from ``x``."""
    other = rng.normal(size=len(x))
    other -= other @ x / (x @ x) * x
    return cosine * x / np.linalg.norm(x) + np.sqrt(1 - cosine**2) * other / np.linalg.norm(other)


def expected_links(rows, least):
    """n_links and component_id of usable rows, by comparing all pairs."""
    x = np.array([v for _, v, _ in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    labels, ids = np.array([r[2] for r in rows]), np.array([r[0] for r in rows])
    linked = (x @ x.T >= least) & (labels[:, None] == labels)
    component = ids.copy()
    while True:
        after = np.where(linked, component, ids.max()).min(1)
        if (after == component).all():
            return {i: (n - 1, c) for i, n, c in zip(ids.tolist(), linked.sum(1).tolist(), component.tolist())}
        component = after


def test_lattice_points_are_the_nearest():
    rng = np.random.default_rng(1)
    x = rng.normal(scale=2, size=(200, 8))
    own = vector_links.lattice_point(x)
    assert ((own == np.rint(own)).all(1) | (own - 0.5 == np.rint(own - 0.5)).all(1)).all() and (own.sum(1) % 2 == 0).all()
    away = np.linalg.norm(x - own, axis=1)
    around = own[:, None] + vector_links.shortest_vectors()
    assert (away <= np.linalg.norm(x[:, None] - around, axis=2).min(1) + 1e-9).all()
    assert len(np.unique(vector_links.shortest_vectors(), axis=0)) == 240


@pytest.mark.parametrize("block_vectors", [2048, 16])
def test_links_match_comparing_all_pairs(spark, block_vectors):
    rng = np.random.default_rng(2)
    rows = []
    for label in (1, 2):
        for _ in range(40):  # chains, in which the ends aren't linked
            x = rng.normal(size=24)
            for _ in range(rng.integers(1, 6)):
                rows.append((len(rows), x, label))
                x = turned(rng, x, 0.96)
        crowd = rng.normal(size=24)
        rows += [(len(rows) + k, turned(rng, crowd, 0.99), label) for k in range(120)]
        rows += [(len(rows) + k, crowd, label) for k in range(50)]
    rows.append((len(rows), 5e-200 * np.array(rows[0][1]), 1))
    got = vector_links.link_vectors(table(spark, rows), block_vectors=block_vectors).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected_links([(i, v / abs(v).max(), k) for i, v, k in rows], 0.93)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got) and len(got) == len(rows)


def test_recall_of_pairs_just_above_the_limit(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(1500):
        x = rng.normal(size=64)
        rows += [(len(rows), x, 1), (len(rows) + 1, turned(rng, x, rng.uniform(0.931, 0.94)), 1)]
    found = vector_links.link_vectors(table(spark, rows)).agg(F.sum("n_links")).first()[0]
    assert 0.97 * len(rows) <= found <= len(rows)


def test_vectors_that_link_with_nothing(spark):
    same = [1.0, 2.0]
    rows = [
        (1, None, 1), (2, [], 1), (3, [0, 0], 1), (4, [1, None], 1), (5, [float("nan"), 1], 1), (6, [float("inf"), 1], 1),
        (7, same, None), (8, same, None), (None, same, 1), (9, same, 1), (10, same, 1), (10, same, 1), (11, [1, 2, 0], 1), (12, same, 2), (3, [0, 0], 1),
    ]
    got = sorted(vector_links.link_vectors(table(spark, rows)).collect(), key=lambda r: (r.vec_id is not None, r.vec_id))
    alone = lambda i: (i, 0, i, True)
    linked = [(9, 3, 9, True), (10, 3, 9, False), (10, 3, 9, False), (11, 3, 9, False)]
    assert [tuple(r) for r in got] == [alone(None), *map(alone, (1, 2, 3, 3, 4, 5, 6, 7, 8)), *linked, alone(12)]
    assert vector_links.link_vectors(table(spark, [])).collect() == []


def plain_clusters(rows, k, rounds):
    """Clusters by measuring all distances, with whole numbers only."""
    first = sorted({i for i, _ in rows}, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [min(v for i, v in rows if i == f) for f in first]
    squares = lambda v: [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
    for last in [*[False] * rounds, True]:
        nearest = [min(range(len(centroids)), key=squares(v).__getitem__) for _, v in rows]
        if last:
            return sorted((i, n, squares(v)[n]) for (i, v), n in zip(rows, nearest)), centroids
        for n in set(nearest):
            members = [v for (_, v), m in zip(rows, nearest) if m == n]
            centroids[n] = tuple(sum(column) // len(members) for column in zip(*members))


@pytest.mark.parametrize(("n", "k", "spread"), [(400, 7, 40), (60, 16, 2), (5, 16, 9)])
def test_clusters_match_measuring_all_distances(spark, n, k, spread):
    rng = np.random.default_rng(n)
    rows = [(int(i), tuple(rng.integers(-spread, spread, 3).tolist())) for i in rng.permutation(n)]
    rows += rows[:3]
    got = vector_clusters.cluster_vectors(spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>"), k, 4)
    expected, centroids = plain_clusters(rows, k, 4)
    assert sorted(map(tuple, got.vectors.collect())) == expected and got.centroids == centroids


def test_bounds_skip_distances_and_change_nothing():
    rng = np.random.default_rng(6)
    middles = rng.integers(-300, 300, size=(12, 8))
    x = np.concatenate([m + rng.integers(-20, 20, size=(100, 8)) for m in middles])
    history, bounds, measured = [middles + 9], None, []
    for step in itertools.islice(itertools.cycle([3, -3]), 8):  # centroids that move to and fro
        bounds, n = vector_clusters.reassign(x, bounds, np.array(history))
        measured.append(n)
        distances = ((x[:, None] - history[-1]) ** 2).sum(2)
        assert (bounds.cluster == distances.argmin(1)).all()
        history.append(history[-1] + step)
    assert measured[0] == x.shape[0] * 12 and max(measured[1:]) < x.shape[0]


def test_vectors_that_take_no_part_in_clusters(spark):
    rows = [(1, None, 1), (2, [], 1), (3, [1, None], 1), (4, [float("nan"), 1], 1), (5, [float("inf"), 1], 1), (6, [1, 2, 3], 1), (7, [-0.01, 0.99], None), (None, [1, 1], 1)]
    points = vector_clusters.whole_vectors(table(spark, rows), width=2, scale=64)
    assert {(r.vec_id, tuple(r.vector)) for r in points.collect()} == {(7, (-1, 63)), (None, (64, 64))}
    assert [r.vec_id for r in vector_clusters.cluster_vectors(points).vectors.orderBy("vec_id").collect()] == [None, 7]
    empty = vector_clusters.cluster_vectors(points.limit(0))
    assert empty.vectors.collect() == [] and empty.centroids == []
    with pytest.raises(Exception, match="components must be at most"):
        vector_clusters.cluster_vectors(points.selectExpr("vec_id", "array(100000000000L, 0L) AS vector")).vectors.collect()

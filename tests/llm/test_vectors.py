"""Vector search and clustering, against plain numpy over small made-up vectors."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwright.llm import centroids, neighbours

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, rank string, ask int"
DIMS = 6


def _vectors(n, seed=3, scale=1.0):
    """Invented vectors in a few bunches; a third are copies of one vector, and
    some cannot be used.  The last columns clash with names used inside."""
    rng = np.random.default_rng(seed)
    middles = rng.standard_normal((5, DIMS))
    found = [(middles[i % 5] + 0.4 * rng.standard_normal(DIMS)) * rng.uniform(0.5, 2) * scale for i in range(n)]
    rows = [(i, [float(np.float32(x)) for x in (found[0] if i % 3 == 0 else found[i])], "x", None, 1) for i in range(n)]
    odd = [None, [], [0.0] * DIMS, [1.0] * (DIMS - 1), [1.0] * (DIMS - 1) + [None], [float("nan")] * DIMS, [float("inf")] + [1.0] * (DIMS - 1)]
    return rows + [(n + i, v, None, None, None) for i, v in enumerate(odd)]


def _usable(rows, zero):
    return {r[0]: np.array(r[1]) for r in rows if r[1] is not None and len(r[1]) == DIMS and None not in r[1]
            and np.isfinite(r[1]).all() and (zero or any(r[1]))}


@pytest.mark.parametrize("n", [0, 1, 4, 400])
def test_neighbours_are_those_of_a_full_comparison(spark, n):
    rows = _vectors(n)
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, DIMS, k=7).collect()
    known, hits, wanted = _usable(rows, zero=False), 0, 0
    for query in (i for i in known if i % 5 == 0):
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, min(7, len(known) - 1) + 1))
        scores = {i: sum(a * b for a, b in zip(known[query].tolist(), v.tolist())) for i, v in known.items() if i != query}
        assert all(r.score == pytest.approx(scores[r.vec_id], rel=1e-12) for r in own)
        assert own == sorted(own, key=lambda r: (-r.score, r.vec_id))
        nearest = sorted(scores, key=lambda i: (-scores[i], i))[:7]
        hits, wanted = hits + len(set(nearest) & {r.vec_id for r in own}), wanted + len(nearest)
    assert {r.query_id for r in got} <= set(known) and hits >= 0.9 * wanted


def test_prefixes_are_used_where_vectors_lie_in_bunches(spark):
    """Recall is kept although each query meets only a part of the vectors."""
    rng = np.random.default_rng(5)
    middles = rng.standard_normal((200, 32))
    vectors = (middles[np.arange(6000) % 200] + 0.15 * rng.standard_normal((6000, 32))).astype("f4")
    forest = neighbours.Forest(32, float(np.linalg.norm(vectors, axis=1).max()), 10)
    strings = forest.strings(vectors.astype(float))
    for tree in range(neighbours.TREES):
        forest.before[tree, 1:] = np.bincount(strings[:, tree], minlength=2 ** neighbours.DEPTH).cumsum()
    asked = forest.strings(vectors[:50].astype(float), asked=True)
    prefix = asked[:, 0] >> 10
    assert (forest.count(0, np.array(6), prefix) == [(strings[:, 0] >> 10 == p).sum() for p in prefix]).all()
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    got = neighbours.nearest_neighbours(df, F.col("vec_id") < 50, 32, k=10).collect()
    scores = vectors[:50].astype(float) @ vectors.astype(float).T
    scores[np.arange(50), np.arange(50)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :10]
    assert np.mean([r.vec_id in best[r.query_id] for r in got]) >= 0.9 and len(got) == 500


@pytest.mark.parametrize("n", [0, 3, 300])
def test_clusters_equal_those_of_all_distances(spark, n):
    rows = _vectors(n) + [(10_000, [0.5] * DIMS, None, None, None)] * 2
    key = F.sha2(F.col("vec_id").cast("string"), 256)
    got = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA), DIMS, clusters=9, rounds=4, key=key, pivots=3).collect()
    ids = [r[0] for r in rows if r[0] in _usable(rows, zero=True)]
    points = np.array([np.floor(256 * np.array(r[1])).astype(int) for r in rows if r[0] in _usable(rows, zero=True)], object)
    start = sorted(range(len(ids)), key=lambda i: hashlib.sha256(str(ids[i]).encode()).hexdigest())[:9]
    middles = [list(points[i]) for i in start]

    def assigned():
        distances = [[sum((a - b) ** 2 for a, b in zip(p, c)) for c in middles] for p in points]
        return [min(range(len(d)), key=lambda k: (d[k], k)) for d in distances], [min(d) for d in distances]
    for _ in range(4):
        cluster, _ = assigned()
        for c in set(cluster):
            own = [p for p, k in zip(points, cluster) if k == c]
            middles[c] = [sum(x) // len(own) for x in zip(*own)]
    cluster, distance = assigned()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == sorted(zip(ids, cluster, distance))
    for r in got:
        assert r.inertia == sum(distance) and r.cluster_inertia == sum(d for c, d in zip(cluster, distance) if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, middles[r.cluster])).encode()).hexdigest()


def test_without_usable_vectors_there_are_no_clusters(spark):
    got = centroids.cluster_vectors(spark.createDataFrame(_vectors(0)[:2], SCHEMA), DIMS, 9, 2, F.lit("0"))
    assert got.collect() == [] and got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def test_components_too_large_for_exact_distances_are_refused(spark):
    df = spark.createDataFrame([(1, [1e9] * DIMS, None, None, None)], SCHEMA)
    with pytest.raises(Exception, match="exact distances"):
        centroids.cluster_vectors(df, DIMS, 2, 1, F.lit("0")).collect()

"""Clustering of integer vectors around centroids, with distances to pivots.

Distances from every vector to a few fixed pivots are stored once.  In each
round the triangle inequality bounds the distance to a centroid from below by
the largest difference of their distances to a pivot, so only the centroids
whose bound does not exceed the best distance found so far need the distance
itself.  Those are exact integers, so every run gives the same clusters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.storage import stored
from tickwright.llm.vectors import is_finite, matrix_of

#: Bounds are compared with this room for the rounding of square roots.
_ROOM = 1e-6
#: Components beyond this could overflow a squared distance in 64 bits.
LARGEST = 2 ** 27


def grid_vectors(vectors: DataFrame, dims: int, scale: int = 256) -> DataFrame:
    """(vec_id, point) with each component times ``scale``, rounded down, for
    the vectors of ``vectors`` (vec_id, embedding) with exactly ``dims``
    components, none of them null or not finite; the others are left out."""
    return vectors.where(is_finite("embedding", dims)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("point"))


def first_by_hash(points: DataFrame, n: int, key: Column) -> np.ndarray:
    """The ``n`` points with the smallest ``key`` (hexadecimal digits), in that
    order; repeated keys follow the order of their points."""
    keyed, rows, enough = points.select(key.alias("key"), "point"), points.count(), 8 * n + 100
    first = lambda some: some.orderBy("key", "point").limit(n).collect()
    # Keys are spread evenly, so about ``enough`` rows lie below this bound.
    found = first(keyed.where(F.col("key") < f"{enough * 2 ** 32 // rows:08x}")) if rows > enough else []
    return np.array([r.point for r in (found if len(found) == n else first(keyed))], np.int64)


def squared(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows at the same place."""
    gap = points - others
    return np.einsum("ij,ij->i", gap, gap)


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared(points, p[None]) for p in pivots], axis=1))


def nearest(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each point, ties to the smaller, and
    the squared distance to it."""
    from_pivots = pivot_distances(centroids, pivots)
    bounds = np.zeros((len(points), len(centroids)))
    for k in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, k, None] - from_pivots[None, :, k]), out=bounds)
    cluster = bounds.argmin(axis=1)
    best = squared(points, centroids[cluster])
    reach = np.sqrt(best)
    for c in range(len(centroids)):
        left = np.flatnonzero(bounds[:, c] <= reach + _ROOM)
        distance = squared(points[left], centroids[c][None])
        closer = (distance < best[left]) | ((distance == best[left]) & (c < cluster[left]))
        left = left[closer]
        best[left], cluster[left] = distance[closer], c
        reach[left] = np.sqrt(best[left])
    return cluster, best


def _with_pivots(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix_of(batch.column("point"), pivots.shape[1])
            if len(points) and np.abs(points).max() > LARGEST:
                raise ValueError(f"a component beyond {LARGEST} does not leave room for exact distances")
            found = pivot_distances(points, pivots)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("point"), pa.FixedSizeListArray.from_arrays(
                pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.float64()))], ["vec_id", "point", "to_pivots"])
    return run


def _sums(centroids: np.ndarray, pivots: np.ndarray):
    """Per task, the number of its points at each centroid and their sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            points = matrix_of(batch.column("point"), centroids.shape[1])
            cluster, _ = nearest(points, matrix_of(batch.column("to_pivots"), len(pivots)), centroids, pivots)
            order = np.argsort(cluster, kind="stable")
            found, starts = np.unique(cluster[order], return_index=True)
            if len(found):
                n[found] += np.diff(np.append(starts, len(order)))
                total[found] += np.add.reduceat(points[order], starts, axis=0)
        used = np.flatnonzero(n)
        dims = centroids.shape[1]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(used, dims)), pa.array(np.tile(np.arange(dims), len(used))),
                                          pa.array(np.repeat(n[used], dims)), pa.array(total[used].ravel())], ["cluster", "axis", "n", "total"])
    return run


def _assigned(centroids: np.ndarray, pivots: np.ndarray):
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(matrix_of(batch.column("point"), centroids.shape[1]),
                                        matrix_of(batch.column("to_pivots"), len(pivots)), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance),
                                              pa.array(digests[cluster], pa.string())], ["vec_id", "cluster", "distance", "centroid_sha256"])
    return run


def cluster_vectors(vectors: DataFrame, dims: int, clusters: int, rounds: int, key: Column, pivots: int = 8) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)
    for the vectors of ``vectors`` (vec_id, embedding; other columns are
    ignored) that ``grid_vectors`` keeps.

    Centroids start at the vectors with the smallest ``key`` (hexadecimal
    digits from vec_id).  Each round moves every centroid that has vectors to
    their mean, rounded down; one without vectors stays where it is.  Equally
    near centroids: the one with the smaller number.  With fewer vectors than
    ``clusters`` there are fewer centroids; without any the result is empty.
    Repeated vectors count each time.  Only the sums of each cluster reach the
    driver.
    """
    points = stored(grid_vectors(vectors, dims), "grid-vectors")
    schema = "vec_id bigint, cluster int, distance bigint, centroid_sha256 string"
    centroids = first_by_hash(points, clusters, key)
    if not len(centroids):
        return points.sparkSession.createDataFrame([], schema.replace(
            "centroid", "cluster_inertia bigint, inertia bigint, centroid"))
    # Centroids at the start are spread like the vectors and serve as pivots too.
    fixed = centroids[:pivots].copy()
    table = stored(points.mapInArrow(_with_pivots(fixed), "vec_id bigint, point array<bigint>, to_pivots array<double>"), "pivot-distances")
    for _ in range(rounds):
        moved = table.mapInArrow(_sums(centroids, fixed), "cluster bigint, axis bigint, n bigint, total bigint").groupBy("cluster", "axis").agg(
            F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
        for row in moved:
            centroids[row.cluster, row.axis] = int(row.total) // row.n
    found = stored(table.mapInArrow(_assigned(centroids, fixed), schema), "clusters")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = inertia.withColumn("inertia", F.expr("sum(cluster_inertia) over ()"))
    # One row for each cluster.
    return found.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

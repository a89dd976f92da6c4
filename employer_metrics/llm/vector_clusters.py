"""Centroid clustering of whole-number vectors, exact, with bounds that skip most distances.

Every vector remembers its distance to each centroid and in which round it was
measured. Since then the centroid has moved by some distance in total, and the
triangle inequality tells how far apart the two can be now at most and at
least. All earlier centroids are kept for this: a centroid that moves to and fro
loosens the bounds by where it ends up, not by all its steps. Only where the bounds
don't decide are distances measured anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from employer_metrics.llm.batches import matrix
from employer_metrics.llm.tables import stored

#: Larger components could make a squared distance too large for 64 bits.
LARGEST_COMPONENT = 1 << 26

_STATE = "vec_id bigint, vector array<bigint>, cluster int, distance bigint, bounds array<double>, measured array<int>"


class Clustering(NamedTuple):
    #: One row per vector: vec_id, cluster and distance (squared, to the cluster's centroid).
    vectors: DataFrame
    #: The final centroids by cluster number.
    centroids: list[tuple[int, ...]]


class Bounds(NamedTuple):
    """Of vectors: their cluster, and by centroid the last measured distance and its round."""

    cluster: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


def whole_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """(vec_id, vector): floor(scale * x) of each component x, for rows with exactly ``width`` finite ones."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.col("embedding").isNotNull() & (F.size("embedding") == width) & ~F.exists("embedding", odd)
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    return vectors.filter(F.coalesce(usable, F.lit(False))).select("vec_id", whole.alias("vector"))


def first_centroids(points: DataFrame, k: int, seed: int = 1) -> list[tuple[int, ...]]:
    """The vectors of the ``k`` ids whose ``seed:id`` has the smallest sha256, in that order."""
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256).alias("order")
    ids = [r.vec_id for r in points.filter("vec_id IS NOT NULL").select("vec_id", order).distinct().orderBy("order").limit(k).collect()]
    chosen = points.filter(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("vector").alias("vector")).collect()
    vectors = {r.vec_id: tuple(r.vector) for r in chosen}
    return [vectors[i] for i in ids]


def _square(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((x - centroids) ** 2).sum(1)


def reassign(x: np.ndarray, bounds: Bounds | None, history: np.ndarray) -> tuple[Bounds, int]:
    """Move each vector to its nearest centroid, ties to the smaller number; also says how many distances were measured.

    ``history`` holds the centroids by round and number; the last round counts.
    """
    now, (k, _) = len(history) - 1, history[-1].shape
    if bounds is None:
        squares = np.stack([_square(x, c) for c in history[-1]], axis=1)
        return Bounds(squares.argmin(1), np.sqrt(squares), np.full(squares.shape, now)), squares.size
    cluster, distance, measured = (column.copy() for column in bounds)
    rows = np.arange(len(x))
    moved = np.sqrt(((history - history[-1]).astype(float) ** 2).sum(2))[measured, np.arange(k)]
    # A little slack covers rounding; it can only cause more measuring.
    most = (distance + moved)[rows, cluster] * (1 + 1e-9) + 1e-6
    least = distance - moved
    least[rows, cluster] = np.inf
    undecided = np.flatnonzero(least.min(1, initial=np.inf) <= most)
    squares = np.full((len(undecided), k), np.iinfo(np.int64).max)
    own = cluster[undecided]
    squares[np.arange(len(own)), own] = _square(x[undecided], history[-1][own])
    near = least[undecided] <= np.sqrt(squares.min(1))[:, None] * (1 + 1e-9) + 1e-6
    for number in range(k):
        some = np.flatnonzero(near[:, number])
        squares[some, number] = _square(x[undecided[some]], history[-1][number])
    near[np.arange(len(own)), own] = True
    row, number = np.nonzero(near)
    distance[undecided[row], number] = np.sqrt(squares[row, number])
    measured[undecided[row], number] = now
    cluster[undecided] = squares.argmin(1)
    return Bounds(cluster, distance, measured), int(near.sum())


def _assigned(history: np.ndarray):
    k, width = history[-1].shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(1), width)
            if np.abs(x).max() > LARGEST_COMPONENT:
                raise ValueError(f"components must be at most {LARGEST_COMPONENT} after scaling")
            known = None
            if batch.num_columns > 2:
                known = Bounds(batch.column(2).to_numpy(), matrix(batch.column(4), k), matrix(batch.column(5), k))
            found, _ = reassign(x, known, history)
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * k)
            lists = [pa.ListArray.from_arrays(ends, pa.array(a.reshape(-1), kind)) for a, kind in ((found.distance, pa.float64()), (found.measured.astype(np.int32), pa.int32()))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(found.cluster.astype(np.int32)), pa.array(_square(x, history[-1][found.cluster])), *lists],
                names=["vec_id", "vector", "cluster", "distance", "bounds", "measured"],
            )

    return run


def _means(state: DataFrame, before: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The centroids after an assignment: sums over count, rounded down; a cluster without vectors keeps its own."""
    width = len(before[0])
    # Summed up by task first, where 64 bits always hold the sums.
    by_task = state.groupBy("cluster", F.spark_partition_id().alias("task")).agg(
        F.count("*").alias("n"), *[F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(width)]
    )
    total = by_task.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col(f"s{i}").cast("decimal(38,0)")).alias(f"s{i}") for i in range(width)])
    after = list(before)
    for row in total.collect():  # one row per centroid
        after[row.cluster] = tuple(int(row[f"s{i}"]) // row.n for i in range(width))
    return after


def cluster_vectors(points: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> Clustering:
    """Cluster vectors (vec_id, vector) of whole numbers, all of one length, around ``k`` centroids.

    They start at the vectors with the smallest hashes of ``seed`` and id; a
    table with fewer ids has fewer clusters. Each round assigns every vector to
    the nearest centroid, ties to the smaller number, and moves the centroids
    to the means of their vectors, rounded down. Then vectors are assigned once
    more. Repeated rows count each time. A row without an id is assigned but
    starts no cluster; without any id there is no result. Other columns are ignored.
    """
    points = stored(points.select("vec_id", "vector"), "whole-vectors")
    centroids = first_centroids(points, k, seed)
    if not centroids:
        return Clustering(points.limit(0).selectExpr("vec_id", "0 AS cluster", "0L AS distance"), [])
    state, history = points, [centroids]
    while True:
        state = stored(state.mapInArrow(_assigned(np.array(history, np.int64)), _STATE), "vector-clusters")
        if len(history) > rounds:
            return Clustering(state.select("vec_id", "cluster", "distance"), history[-1])
        history.append(_means(state, history[-1]))

"""Exact top-k search by inner product with a pivot-distance index.

Vectors get one more component that makes them all equally long; then the
largest inner product is the smallest distance. Each vector is filed under its
nearest pivot, in rings by its distance from it. A query first searches its own
pivot's rings at its own distance. What it finds bounds the distance that can
still matter, and the triangle inequality tells at which ring of every pivot,
inwards and outwards, it may stop.

Rings are held in blocks of bounded size and queries in batches, so that one
row of work is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from employer_metrics.llm.tables import stored

#: Vectors in a block, and queries in a batch.
BLOCK_VECTORS = 2_048
BATCH_QUERIES = 512
#: Pivots for each unit of the square root of the table's length: 5 for 2,000 vectors, 1,250 for 100 million.
PIVOT_SHARE = 0.125

_PACKED = "pivot int, part bigint, near double, far double, ids binary, vectors binary, floors binary"
_HITS = "query_id bigint, vec_id bigint, score bigint"


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, vector): each component as floor(scale * x). Rows with missing or non-finite components drop out."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    usable = F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & ~F.exists("embedding", odd)
    return vectors.filter(F.coalesce(usable, F.lit(False))).select("vec_id", whole.alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    out = np.zeros((len(column), width))
    sizes = np.diff(column.offsets.to_numpy())
    if (sizes == width).all():
        return column.flatten().to_numpy().reshape(-1, width)
    for row, vector in enumerate(column.to_pylist()):
        out[row, : len(vector)] = vector
    return out


def _packed(rows: DataFrame, width: int, size: int) -> DataFrame:
    """Gather rows (pivot, distance, vec_id, vector, floor) into blocks of about ``size`` by pivot and ring."""
    rings = rows.groupBy("pivot").agg(
        F.count("*").alias("n"), F.min("distance").alias("least"), F.max("distance").alias("most")
    )
    count = F.ceil(F.col("n") / size)
    ring = F.floor((F.col("distance") - F.col("least")) / (F.col("most") - F.col("least") + 1e-9) * count)
    rows = rows.join(F.broadcast(rings), "pivot").withColumn("ring", ring)  # one row per pivot
    crowded = rows.groupBy("pivot", "ring").agg(F.ceil(F.count("*") / size).alias("parts"))
    part = F.col("ring") * (1 << 32) + F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    rows = rows.join(crowded, ["pivot", "ring"]).select("pivot", part.alias("part"), "distance", "vec_id", "vector", "floor")

    def gather(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id").combine_chunks()
        distance = group["distance"].to_numpy()
        return pa.table({
            "pivot": pa.array([key[0].as_py()], pa.int32()), "part": [key[1].as_py()],
            "near": [distance.min()], "far": [distance.max()],
            "ids": [group["vec_id"].to_numpy().tobytes()],
            "vectors": [_matrix(group["vector"].chunk(0), width).tobytes()],
            "floors": [group["floor"].to_numpy().tobytes()],
        })

    return stored(rows.groupBy("pivot", "part").applyInArrow(gather, _PACKED), "vector-blocks")


def _best(scores: np.ndarray, floors: np.ndarray, queries: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Each query's k best scores that reach its floor, ties to smaller ids."""
    scores[queries[:, None] == ids] = -np.inf
    if scores.shape[1] > k:
        floors = np.maximum(floors, np.partition(scores, -k, axis=1)[:, -k])
    row, column = np.nonzero((scores >= floors[:, None]) & (scores > -np.inf))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    row, column = row[rank < k], column[rank < k]
    return queries[row], ids[column], scores[row, column]


def reach(squares: np.ndarray, longest: float, floors: np.ndarray) -> np.ndarray:
    """The distance from each query within which all vectors lie whose inner product reaches its floor."""
    whole = squares + longest
    return np.sqrt(np.maximum(0, whole - 2 * floors)) + 1e-6 * np.sqrt(whole)  # the last term covers rounding


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` largest integer inner products of each query with all other vectors.

    Returns query_id, rank (from 1), vec_id and score; equal scores go to the
    smaller vec_id. Vectors that are missing or have missing or non-finite
    components take no part; shorter ones count as filled up with zeros. With
    fewer than ``k`` others, all are returned; no vectors give no rows. Rows
    with the query's own id are left out, and an id that repeats is a candidate
    each time. A repeated row asks once. Other columns are ignored.
    """
    points = stored(quantised(vectors, scale).withColumn("is_query", F.coalesce(is_query, F.lit(False))), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, width, longest = points.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    width, longest = width or 1, longest or 0.0
    pivots_wanted = max(1, round(PIVOT_SHARE * n**0.5))
    chosen = points.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots_wanted).collect()
    pivots = np.zeros((max(1, len(chosen)), width))
    for row, pivot in enumerate(chosen):
        pivots[row, : len(pivot.vector)] = pivot.vector
    pivot_rest = np.sqrt(np.maximum(0, longest - (pivots**2).sum(1)))

    def distances(x: np.ndarray, query: bool) -> np.ndarray:
        """From each row to each pivot, with the added component; a query's is 0."""
        squares = (x**2).sum(1)
        rest = 0 if query else np.sqrt(np.maximum(0, longest - squares))[:, None] * pivot_rest
        return np.sqrt(np.maximum(0, (squares if query else longest + 0 * squares)[:, None] + longest - 2 * (x @ pivots.T + rest)))

    def filed(query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                away = distances(_matrix(batch.column(1), width), query)
                home = away.argmin(1) if len(away) else np.zeros(0, int)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(home.astype(np.int32)), pa.array(away[np.arange(len(away)), home]), *batch.columns],
                    names=["pivot", "distance", "vec_id", "vector", "floor"],
                )

        return run

    filed_schema = "pivot int, distance double, vec_id bigint, vector array<double>, floor double"
    no_floor = F.lit(float("-inf")).alias("floor")
    index = _packed(points.select("vec_id", "vector", no_floor).mapInArrow(filed(False), filed_schema), width, BLOCK_VECTORS)
    queries = points.filter("is_query").select("vec_id", "vector").distinct()

    def batched(with_floors: DataFrame) -> DataFrame:
        rows = with_floors.select("vec_id", "vector", "floor").mapInArrow(filed(True), filed_schema)
        return _packed(rows, width, BATCH_QUERIES)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = lambda value, kind=np.float64: np.frombuffer(value.as_buffer(), kind)
        for batch in batches:
            for row in range(batch.num_rows):
                asked, floors, asking, ids, held = (column[row] for column in batch.columns)
                scores = read(asking).reshape(-1, width) @ read(held).reshape(-1, width).T
                hits = _best(scores, read(floors), read(asked, np.int64), read(ids, np.int64), k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hits[0]), pa.array(hits[1]), pa.array(hits[2].astype(np.int64))], names=["query_id", "vec_id", "score"]
                )

    def search(batches_of_queries: DataFrame, pairs: DataFrame) -> DataFrame:
        """Compare the pairs (pivot, part, block_pivot, block_part)."""
        blocks = index.select(F.col("pivot").alias("block_pivot"), F.col("part").alias("block_part"), "ids", F.col("vectors").alias("held"))
        asked = batches_of_queries.select("pivot", "part", F.col("ids").alias("asked"), "floors", F.col("vectors").alias("asking"))
        work = pairs.join(asked, ["pivot", "part"]).join(blocks, ["block_pivot", "block_part"])
        return work.select("asked", "floors", "asking", "ids", "held").mapInArrow(compared, _HITS)

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda hits: hits.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)

    first = batched(queries.withColumn("floor", no_floor))
    blocks = index.select("pivot", F.col("pivot").alias("block_pivot"), F.col("part").alias("block_part"), F.col("near").alias("from"), F.col("far").alias("to"))
    at_home = first.select("pivot", "part", "near", "far").join(blocks, "pivot").filter("from <= far AND to >= near")
    near_hits = stored(ranked(search(first, at_home.select("pivot", "part", "block_pivot", "block_part"))).drop("rank"), "near-hits")

    floors = near_hits.groupBy("query_id").agg(F.count("*").alias("found"), F.min("score").cast("double").alias("floor"))
    floors = floors.filter(F.col("found") == k).select(F.col("query_id").alias("vec_id"), "floor")
    second = batched(queries.join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf")))))

    def annuli(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each batch of queries and each pivot, the distances from the pivot that can still matter."""
        for batch in batches:
            for pivot, part, floors, asking in zip(*batch.columns):
                x = np.frombuffer(asking.as_buffer()).reshape(-1, width)
                away = distances(x, True)
                within = reach((x**2).sum(1), longest, np.frombuffer(floors.as_buffer()))[:, None]
                n = len(pivots)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, pivot.as_py(), np.int32)), pa.array(np.full(n, part.as_py())), pa.array(np.arange(n, dtype=np.int32)),
                        pa.array((away - within).min(0)), pa.array((away + within).max(0)),
                    ],
                    names=["pivot", "part", "block_pivot", "least", "most"],
                )

    sought = second.select("pivot", "part", "floors", "vectors").mapInArrow(
        annuli, "pivot int, part bigint, block_pivot int, least double, most double"
    )
    rings = index.select(F.col("pivot").alias("block_pivot"), F.col("part").alias("block_part"), "near", "far")
    pairs = sought.join(rings, "block_pivot").filter("near <= most AND far >= least")
    pairs = pairs.select("pivot", "part", "block_pivot", "block_part")
    return ranked(search(second, pairs)).select("query_id", "rank", "vec_id", "score")

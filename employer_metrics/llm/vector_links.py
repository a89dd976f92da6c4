"""Near duplicates among vectors by lattice hashing.

In several tables, vectors are projected at random to a few numbers, and those
are rounded to the nearest points of the E8 lattice, eight at a time. Vectors
with a small angle between them mostly meet at the same points or at
neighbouring ones, so that each vector is compared with the few others there.
The cosine decides.

Equal vectors are compared once for all. Where very many different ones meet,
they are dealt into blocks; a block pair returns counts and one link per
vector instead of all its links.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from employer_metrics.llm.batches import matrix, whole_groups
from employer_metrics.llm.components import components
from employer_metrics.llm.tables import stored

#: Tables, lattice points that make up a cell, and cells that a vector looks into (its own first).
TABLES = 8
CELL_POINTS = 2
PROBES = 8
#: Length of a projection as a share of the vector's. Finer cells hold fewer strangers, and fewer near copies.
FINENESS = 0.5
#: Vectors of a block, on each side of a comparison.
BLOCK_VECTORS = 2_048

_MIX = np.uint64(0x9E3779B97F4A7C15)


@functools.cache
def shortest_vectors() -> np.ndarray:
    """The 240 lattice points nearest to the origin: two of the eight numbers are 1 or -1, or all are halves with an even number of minuses."""
    pairs = [
        [sign * (k == i) + other * (k == j) for k in range(8)]
        for i, j in itertools.combinations(range(8), 2)
        for sign, other in itertools.product((1, -1), repeat=2)
    ]
    halves = [signs for signs in itertools.product((0.5, -0.5), repeat=8) if sum(s < 0 for s in signs) % 2 == 0]
    return np.array(pairs + halves, float)


def _even_point(x: np.ndarray) -> np.ndarray:
    """The nearest whole numbers with an even sum."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(-1)[..., None]
    step = np.where(np.take_along_axis(off, worst, -1) >= 0, 1.0, -1.0) * (near.sum(-1, keepdims=True) % 2 != 0)
    np.put_along_axis(near, worst, np.take_along_axis(near, worst, -1) + step, -1)
    return near


def lattice_point(x: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each row of eight numbers."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(-1) <= ((x - half) ** 2).sum(-1)
    return np.where(nearer[..., None], whole, half)


def cells(unit: np.ndarray) -> np.ndarray:
    """The cells that each vector of length 1 looks into: an integer by row, table and probe, the own cell first."""
    random = np.random.default_rng(11)
    out = np.empty((len(unit), TABLES, PROBES), np.uint64)
    factors = random.integers(1 << 62, size=(CELL_POINTS, 8), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    hashed = lambda points: (np.rint(2 * points).astype(np.int64).astype(np.uint64) * factors).sum(-1, dtype=np.uint64)
    for table in range(TABLES):
        projection = random.normal(scale=FINENESS, size=(unit.shape[1], CELL_POINTS * 8))
        x = (unit @ projection).reshape(-1, CELL_POINTS, 8)
        own = lattice_point(x)
        codes = hashed(own)
        out[:, table, 0] = codes.sum(1, dtype=np.uint64)
        # The neighbour in one lattice point whose cell is nearest comes first.
        closeness = ((x - own) @ shortest_vectors().T).reshape(len(x), -1)
        best = np.argpartition(-closeness, PROBES - 2, axis=1)[:, : PROBES - 1]
        place, step = np.divmod(best, len(shortest_vectors()))
        moved = np.take_along_axis(own, place[..., None], 1) + shortest_vectors()[step]
        new = (np.rint(2 * moved).astype(np.int64).astype(np.uint64) * factors[place]).sum(-1, dtype=np.uint64)
        out[:, table, 1:] = out[:, table, :1] - np.take_along_axis(codes, place, 1) + new
        out[:, table] = (out[:, table] + np.uint64(table + 1)) * _MIX
    return out.view(np.int64)


def _unit_rows(column: pa.Array, width: int) -> np.ndarray:
    x = matrix(column, width)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of very large and small numbers would not fit
    return x / np.sqrt((x * x).sum(1))[:, None]


def _first_meeting(asking: np.ndarray, held: np.ndarray, table: int) -> np.ndarray:
    """Which pairs, given by their cells, meet in ``table`` for the first time."""
    met = np.zeros(len(asking), bool)
    for earlier in range(table):
        met |= (asking[:, earlier] == held[:, earlier, :1]).any(1) | (held[:, earlier] == asking[:, earlier, :1]).any(1)
    return ~met


def _block_links(ids, labels, copies, table, unit, met, asks, least) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the vectors of one block pair: id, a linked id of the same group, and how many are linked."""
    a, b = np.flatnonzero(asks), np.flatnonzero(~asks)
    links = []
    for at in range(0, len(a), 128):
        i, j = np.nonzero(unit[a[at : at + 128]] @ unit[b].T >= least)
        i, j = a[at + i], b[j]
        good = (ids[i] != ids[j]) & (labels[i] == labels[j])
        i, j = i[good], j[good]
        # If both look into each other's cell, the smaller id's look counts.
        both = (met[j, table] == met[i, table, :1]).any(1)
        good = ((ids[i] < ids[j]) | ~both) & _first_meeting(met[i], met[j], table)
        links.append((i[good], j[good]))
    i, j = (np.concatenate(x) for x in zip(*links)) if links else (np.zeros(0, int),) * 2
    n = np.zeros(len(ids), np.int64)
    np.add.at(n, i, copies[j])
    np.add.at(n, j, copies[i])
    group = ids.copy()
    while (group[i] != group[j]).any():
        least_id = np.minimum(group[i], group[j])
        np.minimum.at(group, i, least_id)
        np.minimum.at(group, j, least_id)
    return ids[n > 0], group[n > 0], n[n > 0]


def _compared(width: int, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches):
            block, ids, labels, copies, table = (batch.column(k).to_numpy() for k in range(5))
            asks = batch.column(5).to_numpy(zero_copy_only=False)
            unit = _unit_rows(batch.column(6), width)
            met = matrix(batch.column(7), TABLES * PROBES).reshape(-1, TABLES, PROBES)
            edges = [0, *(np.flatnonzero(np.diff(block)) + 1), len(block)]
            found = [
                _block_links(ids[r], labels[r], copies[r], int(table[r.start]), unit[r], met[r], asks[r], least)
                for r in map(slice, edges, edges[1:])
            ]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["a", "b", "n"])

    return run


def _meetings(points: DataFrame, block_vectors: int) -> DataFrame:
    """Rows (block, id, table, asks): who is compared in which block pair; an asking row meets those that don't ask."""
    looks = points.select("id", "label_code", F.posexplode("cells").alias("at", "cell")).withColumn("own", F.col("at") % PROBES == 0)
    crowds = looks.groupBy("label_code", "cell").agg(F.count("*").alias("asking"), F.count_if("own").alias("held"))
    crowds = crowds.filter("held > 0 AND asking > 1").select(
        "label_code", "cell", *[F.ceil(F.col(c) / block_vectors).cast("int").alias(c) for c in ("asking", "held")]
    )
    looks = looks.join(crowds, ["label_code", "cell"]).withColumn("chance", F.xxhash64("id"))
    mine = lambda parts: F.pmod(F.col("chance"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    columns = ["id", "label_code", "cell", F.floor(F.col("at") / PROBES).cast("int").alias("table")]
    asking = looks.select(*columns, F.lit(True).alias("asks"), mine("asking").alias("p"), every("held").alias("q"))
    held = looks.filter("own").select(*columns, F.lit(False).alias("asks"), every("asking").alias("p"), mine("held").alias("q"))
    return asking.unionAll(held).select(F.xxhash64("label_code", "cell", "p", "q").alias("block"), "id", "table", "asks")


def link_vectors(vectors: DataFrame, min_cosine: float = 0.93, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Link vectors (vec_id, embedding, label) of one label whose cosine is ``min_cosine`` or more.

    Returns one row per row: vec_id, n_links (others linked directly),
    component_id (the smallest vec_id reachable over links) and kept (whether
    that is the row's own). No pair below the limit is linked; of pairs just
    at a limit of 0.93, about one in a hundred is missed, and fewer of closer
    ones. Rows without an id or label, and vectors that are missing, empty or
    zero or hold missing or non-finite numbers, link with nothing. Shorter
    vectors count as filled up with zeros. A row that repeats is another
    vector each time. Other columns are ignored; no rows give none.
    """
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = (
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
        & ~F.exists("embedding", odd) & F.exists("embedding", lambda x: x != 0)
    )
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    distinct = rows.filter(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
    distinct = stored(distinct.withColumn("id", F.monotonically_increasing_id()), "distinct-vectors")
    width = distinct.agg(F.max(F.size("embedding"))).first()[0] or 1

    def celled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = cells(_unit_rows(batch.column(3), width)).reshape(-1)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * TABLES * PROBES
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["id", "label_code", "copies", "embedding", "cells"])

    points = distinct.select("id", F.xxhash64("label").alias("label_code"), "copies", "embedding").mapInArrow(
        celled, "id bigint, label_code bigint, copies bigint, embedding array<double>, cells array<bigint>"
    )
    points = stored(points, "lattice-cells")
    work = _meetings(points, block_vectors).join(points, "id").repartition("block").sortWithinPartitions("block")
    work = work.select("block", "id", "label_code", "copies", "table", "asks", "embedding", "cells")
    links = stored(work.mapInArrow(_compared(width, min_cosine), "a bigint, b bigint, n bigint"), "vector-links")

    direct = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    joined = distinct.join(direct, "id", "left").join(components(links.select("a", "b")), "id", "left")
    joined = stored(
        joined.select(
            F.col("label").alias("_label"), F.col("embedding").alias("_embedding"), "least",
            F.coalesce("component", "id").alias("component"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        ),
        "linked-vectors",
    )
    firsts = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    judged = joined.join(firsts, "component").drop("component", "least")
    same = (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")) & F.col("vec_id").isNotNull()
    component_id = F.coalesce("component_id", "vec_id")
    return rows.join(judged, same, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(True)).alias("kept"),
    )

"""Packing documents into as few fixed-length training sequences as possible.

Documents are cut into pieces no longer than a sequence. Pieces are dealt at
random into groups of bounded size; each group is packed by best fit, longest
first, and then improved by local search: pieces move or change places between
underfull sequences so that full ones get fuller and sparse ones empty.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from employer_metrics.llm import tokens
from employer_metrics.llm.tables import stored

#: Pieces packed together in one task. Each group can waste less than one sequence.
GROUP_PIECES = 20_000
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, definition: str, capacity: int) -> DataFrame:
    """Encode each document, end it with the end id and cut it every ``capacity`` ids.

    Returns (doc_id, piece, start, length, ids_crc32). A missing or empty text
    is the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.word_encoder(definition)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = tokens.with_end(encoder.encode(text))
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Put each piece, longest first, where the least room remains; returns the pieces by sequence."""
    bins: list[list[int]] = []
    with_room: dict[int, list[int]] = {}
    rooms: list[int] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        k = bisect.bisect_left(rooms, size)
        if k == len(rooms):
            target, room = len(bins), capacity
            bins.append([])
        else:
            room = rooms[k]
            target = with_room[room].pop()
            if not with_room[room]:
                del with_room[room], rooms[k]
        bins[target].append(i)
        room -= size
        if room:
            if room not in with_room:
                bisect.insort(rooms, room)
                with_room[room] = []
            with_room[room].append(target)
    return bins


def _largest_up_to(weights: np.ndarray, capacity: int) -> np.ndarray:
    """By limit from 0 to ``capacity``, the largest of the weights within it, or 0."""
    table = np.zeros(capacity + 1, np.int64)
    weights = weights[weights <= capacity]
    table[weights] = weights
    return np.maximum.accumulate(table)


def _exchange(sparse: list[int], size: np.ndarray, home: np.ndarray, fill: np.ndarray, fuller: np.ndarray, capacity: int) -> tuple[list[int], int, int | None] | None:
    """The best that ``sparse`` can give to one of the ``fuller`` sequences: pieces, the sequence, and a piece it gives back.

    One piece may move, one or two may change places with one. The taker grows and still fits. Of all
    exchanges, the one that adds most to the sum of squared fills is taken.
    """
    own = size[sparse]
    sizes, times = np.unique(own, return_counts=True)
    i, j = np.triu_indices(len(sizes))
    both = (i != j) | (times[i] > 1)
    one, any_ = (_largest_up_to(w, capacity) for w in (sizes, np.concatenate([sizes, (sizes[i] + sizes[j])[both]])))
    takers = np.flatnonzero(fuller)
    back = np.flatnonzero(fuller[home])
    moved = one[capacity - fill[takers]]
    swapped = any_[np.minimum(capacity, capacity - fill[home[back]] + size[back])] - size[back]
    gain, other = np.concatenate([moved, swapped]), np.concatenate([takers, home[back]])
    worth = np.where(gain > 0, gain * (fill[other] - own.sum() + gain), 0)
    best = int(worth.argmax()) if len(worth) else 0
    if not len(worth) or worth[best] <= 0:
        return None
    given = int(back[best - len(takers)]) if best >= len(takers) else None
    weight = int(gain[best]) + (int(size[given]) if given is not None else 0)
    held = own.tolist()
    if weight in held:
        return [sparse[held.index(weight)]], int(other[best]), given
    first = next(k for k, a in enumerate(held) if weight - a in held[k + 1 :])
    return [sparse[first], sparse[held.index(weight - held[first], first + 1)]], int(other[best]), given


def local_search(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty sparse sequences by moves and exchanges with fuller ones.

    Ends when the total length allows no fewer sequences, or when no exchange
    between any two is left. Sequences of the same lengths are tried once for all, and
    later only with those that have changed since.
    """
    size = lengths.astype(np.int64)
    home = np.empty(len(size), np.int64)
    for k, members in enumerate(bins):
        home[members] = k
    fill = np.bincount(home, size, len(bins)).astype(np.int64)
    least, live = -(-int(size.sum()) // capacity), len(bins)
    changed, now = np.ones(len(bins), np.int64), 1
    tried: dict[tuple[int, ...], tuple[int, int]] = {}  # when, and with which sequence
    going_on = True
    while going_on and live > least:
        going_on = False
        for sparse in np.argsort(fill, kind="stable").tolist():
            while bins[sparse] and fill[sparse] < capacity and live > least:
                lengths_here = tuple(sorted(size[bins[sparse]].tolist()))
                when, tester = tried.get(lengths_here, (0, sparse))
                fuller = changed > when
                fuller[tester] = True  # it has not been tried with itself
                fuller &= (fill >= fill[sparse]) & (fill < capacity)
                fuller[sparse] = False
                found = _exchange(bins[sparse], size, home, fill, fuller, capacity)
                if not found:
                    tried[lengths_here] = now, sparse
                    break
                take, other, back = found
                bins[sparse] = [i for i in bins[sparse] if i not in take]
                bins[other] = [i for i in bins[other] if i != back] + take
                home[take] = other
                if back is not None:
                    bins[sparse].append(back)
                    home[back] = sparse
                for k in (sparse, other):
                    fill[k] = size[bins[k]].sum()
                now += 1
                changed[[sparse, other]] = now
                going_on = True
                live -= not bins[sparse]
    return [b for b in bins if b]


def pack(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Every row is placed once, repeated rows too; rows without a length or
    longer than a sequence raise an error. Within a sequence, pieces follow
    each other without gaps from offset 0. Sequence ids are unique but not
    consecutive. No pieces give no rows. Columns of the input stay, except
    ones already named as the two new ones.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = -(-pieces.count() // group_pieces) or 1
    keys = [F.col(f"`{c}`") for c, kind in pieces.dtypes if not kind.startswith("map")]
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def place(key: tuple, rows: pa.Table) -> pa.Table:
        lengths = rows["length"].cast(pa.int64()).fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"pieces must have 1 to {capacity} tokens")
        bins = local_search(best_fit(lengths, capacity), lengths, capacity)
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for k, members in enumerate(bins):
            sequence[members] = (key[0].as_py() << 32) + k
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        return rows.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return pieces.groupBy(F.pmod(F.xxhash64(*keys), F.lit(groups))).applyInArrow(place, schema)


def pack_documents(docs: DataFrame, definition: str, capacity: int = 4096) -> DataFrame:
    """Encode, cut and pack whole documents: one row per piece with its place."""
    return pack(stored(token_pieces(docs, definition, capacity), "token-pieces"), capacity)

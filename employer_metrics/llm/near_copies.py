"""Near duplicates by order-preserving minimum hashing of word shingles.

Every document is a sequence of shingles of five words, repeated ones told
apart by their occurrence. A sketch takes the few shingles with the smallest
hashes and keeps them in text order, so that it changes with edits and with
reordering alike. Documents that share a sketch are candidates; an alignment
of their shingle sequences decides. Two documents of n and m shingles, of
which c align in order, have the similarity c / (n + m - c).
"""

from __future__ import annotations

import bisect
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from employer_metrics.llm.components import components
from employer_metrics.llm.tables import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Of the n + m shingles of near copies, at most this share is in one of the two only.
DIFFERENCE = (1 - SIMILARITY) / (1 + SIMILARITY)
#: Sketches of a document.
SKETCHES = 24
#: Texts with at least so many shingles have one more of them in each sketch: one below 10, two below 20,
#: and six from 160 on. At a similarity of 0.8 two documents share a given sketch
#: of six about every fourth time, so that all 24 differ for one pair in a thousand or less;
#: texts with half their shingles in common share one in sixty.
SKETCH_STEPS = (10, 20, 40, 80, 160)
#: In groups up to this size, all documents are compared that the group's typical one leaves open.
SMALL_GROUP = 16
#: Counters of the documents that have a shingle. Shingles that share one pass for more frequent than
#: they are, which changes what is compared first but loses no pair.
COUNTERS = 1 << 22

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(1 << 62, size=SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM.integers(1 << 62, size=SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").lower().encode(), np.uint8)


def word_hash(data: np.ndarray) -> bytes:
    """A 128-bit hash of all words in order, whatever stands between them."""
    letters = _LETTERS[data]
    ends = np.concatenate([[False], letters[:-1]]) & ~letters
    return hashlib.blake2b(np.where(letters, data, 32)[letters | ends].tobytes().strip(), digest_size=16).digest()


def word_codes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of ``text``: runs of letters and digits, case ignored."""
    return _word_codes(_bytes(text))


def _word_codes(data: np.ndarray) -> np.ndarray:
    edges = np.flatnonzero(np.diff(_LETTERS[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    # Polynomial hashes of all words at once: differences of one running sum, shifted back to the word's start.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _powers(_BASE, len(data)))])
    inverse = _powers(pow(_BASE, -1, 1 << 64), len(data))
    return _mixed((sums[ends] - sums[starts]) * inverse[starts])


def shingles(codes: np.ndarray) -> np.ndarray:
    """Hashes of five consecutive words each, repeated ones labelled by occurrence. Shorter texts are one shingle."""
    words = codes
    if 0 < len(words) < SHINGLE_WORDS:
        words = np.concatenate([words, np.zeros(SHINGLE_WORDS - len(words), np.uint64)])
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    plain = _mixed(sum((_mixed(words[k : k + n]) * p for k, p in enumerate(_PLACES)), np.zeros(n, np.uint64)))
    order = np.argsort(plain, kind="stable")
    ranked = plain[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])[:n]
    occurrence = np.arange(n) - np.maximum.accumulate(np.where(first, np.arange(n), 0))
    labelled = np.empty(n, np.uint64)
    labelled[order] = _mixed(ranked + occurrence.astype(np.uint64) * np.uint64(_BASE))
    return labelled


def sketch(labelled: np.ndarray, take: int) -> np.ndarray:
    """For each hash function, one hash of the text's ``take`` smallest shingles in their order."""
    weights = _powers(_BASE, take + 1)[1:]
    out = []
    step = max(1, (1 << 20) // len(labelled))  # bounds the memory that very long texts take
    for k in range(0, SKETCHES, step):
        ranks = labelled * _FACTORS[k : k + step, None]
        least = np.sort(np.argpartition(ranks, take - 1, axis=1)[:, :take], axis=1)
        out.append((_mixed(labelled[least]) * weights).sum(axis=1, dtype=np.uint64))
    return _mixed(np.concatenate(out) + np.arange(SKETCHES, dtype=np.uint64))


def sketches(labelled: np.ndarray) -> np.ndarray:
    """A text's sketches, as large as its length asks for, and as a near copy's could ask for that is longer."""
    n = len(labelled)
    sizes = {1 + bisect.bisect_right(SKETCH_STEPS, m) for m in (n, int(n / SIMILARITY + 1e-9))}
    return np.concatenate([sketch(labelled, take) for take in sorted(sizes) if take <= n])


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            data = _bytes(text)
            labelled = shingles(_word_codes(data))
            # A single shingle is as similar to an equal one only, and equal texts need no sketch.
            found = sketches(labelled).view(np.int64) if len(labelled) > 1 else []
            rows.append((doc_id, len(labelled), word_hash(data) if len(labelled) else None, found))
        columns = list(zip(*rows)) or [()] * 4
        types = pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64())
        arrays = [pa.array(column, kind) for column, kind in zip(columns, types)]
        yield pa.RecordBatch.from_arrays(arrays, names=["id", "n", "words", "sketch"])


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = pa.array([word_codes(t).tobytes() for t in batch.column(1).to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), codes], names=["id", "codes"])


def aligned(a: np.ndarray, b: np.ndarray, least: int) -> int:
    """How many equal shingles of two sequences can be aligned in order; 0 if fewer than ``least``.

    Labelled shingles are unique within a sequence. If the common ones stand
    in the same order, all align. Else the longest aligned run is sought in
    the band of places that an alignment of ``least`` shingles can reach.
    """
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if len(at_a) < least:
        return 0
    order = np.argsort(at_a)
    if (np.diff(at_b[order]) > 0).all():
        return len(at_a)
    # An alignment of that many skips few common shingles, so its matches lie near the diagonal.
    place = np.argsort(np.argsort(at_b))[order]
    band = np.abs(place - np.arange(len(place))) <= len(place) - least
    ends: list[int] = []  # by length, the smallest last place of an aligned run
    for p in place[band].tolist():
        k = bisect.bisect_left(ends, p)
        ends[k : k + 1] = [p]
    return len(ends) if len(ends) >= least else 0


def least_aligned(n: int, m: int) -> int:
    """The fewest aligned shingles at which sequences of n and m are near copies."""
    return math.ceil(SIMILARITY * (n + m) / (1 + SIMILARITY) - 1e-9)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            a, b = (shingles(np.frombuffer(x, np.uint64)) for x in (a, b))
            keep.append(aligned(a, b, least_aligned(len(a), len(b))) > 0)
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, codes: DataFrame) -> DataFrame:
    """Those of the candidate pairs (a, b) that are near copies."""
    side = lambda k: codes.select(F.col("id").alias(k), F.col("codes").alias(f"codes_{k}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "codes_a", "codes_b")
    return joined.mapInArrow(_verified, "a bigint, b bigint")


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a document's word codes by the list of its shingles."""
    for batch in batches:
        lists = [shingles(np.frombuffer(x, np.uint64)).view(np.int64) for x in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, pa.list_(pa.int64()))], names=["id", "shingles"])


def _document_counts(lists: DataFrame) -> np.ndarray:
    """How many documents have a counter's shingles; a shingle's last bits are its counter's number. One document counts as 0."""
    shingle = lists.select(F.explode("shingles").alias("shingle"))
    found = shingle.groupBy(F.col("shingle").bitwiseAND(F.lit(COUNTERS - 1)).alias("counter")).count().filter("count > 1").toArrow()
    counts = np.zeros(COUNTERS, np.uint32)
    counts[found["counter"].to_numpy()] = found["count"].to_numpy()
    return counts


def _rarest(lists: DataFrame, counts: np.ndarray | None = None) -> DataFrame:
    """Of the documents (id, shingles), each one's rarest fifth of shingles and one more, as rows (id, shingle, rank).

    Near copies share at least one of them, whatever the order, if it is the
    same for all documents. Each document's shingles are ranked where they are,
    so that those that most documents of a large group share never become rows.
    Shingles of one document only are left out; they come first, so the ranks
    of the others begin after them. ``counts`` are counted from ``lists`` if missing.
    """
    counts = _document_counts(lists) if counts is None else counts

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare, ranks = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for row in batch.column(1):
                found = row.values.to_numpy()
                documents = counts[found & (COUNTERS - 1)]
                first = np.lexsort((found, documents))[: len(found) - math.ceil(len(found) * SIMILARITY - 1e-9) + 1]
                shared = np.flatnonzero(documents[first])
                rare.append(found[first[shared]])
                ranks.append(shared + 1)
            ids = np.repeat(batch.column(0).to_numpy(), [len(x) for x in rare[1:]])
            columns = [pa.array(x) for x in (ids, np.concatenate(rare), np.concatenate(ranks))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "shingle", "rank"])

    return lists.mapInArrow(ranked, "id bigint, shingle bigint, rank bigint")


def _differences(members: DataFrame, counts: np.ndarray) -> DataFrame:
    """Shingles that only a document or only its hub has, as rows (key, id, n, component, probe, differences, shingle, rank).

    ``members`` has rows (key, id, n, component, probe, shingles, hub_shingles).
    They are ranked from those that the fewest documents share. Those of one document only
    are left out, but count in the ranks and in ``differences``, the number of
    all. Each row keeps as many as can be the first that near copies have in
    common. A ``probe`` that has the hub's shingles in another order differs too
    little for that; it gets one more row, of rank 0.
    """
    kept = ["key", "id", "n", "component", "probe"]

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], [np.empty((3, 0), np.int64)]
            for row, (probe, own, hub) in enumerate(zip(*(batch.column(k) for k in ("probe", "shingles", "hub_shingles")))):
                probe, own, hub = probe.as_py(), own.values.to_numpy(), hub.values.to_numpy()
                found = np.setxor1d(own, hub, assume_unique=True)
                n, lacking = len(found), np.isin(found, hub, assume_unique=True)
                documents, in_hub = (counts[x & (COUNTERS - 1)].astype(np.int64) for x in (found, hub))
                # As many as have the hub's most frequent shingle, less those that have this one, lack it.
                documents[lacking] = in_hub.max(initial=0) + 1 - documents[lacking]
                order = np.lexsort((found, documents))
                most = len(own) / SIMILARITY - len(own)
                if not probe:  # it only meets documents that are too far from the hub
                    most = min(most, max(0, n + (len(own) - len(hub)) * DIFFERENCE) / 2)
                order = order[: int(most + 1e-6) + 1]
                ranks = np.flatnonzero(documents[order])
                out.append(np.stack([np.full(len(ranks), n), found[order[ranks]], ranks + 1]))
                if probe and n <= (len(own) + len(hub)) * DIFFERENCE + 1e-6:
                    out.append(np.array([[n], [0], [0]]))
                    rows.append(row)
                rows += [row] * len(ranks)
            columns = [batch.column(k).take(pa.array(rows, pa.int64())) for k in kept] + [pa.array(x) for x in np.concatenate(out, axis=1)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "differences", "shingle", "rank"])

    schema = "key bigint, id bigint, n int, component bigint, probe boolean, differences bigint, shingle bigint, rank bigint"
    return members.select(*kept, "shingles", "hub_shingles").mapInArrow(ranked, schema)


def _left_open(placed: DataFrame, codes: DataFrame) -> DataFrame:
    """Pairs of documents of a group that may be near copies, though neither is known to be linked to the other.

    ``placed`` has rows (key, hub, id, n, size, component, probe) of the groups in
    which some documents aren't linked to the typical one, the hub; those have
    ``probe``. In small groups they meet all others. In large ones, taken together by hub,
    they meet those that differ from the hub in the same way: a document that
    is far from the hub but close to another one shares differences with that one,
    and the first they share comes early enough in both for the rest to suffice.
    So texts that were each edited in their own way don't meet, however many they are.

    Documents with the hub's shingles in another order meet those with a rare
    shingle in common: with all shingles ordered from the rarest, near copies
    must share one among their first fifth.
    """
    small = placed.filter(F.col("size") <= SMALL_GROUP)
    large = placed.filter(F.col("size") > SMALL_GROUP).select(F.col("hub").alias("key"), "id", "n", "component", "probe").distinct()
    lists = large.select("id").distinct().join(codes, "id").select("id", "codes").mapInArrow(_listed, "id bigint, shingles array<bigint>")
    lists = stored(lists, "open-shingles")
    counts = _document_counts(lists)
    hub_lists = lists.select(F.col("id").alias("key"), F.col("shingles").alias("hub_shingles"))
    first = stored(_differences(large.join(lists, "id").join(hub_lists, "key"), counts), "differences")

    different = F.expr("x.component <> y.component AND (NOT y.probe OR x.id < y.id)")
    different &= F.least("x.n", "y.n") >= F.greatest("x.n", "y.n") * SIMILARITY
    rest = F.least(F.expr("x.differences - x.rank"), F.expr("y.differences - y.rank")) + 1
    enough = 2 * rest + 1e-6 >= F.expr(f"x.differences + y.differences - (x.n + y.n) * {DIFFERENCE}")

    def pairs(members: DataFrame, condition: Column) -> DataFrame:
        met = members.filter("probe").alias("x").join(members.alias("y"), condition & different)
        return met.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))

    same_group = F.expr("x.key = y.key")
    same_shingle = same_group & F.expr("x.shingle = y.shingle") & enough
    found = pairs(small, same_group).unionAll(pairs(first.filter("rank > 0"), same_shingle))

    reordered = first.filter("rank = 0").select("key", "id", "probe").distinct()
    if not reordered.isEmpty():
        near = large.drop("probe").distinct().join(reordered.select("key").distinct(), "key", "left_semi")
        near = near.join(reordered, ["key", "id"], "left").fillna(False, "probe").withColumn("differences", F.col("n"))
        rare = stored(_rarest(lists.join(near.select("id").distinct(), "id", "left_semi"), counts), "rare-shingles")
        # Only shingles of the reordered documents can lead to new pairs.
        sought = rare.join(reordered.select("id").distinct(), "id", "left_semi").select("shingle").distinct()
        found = found.unionAll(pairs(near.join(rare.join(sought, "shingle", "left_semi"), "id"), same_shingle))
    return found.distinct()


def near_copies(docs: DataFrame) -> DataFrame:
    """Class every document with its near duplicates, directly or through others.

    Returns one row per row of ``docs``: doc_id, class_id (the smallest doc_id
    of the class), class_size and kept (whether the row is the one that
    represents its class). Texts that differ in case and punctuation only are
    copies. A text that is missing or has no word is a class of its own, and
    so is a row without an id, whose class_id is null. Other columns are
    ignored.

    Within a group that shares a sketch, each document is compared with the
    group's most typical one. Whoever that leaves out is then compared with
    the others of the group that can be near copies, so that no pair is skipped
    and large groups don't multiply.
    """
    docs = docs.select(F.col("doc_id").alias("id"), "text")
    sketched = stored(docs.mapInArrow(_sketched, "id bigint, n int, words binary, sketch array<bigint>"), "sketches")
    worded = sketched.filter("n > 0 AND id IS NOT NULL")
    distinct = worded.groupBy("words").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    distinct = stored(distinct, "distinct-texts")

    rows = distinct.select("id", "n", F.explode("sketch").alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    groups = stored(rows.join(shared, "key"), "sketch-groups")
    typical = groups.groupBy("id").agg(F.sum("size").alias("shared_with"))
    hubs = groups.join(typical, "id").groupBy("key").agg(F.max(F.struct("shared_with", "id", "n")).alias("hub"))
    hubs = stored(hubs.select("key", F.col("hub.id").alias("hub"), F.col("hub.n").alias("hub_n")), "hubs")
    similar_length = F.least("n", "hub_n") >= F.greatest("n", "hub_n") * SIMILARITY
    pairs = groups.join(hubs, "key").filter((F.col("id") != F.col("hub")) & similar_length)
    codes = stored(
        docs.join(groups.select("id").distinct(), "id", "left_semi").mapInArrow(_codes, "id bigint, codes binary"), "word-codes"
    )
    links = stored(_links(pairs.select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct(), codes), "near-links")

    found = components(links)
    placed = groups.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    hub_of = found.select(F.col("id").alias("hub"), F.col("component").alias("hub_component"))
    hub_components = hubs.join(hub_of, "hub", "left").select("key", "hub", F.coalesce("hub_component", "hub").alias("hub_component"))
    placed = stored(placed.join(hub_components, "key").withColumn("probe", F.expr("component <> hub_component")), "placed")
    unsettled = placed.groupBy("key").agg(F.max("probe").alias("any"), F.max("size").alias("size")).filter("any AND size > 2").select("key")
    more = _links(_left_open(placed.join(unsettled, "key"), codes), codes)
    found = components(links.unionAll(more))

    classes = distinct.join(found, "id", "left").select("words", F.coalesce("component", "id").alias("class_id"))
    keyed = sketched.select("id", F.when(F.col("id").isNotNull(), F.col("words")).alias("words"))
    classed = keyed.join(classes, "words", "left").select("id", F.coalesce("class_id", "id").alias("class_id"))
    classed = stored(classed, "near-classes")
    sizes = classed.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return classed.join(sizes, "class_id", "left").select(
        F.col("id").alias("doc_id"),
        "class_id",
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce(F.col("id") == F.col("class_id"), F.lit(True)).alias("kept"),
    )

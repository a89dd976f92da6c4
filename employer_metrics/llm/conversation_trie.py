"""A trie of conversations: what they have in common from their first turn on.

Conversations are sequences of turns, sorted and cut into shards, so that each
shard holds one range of prefixes. A task packs its shard into a double-array
trie: the child of a node by turn t lies at BASE[node] + t, and CHECK there
names the node. Walking it gives the nodes and sums over their subtrees. Only
nodes on the edge between two shards have members in both. They are few, and
their parts are merged afterwards.

Turns are known by a key made of role and text; the texts themselves stay where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from employer_metrics.llm.tables import body, stored

#: Hexadecimal digits of a turn's key: 128 bits.
KEY_DIGITS = 32
#: Turns packed into one trie. A longer conversation has one for itself.
TRIE_TURNS = 100_000
#: Conversation ids joined into one text before they are hashed.
JOINED_IDS = 256

_PART = (
    "part bigint, depth int, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends string, prefix string, parent_prefix string"
)


class ConversationTrie(NamedTuple):
    #: One row per node: see :func:`conversation_trie`.
    nodes: DataFrame
    #: One row per conversation: conv_id, and ``ends``, which names the node that its last turn leads to.
    members: DataFrame


class DoubleArray:
    """A trie over sequences of positive integers; nodes are places in the arrays, the root is 0."""

    FREE = -1

    def __init__(self, sequences: list[list[int]]):
        """Pack sorted, distinct sequences, of which equal beginnings stand together."""
        self.base, self.check = [0], [0]
        #: All nodes, every one after its parent.
        self.nodes = [0]
        self._free = self._crowded = 1
        waiting = [(0, 0, 0, len(sequences))]
        while waiting:
            node, depth, first, last = waiting.pop()
            starts, before = [], None
            for at in range(first, last):
                turn = sequences[at][depth] if len(sequences[at]) > depth else None
                if turn is not None and turn != before:
                    starts.append(at)
                before = turn
            if starts:
                turns = [sequences[at][depth] for at in starts]
                self.base[node] = base = self._room(turns)
                for turn, start, end in zip(turns, starts, [*starts[1:], last]):
                    self.check[base + turn] = node
                    self.nodes.append(base + turn)
                    waiting.append((base + turn, depth + 1, start, end))

    def _room(self, turns: list[int]) -> int:
        """A BASE, maybe negative, at which all ``turns`` fall on free places."""
        least, most = min(turns), max(turns)
        at, tried = self._free if len(turns) == 1 else max(self._free, self._crowded), 0
        while True:
            self._grow(at - least + most + 1)
            if self.check[at] == self.FREE:
                if all(self.check[at - least + turn] == self.FREE for turn in turns):
                    break
                tried += 1
            at += 1
        if len(turns) == 1:
            self._free = at + 1
        elif tried > 16:
            self._crowded = at  # places before it are left to single turns
        return at - least

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.check += [self.FREE] * more
            self.base += [0] * more

    def child(self, node: int, turn: int) -> int | None:
        at = self.base[node] + turn
        return at if 0 < at < len(self.check) and self.check[at] == node else None


class _Path(NamedTuple):
    turns: list[str]
    lengths: list[int]
    n: int
    conv_id: int
    ends: str


def _common(a: list[str], b: list[str]) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def trie_rows(part: int, paths: list[_Path], before: list[str] | None) -> list[tuple]:
    """The nodes of some sorted paths, with sums over their members here.

    ``before`` is the path that precedes them in the whole sorted table. Its
    nodes have been counted there. Nodes whose other members may be elsewhere
    carry a hash of their prefix, and so do their children as ``parent_prefix``.
    """
    codes: dict[str, int] = {}
    sequences = [[codes.setdefault(turn, len(codes) + 1) for turn in path.turns] for path in paths]
    trie = DoubleArray(sequences)
    size = len(trie.check)
    depth, length, n, leaves, children, saved = ([0] * size for _ in range(6))
    goes_on = [False] * size
    least: list[int | None] = [None] * size
    ends: list[str | None] = [None] * size
    for path, sequence in zip(paths, sequences):
        node = 0
        for level in range(len(sequence) + 1):
            if level:
                node = trie.child(node, sequence[level - 1])
                depth[node], length[node] = level, path.lengths[level - 1]
            n[node] += path.n
            least[node] = path.conv_id if least[node] is None else min(least[node], path.conv_id)
        ends[node] = path.ends

    known = -1 if before is None else _common(before, paths[0].turns)
    prefixes: dict[int, str] = {}
    counted = set()
    for path, sequence, levels in ((paths[0], sequences[0], known), (paths[-1], sequences[-1], len(sequences[-1]))):
        node, digest = 0, hashlib.sha256()
        for level in range(levels + 1):
            if level:
                node = trie.child(node, sequence[level - 1])
                digest.update(path.turns[level - 1].encode())
            prefixes[node] = digest.hexdigest()
            if path is paths[0] and level <= known:
                counted.add(node)
                if level == known == len(before):
                    leaves[node] -= 1  # the path before ended here and was taken for a leaf
    for node in reversed(trie.nodes):
        saved[node] += length[node] * (n[node] - (node not in counted))
        leaves[node] += not goes_on[node]
        if node:
            parent = trie.check[node]
            goes_on[parent] = True
            saved[parent] += saved[node]
            leaves[parent] += leaves[node]
            children[parent] += node not in counted
    rows = []
    for node in trie.nodes:
        parent = trie.check[node] if node else None
        shared = prefixes.get(parent)
        rows.append((
            part, depth[node], least[node], least[parent] if node and shared is None else None,
            n[node], children[node], leaves[node], saved[node], ends[node], prefixes.get(node), shared,
        ))
    return rows


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tries of sorted rows (shard, path, lengths, n, conv_id, ends); a shard's first row may be the path before it."""

    def packed() -> pa.RecordBatch:
        nonlocal part, paths, before, turns
        rows = trie_rows((shard << 32) + part, paths, before)
        part, paths, before, turns = part + 1, [], paths[-1].turns, 0
        names = [field.split()[0] for field in _PART.split(", ")]
        types = [pa.string() if field.endswith("string") else pa.int32() if field.endswith("int") and "bigint" not in field else pa.int64() for field in _PART.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    shard, part, turns = None, 0, 0
    paths: list[_Path] = []
    before: list[str] | None = None
    for batch in batches:
        for row_shard, path, lengths, n, conv_id, ends in zip(*(column.to_pylist() for column in batch.columns)):
            if row_shard != shard:
                if paths:
                    yield packed()
                shard, part, before = row_shard, 0, None
            keys = [path[at : at + KEY_DIGITS] for at in range(0, len(path), KEY_DIGITS)]
            if conv_id is None:
                before = keys
                continue
            paths.append(_Path(keys, lengths, n, conv_id, ends))
            turns += len(keys) + 1
            if turns >= TRIE_TURNS:
                yield packed()
    if paths:
        yield packed()


def join_known(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Left join in which rows without the last key, however many, are not shuffled."""
    known = F.col(keys[-1]).isNotNull()
    added = [F.lit(None).cast(kind).alias(name) for name, kind in table.dtypes if name not in keys]
    return rows.filter(known).join(table, keys, "left").unionByName(rows.filter(~known).select("*", *added))


def turn_key(role: str = "role", text: str = "text") -> Column:
    """(key, length) of a turn: a hash of role and text, and the text's code points. Missing ones count as empty."""
    whole = F.concat(F.length(body(role)).cast("string"), F.lit(":"), body(role), body(text))
    return F.struct(F.substring(F.sha2(whole.cast("binary"), 256), 1, KEY_DIGITS).alias("key"), F.length(body(text)).alias("length"))


def keyed_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) from rows (conv_id, turn, role, text): keys in the order of ``turn``, missing ones first.

    Turns with the same number follow each other by key; repeated rows are
    turns of their own. Rows without a conv_id belong to no conversation.
    """
    keyed = turns.filter("conv_id IS NOT NULL").select("conv_id", F.struct("turn", turn_key().alias("said")).alias("turn"))
    ordered = F.transform(F.sort_array(F.collect_list("turn")), lambda turn: turn["said"])
    return keyed.groupBy("conv_id").agg(ordered.alias("turns"))


def conversation_trie(conversations: DataFrame) -> ConversationTrie:
    """The trie of conversations (conv_id, turns), as :func:`keyed_conversations` makes them.

    A node stands for all conversations that begin with the same turns. It has
    conv_id (the smallest of them, which has those turns), depth, parent_conv_id
    (the same for its parent; null for the root), n_convs, n_children, n_leaves
    (nodes without children in its subtree, itself included), saved_tokens and
    ends (as in ``members``; null if no conversation ends here). saved_tokens sums up over
    the subtree what storing a turn once saves: its length for every
    conversation but one. Conversations without turns belong to the root. No
    conversations give no nodes.

    A conversation is held in one row, about 40 bytes per turn; conv_ids must be unique.
    """
    path = F.array_join(F.transform("turns", lambda turn: turn["key"]), "")
    lengths = F.transform("turns", lambda turn: turn["length"])
    paths = conversations.select("conv_id", path.alias("path"), lengths.alias("lengths")).withColumn("ends", F.sha2("path", 256))
    paths = stored(paths, "conversation-paths")
    same = paths.groupBy("ends").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"))
    distinct = stored(paths.select("conv_id", "path", "lengths").join(same, "conv_id"), "distinct-conversations")

    columns = ["shard", "path", "lengths", "n", "conv_id", "ends"]
    ranged = distinct.repartitionByRange("path").withColumn("shard", F.spark_partition_id().cast("bigint"))
    shards = stored(ranged.select(*columns), "trie-shards")
    # One row for each shard: its last path is what the next one continues.
    last = shards.groupBy("shard").agg(F.max("path").alias("path"))
    last = last.withColumn("shard", F.lead("shard").over(Window.orderBy("shard"))).filter("shard IS NOT NULL")
    empty = [F.lit(None).cast(dict(shards.dtypes)[c]).alias(c) for c in columns[2:]]
    sorted_shards = shards.unionAll(last.select("shard", "path", *empty)).repartition("shard").sortWithinPartitions("shard", "path")
    parts = stored(sorted_shards.mapInArrow(_tries, _PART), "trie-parts")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.max(c).alias(c) for c in ("depth", "ends", "parent_prefix")]
    merged = parts.filter("prefix IS NOT NULL").groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), *sums, *same)
    merged = stored(merged, "shared-nodes")
    named = merged.select(F.col("prefix").alias("parent_prefix"), F.col("conv_id").alias("parent_conv_id"))
    by_part = parts.filter("prefix IS NOT NULL").select("part", F.col("prefix").alias("parent_prefix")).join(named, "parent_prefix")
    own = parts.filter("prefix IS NULL").withColumnRenamed("parent_conv_id", "own_parent")
    own = join_known(own, by_part, ["part", "parent_prefix"]).withColumn("parent_conv_id", F.coalesce("own_parent", "parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    nodes = own.select(*columns).unionAll(merged.join(named, "parent_prefix", "left").select(*columns))
    return ConversationTrie(nodes, paths.select("conv_id", "ends"))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each node, which come in order and in pieces."""
    ends, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([ends]), pa.array([digest.hexdigest()])], names=["ends", "ends_sha256"])

    for batch in batches:
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if node == ends:
                digest.update(b",")
            else:
                if digest:
                    yield row()
                ends, digest = node, hashlib.sha256()
            digest.update(ids.encode())
    if digest:
        yield row()


def member_hashes(members: DataFrame) -> DataFrame:
    """(ends, ends_sha256): a SHA-256 over the comma-joined conv_ids that end at each node, in ascending order."""
    ordered = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    piece = F.floor(F.col("conv_id") / JOINED_IDS).alias("piece")
    joined = members.groupBy("ends", piece).agg(F.array_join(ordered, ",").alias("ids"))
    in_order = joined.repartition("ends").sortWithinPartitions("ends", "piece").select("ends", "ids")
    return in_order.mapInArrow(_hashed, "ends string, ends_sha256 string")

"""The conversation trie against one made of Python dictionaries."""

from __future__ import annotations

import hashlib
import random

import pytest

from employer_metrics.llm import conversation_trie as tries

SCHEMA = "conv_id bigint, turn bigint, role string, text string, ends string, n_convs int, part int"


def built(spark, rows):
    """Nodes as tuples, with the ids that end at each as a hash."""
    trie = tries.conversation_trie(tries.keyed_conversations(spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)))
    hashes = {r.ends: r.ends_sha256 for r in tries.member_hashes(trie.members).collect()}
    return sorted((*r[:-1], hashes.get(r.ends)) for r in trie.nodes.collect())


def expected(rows):
    turns: dict[int, list] = {}
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        if conv_id is not None:
            turns.setdefault(conv_id, []).append((role or "", text or ""))
    members: dict[tuple, list[int]] = {}
    for conv_id, said in turns.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv_id)
    below = lambda top: [p for p in members if p[: len(top)] == top]
    out = []
    for path, convs in members.items():
        inside = below(path)
        parents = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in sorted(convs) if len(turns[c]) == len(path))
        out.append((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
            sum(p != () and p[:-1] == path for p in members), sum(p not in parents for p in inside),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in inside if p), hashlib.sha256(ends.encode()).hexdigest() if ends else None,
        ))
    return sorted(out)


@pytest.mark.parametrize("trie_turns", [1, 7, 100_000])
def test_nodes_match_a_trie_of_dictionaries(spark, monkeypatch, trie_turns):
    monkeypatch.setattr(tries, "TRIE_TURNS", trie_turns)
    rng = random.Random(trie_turns)
    # Made-up turns of a few words, so that many conversations begin alike or are equal.
    rows = [
        (conv_id * 37 - 900, turn, rng.choice(("user", None)), rng.choice(("é", "hello", "", None)))
        for conv_id in range(120) for turn in range(rng.choice((1, 2, 2, 3, 6)))
    ]
    rows += [(7, turn, "user", "hello") for turn in range(500)]
    rng.shuffle(rows)
    assert built(spark, rows) == expected(rows)


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 0, "user", "b"), (2, 5, "", ""), (2, 9, "user", "b"), (None, 1, "user", "b"), (3, 1, "u", "serb"), (4, 1, "user", "b"), (4, 1, "user", "b")]
    nodes = built(spark, rows)
    assert nodes == expected(rows) and [n[3] for n in nodes if n[1] == 2] == [2, 1]
    assert built(spark, []) == []


def test_conversations_without_turns_belong_to_the_root(spark):
    talks = spark.createDataFrame([(5, []), (3, []), (4, [("k" * 32, 2)])], "conv_id bigint, turns array<struct<key:string,length:int>>")
    trie = tries.conversation_trie(talks)
    assert sorted(r[:-1] for r in trie.nodes.collect()) == [(3, 0, None, 3, 1, 1, 0), (4, 1, 3, 1, 0, 1, 0)]
    alone = tries.conversation_trie(talks.filter("conv_id <> 4")).nodes.collect()
    assert [r[:-1] for r in alone] == [(3, 0, None, 2, 0, 1, 0)]


def test_many_equal_conversations_are_hashed_in_pieces(spark):
    members = spark.range(-700, 900).selectExpr("id AS conv_id", "'a' AS ends").repartition(4)
    whole = hashlib.sha256(",".join(map(str, range(-700, 900))).encode()).hexdigest()
    assert [tuple(r) for r in tries.member_hashes(members).collect()] == [("a", whole)]


def test_double_array_holds_exactly_its_sequences():
    rng = random.Random(4)
    sequences = sorted({tuple(rng.randrange(1, 60) for _ in range(rng.randrange(5))) for _ in range(800)})
    trie = tries.DoubleArray([list(s) for s in sequences])
    prefixes = {s[:n] for s in sequences for n in range(len(s) + 1)}
    reached = {}
    for prefix in prefixes:
        node = 0
        for turn in prefix:
            node = trie.child(node, turn)
        reached[prefix] = node
        for turn in range(1, 60):
            assert (trie.child(node, turn) is not None) == ((*prefix, turn) in prefixes)
    assert len(set(reached.values())) == len(trie.nodes) == len(prefixes)
    assert len(trie.check) < 3 * len(prefixes) + 60

"""Exact and near copies against brute-force versions."""

from __future__ import annotations

import collections
import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from employer_metrics.llm import near_copies as near
from employer_metrics.llm.components import components
from employer_metrics.llm.exact_copies import block_key, exact_copies


def test_exact_copies_match_grouping_by_text(spark):
    rng = random.Random(1)
    # Made-up texts of few letters, so that blocks repeat at other places and in other orders.
    texts = ["".join(rng.choice("abé") * rng.choice((1, 4)) for _ in range(rng.choice((0, 1, 3, 4, 9)))) for _ in range(400)]
    rows = list(enumerate(texts))
    got = exact_copies(spark.createDataFrame(rows, "doc_id bigint, text string"), block_bytes=4).collect()
    groups: dict[str, list[int]] = {}
    for doc_id, text in rows:
        groups.setdefault(text, []).append(doc_id)
    assert len(got) == len(rows)
    for r in got:
        same = groups[texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_a_key_that_confuses_blocks_is_replaced(spark):
    docs = spark.createDataFrame([(1, "aaaa"), (2, "bbbb"), (3, "aaaa")], "doc_id bigint, text string")
    weak_first = lambda seed: block_key(seed) if seed else F.struct(F.lit(0).alias("a"))
    assert {r.doc_id: r.keep_id for r in exact_copies(docs, key=weak_first).collect()} == {1: 3, 2: 2, 3: 3}


def test_components(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(k, k + 1) for k in range(1000, 1060)] + [(5, 5), (7, None)]
    parent = {x: x for link in links for x in link if x is not None}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if b is not None:
            parent[max(top(a), top(b))] = min(top(a), top(b))
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    linked = {x for a, b in links if b is not None and a != b for x in (a, b)}
    assert got == {x: top(x) for x in linked}


def edited(rng, words, changes):
    words = list(words)
    for at in rng.sample(range(len(words)), changes):
        words[at] = f"new{rng.randrange(10**9)}"
    return words


def test_near_copies_match_comparing_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(4000)]
    passage = rng.choices(vocabulary, k=60)
    texts = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.randrange(40, 220))
        texts += [base, *(edited(rng, base, rng.randrange(0, 9)) for _ in range(rng.randrange(1, 7)))]
    texts += [rng.choices(vocabulary, k=60) + passage for _ in range(30)]  # share half, aren't copies
    rows = [(k, (" " if k % 2 else ", ").join(words)) for k, words in enumerate(texts)]
    lists = [near.shingles(near.word_codes(text)) for _, text in rows]
    parent = list(range(len(rows)))

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            if near.aligned(lists[a], lists[b], near.least_aligned(len(lists[a]), len(lists[b]))):
                parent[max(top(a), top(b))] = min(top(a), top(b))
    got = {r.doc_id: r.class_id for r in near.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {k: top(k) for k in range(len(rows))}
    assert len(set(got.values())) < len(rows) - 20


def test_short_texts_with_words_added_at_an_end(spark):
    rows, classes = [], {}
    for n, added, times in ((8, 1, 5), (9, 1, 300), (12, 2, 300)):
        for _ in range(times):
            first = len(rows)
            words = [f"w{first}x{k}" for k in range(n + 2 * added)]
            for part in (words[added:-added], words[:-added], words[added:]):
                classes[len(rows)] = first
                rows.append((len(rows), " ".join(part)))
    got = near.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == classes


@pytest.mark.parametrize(("shortest", "longest"), [(6, 30), (30, 103), (105, 140), (300, 700)])
def test_pairs_just_above_the_limit_are_found(spark, shortest, longest):
    rng = random.Random(shortest)
    rows, expected = [], 0
    for _ in range(400):
        base = [f"w{rng.randrange(10**9)}" for _ in range(rng.randrange(shortest, longest))]
        n = len(base) - near.SHINGLE_WORDS + 1
        # One word more at an end, or some words exchanged far apart, down to a similarity of 0.8.
        most = n // 45
        other = edited(rng, base, rng.randrange(1, most + 1)) if most else base[1:]
        a, b = (near.shingles(near.word_codes(" ".join(x))) for x in (base, other))
        expected += near.aligned(a, b, near.least_aligned(len(a), len(b))) > 0
        rows += [(len(rows), " ".join(base)), (len(rows) + 1, " ".join(other))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = near.near_copies(docs).filter("NOT kept").count()
    assert expected > 200 and 0.98 * expected <= found <= expected


def test_texts_of_shared_paragraphs_are_hardly_compared(spark, monkeypatch):
    compared = []
    links = near._links
    monkeypatch.setattr(near, "_links", lambda pairs, codes: compared.append(pairs.count()) or links(pairs, codes))
    rng = random.Random(9)
    paragraphs = [" ".join(f"w{rng.randrange(5000)}" for _ in range(40)) for _ in range(60)]
    frame = [f"w{rng.randrange(5000)}" for _ in range(140)]
    mixed = [" ".join(rng.sample(paragraphs, 5)) for _ in range(1500)]
    framed = [" ".join(frame[:70] + [f"w{rng.randrange(5000)}" for _ in range(60)] + frame[70:]) for _ in range(1500)]
    for texts in (mixed, framed):
        compared.clear()
        got = near.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
        assert got.filter("NOT kept").isEmpty() and sum(compared) < 3 * len(texts)


def test_only_shared_shingles_are_ranked(spark):
    rng = random.Random(10)
    # The last 20 documents share nothing.
    lists = {k: rng.sample(range(60), rng.randrange(5, 30)) + [1000 + k] for k in range(40)}
    lists |= {k: list(range(k * 1000, k * 1000 + 50)) for k in range(40, 60)}
    counts = collections.Counter(x for shingles in lists.values() for x in shingles)
    rows = spark.createDataFrame(list(lists.items()), "id bigint, shingles array<bigint>")
    expected = set()
    for k, v in lists.items():
        ranked = enumerate(sorted(v, key=lambda x: (counts[x], x)), 1)
        expected |= {(k, x, rank) for rank, x in ranked if rank <= len(v) - math.ceil(len(v) * 0.8 - 1e-9) + 1 and counts[x] > 1}
    assert {(r.id, r.shingle, r["rank"]) for r in near._rarest(rows).collect()} == expected and expected
    found = near._document_counts(rows)
    assert {int(x): int(found[x]) for x in np.flatnonzero(found)} == {x: n for x, n in counts.items() if n > 1}


def test_shingles_that_a_large_group_shares_never_become_rows(spark, monkeypatch):
    made = {}
    stored = near.stored
    monkeypatch.setattr(near, "stored", lambda df, name: made.update({name: (kept := stored(df, name)).count()}) or kept)
    rng = random.Random(11)
    frame = [f"w{rng.randrange(5000)}" for _ in range(140)]
    texts = [" ".join(frame[:70] + [f"w{rng.randrange(5000)}" for _ in range(60)] + frame[70:]) for _ in range(300)]
    near.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert made["open-shingles"] > 200 and max(made.values()) < 60 * len(texts)  # they have 196 shingles each


def test_texts_edited_in_their_own_ways_are_hardly_compared(spark, monkeypatch):
    compared = []
    links = near._links
    monkeypatch.setattr(near, "_links", lambda pairs, codes: compared.append(pairs.count()) or links(pairs, codes))
    monkeypatch.setattr(near, "SMALL_GROUP", 0)  # take all groups as large ones
    rng = random.Random(12)
    base = [f"w{k}" for k in range(150)]
    texts = [edited(rng, base, rng.choice((1, 2, 3, 4, 5, 6))) for _ in range(400)]
    texts += [edited(rng, other, 1) for other in texts[:40]]  # share edits
    texts += [edited(rng, base[75:] + base[:75], rng.choice((0, 1, 2))) for _ in range(5)]  # the same in another order
    lists = [near.shingles(near.word_codes(" ".join(words))) for words in texts]
    links_found = [
        (a, b) for a in range(len(texts)) for b in range(a) if near.aligned(lists[a], lists[b], near.least_aligned(len(lists[a]), len(lists[b])))
    ]
    classes = list(range(len(texts)))
    for _ in range(20):
        for a, b in links_found:
            classes[a] = classes[b] = min(classes[a], classes[b])
    rows = [(k, " ".join(words)) for k, words in enumerate(texts)]
    got = {r.doc_id: r.class_id for r in near.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == dict(enumerate(classes)) and len(set(classes)) > 100
    assert compared[1] < 3 * len(texts)


def test_different_words_are_never_copies(spark):
    texts = ["jfvelgra", "scgyeybt", "Jfvelgra!", "a b", "b a", "ab", "a b c d e", "a b c d e f", "a b c d"]
    got = near.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {k: 0 if k == 2 else k for k in range(len(texts))}


def test_alignment_minds_the_order():
    a = np.arange(100, dtype=np.uint64)
    moved = np.concatenate([a[10:], a[:10]])
    assert near.aligned(a, moved, 80) == 90 and near.aligned(a, moved, 91) == 0
    assert near.aligned(a, a[::-1].copy(), 2) == 0

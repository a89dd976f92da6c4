"""Token ids, packing and the token store."""

from __future__ import annotations

import random
import time
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from employer_metrics.llm import packing, token_store, tokens
from employer_metrics.workspace import run_folder

DEFINITION = tokens.tokenizer_file("word_bpe_49k.json")
PLAIN = Tokenizer.from_str(DEFINITION)
ENCODER = tokens.WordEncoder(DEFINITION)


def plain_ids(text):
    return PLAIN.encode(text, add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["The", "is", "'s", "don't", "É", "ß", "İ", "Σ", "á", "́", ",", ".", "..", "%%%", "12", " ", "\n", "\t", "\x1c", "\x85", "\xa0", " ", "​", "<|endoftext|>", "漢字", "ﬁ", "K", "-"]), max_size=12).map("".join))
def test_ids_are_the_tokenizers(text):
    assert np.frombuffer(ENCODER.encode(text), "<u4").tolist() == plain_ids(text)


def test_best_fit_and_search_place_every_piece_once():
    rng = random.Random(5)
    for _ in range(30):
        lengths = np.array([rng.choice((rng.randrange(1, 101), 34, 51, 100)) for _ in range(rng.randrange(1, 120))])
        first = packing.best_fit(lengths, 100)
        bins = packing.local_search([list(b) for b in first], lengths, 100)
        assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
        assert all(lengths[b].sum() <= 100 for b in bins) and len(bins) <= len(first)


def test_search_empties_a_sequence_that_best_fit_leaves():
    lengths = np.array([4, 4, 3, 3, 3, 3])
    apart = [[0, 2], [1, 3], [4, 5]]  # 7, 7 and 6 of 10
    assert len(packing.local_search(apart, lengths, 10)) == 2


def test_search_goes_on_beyond_sequences_that_cannot_be_emptied():
    lengths = np.array([2799] * 20 + [1400] * 600 + [1300] * 1200)
    began = time.process_time()
    bins = packing.local_search(packing.best_fit(lengths, 4096), lengths, 4096)
    assert len(bins) <= 620 and sorted(i for b in bins for i in b) == list(range(len(lengths)))
    assert time.process_time() - began < 20


def fewest(lengths, capacity):
    """The fewest sequences, by trying all ways."""
    best = len(lengths)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(lengths):
            best = len(rooms)
            return
        for i in {room: i for i, room in enumerate(rooms) if room >= lengths[k]}.values():
            place(k + 1, [room - lengths[k] * (i == j) for j, room in enumerate(rooms)])
        place(k + 1, [*rooms, capacity - lengths[k]])

    place(0, [])
    return best


def test_packing_is_close_to_trying_all_ways():
    rng = random.Random(7)
    needed = possible = 0
    for _ in range(60):
        lengths = np.array(sorted((rng.randrange(15, 70) for _ in range(9)), reverse=True))
        needed += len(packing.local_search(packing.best_fit(lengths, 100), lengths, 100))
        possible += fewest(lengths.tolist(), 100)
    assert possible <= needed <= 1.02 * possible


def test_packed_pieces_hold_the_documents(spark):
    texts = {1: "one two, three.", 2: "word " * 130, 3: "", 4: None, 5: "b " * 49}
    rows = packing.pack_documents(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), DEFINITION, 50).collect()
    for doc_id, text in texts.items():
        ids = [*plain_ids(text or ""), tokens.END_ID]
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [(r.piece, r.start) for r in pieces] == [(k, 50 * k) for k in range(-(-len(ids) // 50))]
        assert sum(r.length for r in pieces) == len(ids)
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 50


def test_impossible_piece_is_refused(spark):
    with pytest.raises(Exception, match="1 to 10 tokens"):
        packing.pack(spark.createDataFrame([(1, 11)], "doc_id bigint, length bigint"), 10).collect()


def test_store_round_trip(spark):
    rng = random.Random(6)
    texts = {k: " ".join(rng.choices(["alpha", "beta", "gamma,", "delta."], k=rng.randrange(0, 80))) for k in rng.sample(range(10**6), 300)}
    folder = run_folder(spark, "store-test")
    token_store.write_store(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), folder, DEFINITION)
    start = 0
    for r in sorted(token_store.read_store(spark, folder).collect(), key=lambda r: r.doc_id):
        ids = np.array([*plain_ids(texts[r.doc_id]), tokens.END_ID], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    _, dictionary = token_store.load_dictionary(spark, folder)
    block = spark.read.parquet(f"{folder}/blocks").first().asDict()
    last = len(block["doc_ids"]) - 1
    assert token_store.document_ids(block, last, dictionary).tolist() == [*plain_ids(texts[block["doc_ids"][last]]), tokens.END_ID]

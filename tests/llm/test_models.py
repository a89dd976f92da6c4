"""Quality and language on held-out documents, URL rules, licenses, the source mix and vector search."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from employer_metrics.llm import jobs, language, license_scan, url_rules, vector_search
from employer_metrics.llm.source_mix import mix_sources
from employer_metrics.llm.vector_search import nearest
from employer_metrics.workspace import run_folder


@pytest.fixture(scope="module")
def larger_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_quality_on_held_out_documents(spark, larger_dir):
    labels = spark.read.parquet(f"{larger_dir}/labels.parquet")
    known = jobs.document_quality(spark, larger_dir).filter("held_out").join(labels, "doc_id").toPandas()
    assert ((known.score >= 0.5) == known.quality).mean() > 0.95


def test_language_on_held_out_documents(spark, larger_dir):
    docs = spark.read.parquet(f"{larger_dir}/documents.parquet").select("doc_id", "lang", "text")
    known = jobs.document_languages(spark, larger_dir).filter("held_out").join(docs, "doc_id").filter("length(text) > 20").toPandas()
    assert (known.lang_pred == known.lang).mean() > 0.98 and known.rejected.mean() < 0.02


def test_texts_without_letters_are_undetermined(spark):
    docs = spark.createDataFrame([(1, None), (2, "12 %%"), (3, "Ω")], "doc_id int, text string").withColumn("doc_id", F.col("doc_id").cast("long"))
    got = {r.doc_id: (r.lang_pred, r.rejected) for r in language.identify(docs, {"xx": b"some words", "yy": b"other ones"}).collect()}
    assert got[1] == got[2] == ("und", True) and got[3][0] == "xx"


@pytest.mark.parametrize(
    ("url", "expected"),
    [
        ("http://EXAMPLE.org/es/1", ("example.org", "/es/1", "example.org/es/", "block")),
        ("http://a.b.example.org/en/19?x=/es/", ("a.b.example.org", "/en/19", "example.org/en/1", "block")),
        ("http://example.org/en/2", ("example.org", "/en/2", "org/", "allow")),
        ("http://notexample.org/es/", ("notexample.org", "/es/", "org/", "allow")),
        ("http://example.org", ("example.org", "", None, "allow")),
        ("http://x.com/FR/", ("x.com", "/FR/", None, "allow")),
        ("http://casino-win.x.com/fr/", ("casino-win.x.com", "/fr/", "com/fr/", "allow")),
        ("http://casino-win.x.com/en/", ("casino-win.x.com", "/en/", None, "block")),
        ("http://mycasino-win.x.com/en/", ("mycasino-win.x.com", "/en/", None, "allow")),
        ("no address", ("", "", None, "allow")),
        (None, ("", "", None, "allow")),
    ],
)
def test_url_rules(url, expected):
    index = url_rules.rule_index(url_rules.standard_rules(), {"com": 9, "org": 9, "example": 5})
    place = url_rules.split_url(url)
    assert (*place, *url_rules.judge(*place, index)[:2]) == expected


def test_indexed_rules_match_trying_all(spark, larger_dir):
    rules = url_rules.standard_rules()
    rows = jobs.page_verdicts(spark, larger_dir).collect()
    for r in rows:
        address = r.host + r.path
        fits = [x for x in rules if url_rules.re.match(x.pattern, address if x.is_site else address.lower())]
        sites = sorted((x.name for x in fits if x.is_site), key=len)
        assert r.rule == (sites[-1] if sites else None)
        assert (r.pattern is not None) == any(not x.is_site for x in fits)
    assert len(rows) == spark.read.parquet(f"{larger_dir}/pages.parquet").count()


def test_license_phrases_and_notices(spark):
    rows = [
        (1, "The MIT-License, mit license; CC BY"), (2, "Released here, under the well-known MIT license."),
        (3, "released mit\nunder the license"), (4, "Éapache license"), (5, "version 2 0, under Apache's own License it is licensed the"),
    ]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (7, 3, 1, 5, "cc-by,mit")
    assert got[2].labels == "mit,mit-notice" and got[3].labels == "mit-notice" and got[4].labels == ""
    assert (got[5].base_labels, got[5].labels) == ("", "apache-2.0-notice")


def test_notices_wrapped_over_lines(spark):
    bsd = "Redistribution and use in source and binary forms, with or without{}modification, are permitted"
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy{}of this software"
    breaks = ["\n", "\r\n", "\n# ", "\n\n", "\r\n \t\r\n", ". "]
    rows = [(k, text.format(between)) for k, (text, between) in enumerate((t, b) for t in (bsd, grant) for b in breaks)]
    got = {r.doc_id: (r.labels, r.score) for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    found = [("bsd-notice", 1.0)] * 3 + [("", 0.0)] * 3 + [("mit-grant", 1.0)] * 3 + [("", 0.0)] * 3
    assert [got[k] for k in range(len(rows))] == found


def test_prefix_filter_finds_what_full_comparison_finds():
    held = license_scan.templates(license_scan.NOTICES.items(), {b"the": 9, b"license": 3})
    index = license_scan.prefix_index(held)
    rng = np.random.default_rng(7)
    for template in held:
        for drop in (0, 1, 2):
            sentence = {w for w in rng.permutation(template.words).tolist()[drop:]} | {b"and", b"more"}
            full = {t.label for t in held if len(sentence.intersection(t.words)) >= t.least}
            assert license_scan.contained(sentence, index).keys() == full


def test_the_best_of_a_notices_places_counts(spark):
    bsd = license_scan.NOTICES["bsd-notice"]
    altered = bsd.replace("binary", "compiled")
    rows = [(1, f"{bsd}. {altered}."), (2, f"{altered}. {bsd}."), (3, altered)]
    got = {r.doc_id: r.score for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[1] == got[2] == 1 and 0.9 < got[3] < 1


def test_many_notices_from_a_table_match_trying_all(spark):
    rng = np.random.default_rng(9)
    words = [f"w{k}" for k in range(300)]
    notices = [(f"n{k % 700}", " ".join(rng.choice(words, rng.integers(3, 15)))) for k in range(1_500)]
    folder = run_folder(spark, "notices-test")
    spark.createDataFrame([*notices, (None, "x"), ("x", None)], "label string, text string").write.parquet(folder)
    read = license_scan.read_notices(spark, folder)
    assert sorted(read) == sorted(set(notices))
    texts = [". ".join([*rng.choice([text for _, text in notices], 2), " ".join(rng.choice(words, 60))]) for _ in range(60)]
    got = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), notices=read).collect()
    for r in got:
        sentences = [set(s.split()) for s in texts[r.doc_id].split(". ")]
        shares = {}
        for label, text in notices:
            held = set(text.split())
            share = max(len(held & s) / len(held) for s in sentences)
            if share >= license_scan.CONTAINMENT - 1e-9:
                shares[label] = max(share, shares.get(label, 0))
        assert r.labels == ",".join(sorted(shares)) and r.score == pytest.approx(max(shares.values()))


def test_many_url_rules_from_a_table_match_trying_all(spark):
    rng = np.random.default_rng(10)
    words = [f"w{k}" for k in range(40)]
    pick = lambda: str(rng.choice(words))
    names = {f"{pick()}.com/{rng.choice(['', pick(), pick() + '/'])}" for _ in range(900)} | {f"{pick()}-{rng.choice([pick(), '*'])}" for _ in range(1_200)}
    folder = run_folder(spark, "rules-test")
    table = [(name, str(rng.choice(["allow", "block"])) if "/" in name else None) for name in sorted(names)]
    spark.createDataFrame([*table, (None, "block")], "name string, verdict string").write.parquet(folder)
    rules = url_rules.read_rules(spark, folder)
    assert len(rules) == len(names) >= 1_000
    urls = [f"http://{rng.choice(['', pick() + '.'])}{pick()}.com/{pick()}/{pick()}-{pick()}" for _ in range(300)]
    for r in url_rules.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), rules).collect():
        fits = [rule for rule in rules if url_rules.re.match(rule.pattern, r.host + r.path)]
        site = max((x for x in fits if x.is_site), key=lambda x: (len(x.name), x.name), default=None)
        spam = min((x.name for x in fits if not x.is_site), default=None)
        assert (r.rule, r.pattern) == (site and site.name, spam)
        assert r.verdict == (site.verdict if site else "block" if spam else "allow")


def test_samples_reach_to_the_end_of_long_texts(spark):
    text = "a" * 5_000 + "b" * 5_000 + "c" * 5_000
    learned = language.learn_languages(spark.createDataFrame([(1, text, "xx")], "doc_id bigint, text string, lang string"))
    assert {97, 98, 99} <= set(learned["xx"]) and len(learned["xx"]) <= language.SAMPLE_CHARACTERS + 3


def test_many_languages_take_their_share_of_time():
    rng = np.random.default_rng(11)
    contents = tuple(rng.integers(97, 123, 20_000, dtype=np.uint8).tobytes() for _ in range(200))

    def seconds(n):
        with_each = language.compressors(contents[:n])
        began = time.process_time()
        for _ in range(50):
            language.compressed_sizes(b"a short text of a few words", language.compressors(contents[:n]))
        assert language.compressors(contents[:n]) is with_each
        return (time.process_time() - began) / n

    assert seconds(200) < 3 * seconds(60) + 1e-4


def mix_rows(spark, sizes):
    """``sizes``: documents of 10 tokens by (domain, lang, source)."""
    rows = [(k * 100_000 + i, 10, *leaf) for k, (leaf, n) in enumerate(sizes.items()) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id bigint, tokens bigint, domain string, lang string, source string")


def drawn(mixed):
    return {(r.domain, r.lang, r.source): r.n for r in mixed.groupBy("domain", "lang", "source").agg(F.sum("tokens").alias("n")).collect()}


def test_shortage_goes_to_siblings_before_others(spark):
    docs = mix_rows(spark, {("a", "x", "1"): 10, ("a", "x", "2"): 3000, ("a", "y", "1"): 1000, ("b", "x", "1"): 2000})
    # Of 30,050 tokens, half go to each domain, and half of that to a-x, whose source 1 has only 100.
    got = drawn(mix_sources(docs, budget_share=0.5, weights={}))
    expected = {("a", "x", "1"): 100, ("a", "x", "2"): 7412.5, ("a", "y", "1"): 7512.5, ("b", "x", "1"): 15025}
    assert got.keys() == expected.keys()
    assert all(0 <= got[leaf] - tokens < 10 for leaf, tokens in expected.items())


def test_scarce_sources_repeat_in_epochs(spark):
    docs = mix_rows(spark, {("a", "x", "1"): 100, ("a", "x", "2"): 5000})
    mixed = mix_sources(docs, budget_share=1.0, epochs=3, weights={("a", "x", "2"): 0.5})
    assert drawn(mixed)["a", "x", "1"] == 3000
    per_epoch = mixed.filter("source = '2'").groupBy("epoch").count().collect()
    assert [(r.epoch, r["count"]) for r in per_epoch] == [(0, 4800)]
    again = mix_sources(docs, budget_share=1.0, epochs=3, weights={("a", "x", "2"): 0.5})
    assert mixed.exceptAll(again).isEmpty()


def test_vector_search_matches_comparing_all(spark):
    rng = np.random.default_rng(8)
    vectors = [(int(k), rng.normal(size=6).round(2).tolist()) for k in rng.permutation(400)]
    vectors += [(1000 + k, [0.5] * 6) for k in range(60)]  # many ties
    odd = [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 6), (2003, [float("inf")] * 6)]
    table = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<float>")
    got = nearest(table, F.col("vec_id") % 20 == 0, k=20).collect()
    whole = {i: np.floor(64 * np.array(v, np.float32).astype(float)) for i, v in vectors}
    for query in [i for i in whole if i % 20 == 0]:
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:20]
        mine = sorted((r.rank, -r.score, r.vec_id) for r in got if r.query_id == query)
        assert mine == [(k + 1, *s) for k, s in enumerate(scores)]
    assert nearest(table.limit(0), F.lit(True)).collect() == []


def test_search_with_many_pivots_skips_rings(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 16)
    monkeypatch.setattr(vector_search, "BATCH_QUERIES", 4)
    monkeypatch.setattr(vector_search, "PIVOT_SHARE", 1.0)
    rng = np.random.default_rng(12)
    angles = rng.uniform(0, 2 * np.pi, 1_200)
    vectors = [(k, [float(np.cos(a)), float(np.sin(a))]) for k, a in enumerate(angles)]
    table = spark.createDataFrame(vectors + vectors[:40], "vec_id bigint, embedding array<double>")
    found = nearest(table, F.col("vec_id") % 20 == 0, k=5, scale=1_000)
    whole = np.floor(1_000 * np.array([v for _, v in vectors + vectors[:40]])).astype(int)
    ids = np.array([k for k, _ in vectors + vectors[:40]])
    expected = []
    for query in range(0, 1_200, 20):
        scores = sorted((-int(s), int(i)) for s, i in zip(whole @ whole[query], ids) if i != query)[:5]
        expected += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, found.collect())) == expected


def test_bounds_close_most_rings_and_none_with_a_match():
    rng = np.random.default_rng(13)
    x = np.exp(1j * rng.uniform(0, 2 * np.pi, 2_000)).view(float).reshape(-1, 2)
    away = np.linalg.norm(x[:, None] - x[:20], axis=2)  # from 20 pivots
    home = away.argmin(1)
    near, far = (np.array([f(away[home == p, p]) for p in range(20)]) for f in (np.min, np.max))
    scores = x[:100] @ x.T
    floors = np.sort(scores, axis=1)[:, -5]
    within = vector_search.reach(np.ones(100), 1.0, floors)[:, None]
    is_open = (away[:100] - within <= far) & (away[:100] + within >= near)
    query, match = np.nonzero(scores >= floors[:, None])
    assert is_open[query, home[match]].all() and is_open.mean() < 0.3



def test_phrase_places_match_a_word_by_word_search():
    words = b"mit license mit license cc by cc by by the mit license of cc by mit".split()
    phrases = [b"mit license", b"cc by", b"by"]
    slow = [
        (at, k)
        for k, phrase in enumerate(phrases)
        for at in range(len(words))
        if words[at : at + len(phrase.split())] == phrase.split()
    ]
    assert license_scan.phrase_places(words, phrases) == slow

"""Every document operator on missing, empty, long and repeated rows, clashing columns and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from employer_metrics.llm import exact_copies, language, license_scan, near_copies, packing, quality, source_mix, token_store, tokens
from employer_metrics.workspace import run_folder

DEFINITION = tokens.tokenizer_file("word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, id int, name int, score string, sequence_id int"
LONG = "one two three four five six seven eight nine ten " * 3_000
# Made-up rows for the tests.
ROWS = [
    (1, None, "en", "a"), (2, "", "en", None), (3, "?! ...", None, "a"), (4, LONG, "en", "b"), (5, LONG, "en", "b"),
    (6, "A short text.", "en", "a"), (6, "A short text.", "en", "a"), (7, "Ein kurzer Text für alle.", "de", "a"), (8, "x", None, None),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*r, None, "kept", 1, 2, "score", 3) for r in ROWS], SCHEMA)


def store(docs):
    folder = run_folder(docs.sparkSession, "store-test")
    token_store.write_store(docs, folder, DEFINITION)
    return token_store.read_store(docs.sparkSession, folder)


OPERATORS = {
    "quality": lambda d: quality.quality_scores(d, d.selectExpr("doc_id", "doc_id % 2 AS quality")),
    "packing": lambda d: packing.pack_documents(d, DEFINITION, 4096).filter("piece = 0"),
    "exact copies": exact_copies.exact_copies,
    "near copies": near_copies.near_copies,
    "language": lambda d: language.identify(d, language.learn_languages(d)),
    "licenses": license_scan.scan_licenses,
    "store": store,
    "mix": lambda d: source_mix.mix_sources(source_mix.with_domain(d).withColumn("tokens", F.col("tokens") + 1)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_are_answered_once_each(odd, name):
    ids = [r.doc_id for r in OPERATORS[name](odd).collect()]
    assert sorted(ids) == sorted(r[0] for r in ROWS)


@pytest.mark.parametrize("name", OPERATORS)
def test_row_without_an_id(odd, name):
    nameless = odd.filter("doc_id = 7").withColumn("doc_id", F.lit(None).cast("long"))
    ids = [r.doc_id for r in OPERATORS[name](odd.filter("doc_id < 6").unionAll(nameless)).collect()]
    assert sorted(i for i in ids if i is not None) == [1, 2, 3, 4, 5] and None in ids


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(odd, name):
    assert OPERATORS[name](odd.limit(0)).collect() == []


def test_pipeline_stages_keep_the_columns(spark, odd):
    docs = odd
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == odd.columns
    left = sorted(r.doc_id for r in docs.collect())
    assert left and left == sorted({5, 6, 7, 8}.intersection(left))  # each once
    empty = odd.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").collect() == []


def test_one_row_of_each_text_stays(spark, odd):
    nameless = odd.filter("doc_id = 7").withColumn("doc_id", F.lit(None).cast("long")).withColumn("text", F.lit("No id."))
    two_texts = odd.filter("doc_id = 8").withColumn("text", F.lit("A short text."))
    docs = odd.unionAll(nameless).unionAll(nameless).unionAll(two_texts)
    got = corpus_pipeline.one_of_each_text(spark, docs, "").collect()
    # Of "A short text.", the row with the largest id stays; the other text of that id isn't touched.
    expected = [(2, ""), (3, "?! ..."), (5, LONG), (7, "Ein kurzer Text für alle."), (8, "A short text."), (8, "x"), (None, "No id.")]
    assert sorted(((r.doc_id, r.text or "") for r in got), key=str) == sorted(expected, key=str)

"""The operators applied to the tables of a folder with standard parameters."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from employer_metrics.llm.exact_copies import exact_copies
from employer_metrics.llm.language import identify, learn_languages
from employer_metrics.llm.license_scan import scan_licenses
from employer_metrics.llm.near_copies import near_copies
from employer_metrics.llm.packing import pack_documents
from employer_metrics.llm.quality import quality_scores
from employer_metrics.llm.source_mix import mix_sources, with_domain
from employer_metrics.llm.tables import id_remainder
from employer_metrics.llm.token_store import read_store, write_store
from employer_metrics.llm.tokens import tokenizer_file
from employer_metrics.llm.url_rules import filter_urls
from employer_metrics.llm.vector_clusters import cluster_vectors, whole_vectors
from employer_metrics.llm.vector_links import link_vectors
from employer_metrics.llm.vector_search import nearest
from employer_metrics.workspace import run_folder

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4_096
GOOD_QUALITY = 0.7


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from labelled ones; a quarter of the ids is held out for testing."""
    held_out = id_remainder("doc_id", 4) == 2
    labels = _read(spark, tables_dir, "labels").filter(~held_out)
    scores = quality_scores(_read(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens, placed in training sequences of 4,096."""
    docs = _read(spark, tables_dir, "documents")
    packed = pack_documents(docs, tokenizer_file(TOKENIZER), SEQUENCE_TOKENS)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with identical texts, and the one of each that stays."""
    return exact_copies(_read(spark, tables_dir, "documents"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of near-duplicate documents."""
    return near_copies(_read(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return nearest(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from labelled ones; a fifth of the ids is held out for testing."""
    docs = _read(spark, tables_dir, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    found = identify(docs, learn_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address may be crawled."""
    return filter_urls(_read(spark, tables_dir, "pages"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(_read(spark, tables_dir, "documents"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's tokens to a token store and read them back."""
    folder = run_folder(spark, "token-store")
    write_store(_read(spark, tables_dir, "documents"), folder, tokenizer_file(TOKENIZER))
    return read_store(spark, folder)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training mix as large as the corpus, with up to four epochs of scarce sources."""
    return mix_sources(with_domain(_read(spark, tables_dir, "documents")), budget_share=1.0, epochs=4)


def vector_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of one label linked by a cosine of 0.93 or more, and their components."""
    return link_vectors(_read(spark, tables_dir, "embeddings"), min_cosine=0.93)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector of 64 components in one of 16 clusters, with squared distances summed by cluster and over all."""
    found = cluster_vectors(whole_vectors(_read(spark, tables_dir, "embeddings"), width=64, scale=64), k=16, rounds=3)
    hashes = [(n, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for n, c in enumerate(found.centroids)]
    sums = found.vectors.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.crossJoin(sums.agg(F.sum("cluster_inertia").alias("inertia")))  # one row beside 16
    sums = sums.join(spark.createDataFrame(hashes, "cluster int, centroid_sha256 string"), "cluster")
    return found.vectors.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )

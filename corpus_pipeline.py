"""From crawled documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept. All but the last
return documents with the columns they came with; the last returns the pieces
of the packed sequences. ``run`` writes every stage's result to the shared
folder before the next one reads it.

Missing texts count as empty. Documents without an id are kept unless they are
copies or have no clear language; an id used for several texts stands for all of them
from the near copies on. Other columns pass through unread, whatever their names, and an empty
table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from employer_metrics.llm.exact_copies import exact_copies
from employer_metrics.llm.jobs import SEQUENCE_TOKENS, TOKENIZER
from employer_metrics.llm.language import identify, learn_languages
from employer_metrics.llm.near_copies import near_copies
from employer_metrics.llm.packing import pack_documents
from employer_metrics.llm.source_mix import mix_sources, with_domain
from employer_metrics.llm.tables import body, stored
from employer_metrics.llm.tokens import tokenizer_file

#: Words of the mix as a share of those that the earlier stages left.
MIX_SHARE = 0.9


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose doc_id is not among ``dropped``; rows without one stay."""
    dropped = dropped.select(F.col("doc_id").alias("_dropped_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped_id"], "left_anti")


def clear_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is unclear."""
    return _without(docs, identify(docs, learn_languages(docs)).filter("rejected"))


def one_of_each_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with identical texts, and one of each repeated row."""
    found = exact_copies(docs).groupBy(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha256"))
    found = stored(found.agg(F.first("kept").alias("kept"), F.count("*").alias("rows")), "text-verdicts")
    hashed = docs.withColumn("_hash", F.sha2(body().cast("binary"), 256))
    same = lambda other: hashed["doc_id"].eqNullSafe(other["_id"]) & (hashed["_hash"] == other["_sha256"])
    dropped, repeated = found.filter("NOT kept"), found.filter("kept AND rows > 1")
    if repeated.isEmpty():
        return hashed.join(dropped, same(dropped), "left_anti").drop("_hash")
    others = found.filter("NOT kept OR rows > 1")
    once = hashed.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "_hash"])
    return hashed.join(others, same(others), "left_anti").unionAll(once).drop("_hash")


def one_of_each_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return _without(docs, near_copies(docs).filter("NOT kept"))


def balanced_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut over-represented domains, languages and sources down to their share of the mix."""
    drawn = mix_sources(with_domain(docs), budget_share=MIX_SHARE).select(F.col("doc_id").alias("_drawn_id")).distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["_drawn_id"]), "left_semi")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, tokenizer_file(TOKENIZER), SEQUENCE_TOKENS)


STAGES = [
    ("language", clear_language),
    ("exact copies", one_of_each_text),
    ("near copies", one_of_each_near_copy),
    ("source mix", balanced_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

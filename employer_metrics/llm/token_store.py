"""A token file format for short-document access, and its writer and reader.

A store is one folder. ``dictionary`` holds a zstandard dictionary trained on
serialized id arrays and its hash. ``blocks`` holds the documents in ascending
doc_id order: each block has some documents' ids, every document compressed by
itself with that dictionary, and an index of ids, end offsets and token
counts. So one document is read by decompressing only its own few bytes.

Both are Parquet, so that a store can lie wherever Spark reads and writes.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from employer_metrics.llm import tokens

#: Documents from which the dictionary is trained, and the ids taken from each.
TRAINING_DOCUMENTS = 2_000
TRAINING_IDS = 2_048
DICTIONARY_BYTES = 64 << 10
#: A block ends once its compressed documents reach this size.
BLOCK_BYTES = 4 << 20
LEVEL = 3

BLOCK_SCHEMA = (
    "shard int, block int, ids_before bigint, dictionary_hash string, "
    "doc_ids array<bigint>, ends array<bigint>, n_tokens array<bigint>, documents binary"
)
DOCUMENT_SCHEMA = "shard int, doc_id bigint, start_in_shard bigint, n_tokens bigint, ids_crc32 bigint"


def _train(docs: DataFrame, definition: str) -> bytes:
    """A dictionary from a bounded sample of documents, chosen by a hash of their ids."""
    share = min(1.0, TRAINING_DOCUMENTS / max(1, docs.count()))
    chosen = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.word_encoder(definition)
        for batch in batches:
            ids = [encoder.encode(text)[: 4 * TRAINING_IDS] for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], names=["ids"])

    samples = [bytes(r.ids) for r in chosen.select("text").mapInArrow(heads, "ids binary").limit(2 * TRAINING_DOCUMENTS).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [s for s in samples if s]).as_bytes()
    except zstandard.ZstdError:  # too few or too uniform samples to train on
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_store(docs: DataFrame, folder: str, definition: str) -> None:
    """Encode all documents and write them as a store under ``folder``, which must not exist yet.

    Each document ends with the end id; a missing or empty text has only that.
    Rows with a repeated doc_id are all kept, side by side; rows without one
    come first.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    trained = _train(docs, definition)
    digest = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(digest, trained)], "dictionary_hash string, dictionary binary").coalesce(1).write.parquet(
        f"{folder}/dictionary"
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.word_encoder(definition)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(trained), write_content_size=True)
        shard, block, before = TaskContext.get().partitionId(), 0, 0
        ids, ends, counts, held = [], [], [], bytearray()

        def finished() -> pa.RecordBatch:
            row = {
                "shard": shard, "block": block, "ids_before": before, "dictionary_hash": digest,
                "doc_ids": ids, "ends": ends, "n_tokens": counts, "documents": bytes(held),
            }
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                encoded = tokens.with_end(encoder.encode(text))
                held += compressor.compress(encoded)
                ids.append(doc_id)
                ends.append(len(held))
                counts.append(len(encoded) // 4)
                if len(held) >= BLOCK_BYTES:
                    yield finished()
                    block, before = block + 1, before + sum(counts)
                    ids, ends, counts, held = [], [], [], bytearray()
        if ids:
            yield finished()

    (
        docs.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(blocks, BLOCK_SCHEMA)
        .write.option("compression", "none")
        .parquet(f"{folder}/blocks")
    )


_BLOCK_ARROW = pa.schema(
    [
        ("shard", pa.int32()), ("block", pa.int32()), ("ids_before", pa.int64()), ("dictionary_hash", pa.string()),
        ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
        ("documents", pa.binary()),
    ]
)


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def load_dictionary(spark: SparkSession, folder: str) -> tuple[str, bytes]:
    """The store's dictionary hash and dictionary; raises if they don't belong together."""
    row = spark.read.parquet(f"{folder}/dictionary").first()
    content = bytes(row.dictionary)
    if hashlib.sha256(content).hexdigest() != row.dictionary_hash:
        raise ValueError("the store's dictionary is damaged")
    return row.dictionary_hash, content


def document_ids(block: dict, position: int, content: bytes) -> np.ndarray:
    """The ids of one document of a block, without decompressing its neighbours."""
    begin = block["ends"][position - 1] if position else 0
    frame = bytes(block["documents"][begin : block["ends"][position]])
    return np.frombuffer(zstandard.ZstdDecompressor(dict_data=_dictionary(content)).decompress(frame), "<u4")


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a store: doc_id, start (ids before it), n_tokens and the ids' crc32."""
    digest, content = load_dictionary(spark, folder)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(content))
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                if block["dictionary_hash"].as_py() != digest:
                    raise ValueError("a block was written with another dictionary")
                payload = memoryview(block["documents"].as_buffer())
                ends, counts = block["ends"].values.to_pylist(), block["n_tokens"].values.to_numpy()
                sums, begin = [], 0
                for end, count in zip(ends, counts.tolist()):
                    ids = decompressor.decompress(payload[begin:end])
                    if len(ids) != 4 * count:
                        raise ValueError("a document's length differs from the index")
                    sums.append(zlib.crc32(ids))
                    begin = end
                starts = block["ids_before"].as_py() + np.cumsum(counts) - counts
                shard = pa.array(np.full(len(counts), block["shard"].as_py(), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [shard, block["doc_ids"].values, pa.array(starts), pa.array(counts), pa.array(sums, pa.int64())],
                    names=["shard", "doc_id", "start_in_shard", "n_tokens", "ids_crc32"],
                )

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    # One row per file: the ids in all files before it.
    in_shard = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (
        blocks.groupBy("shard")
        .agg(F.sum(in_shard).alias("ids"))
        .select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start"))
    )
    return (
        blocks.mapInArrow(documents, DOCUMENT_SCHEMA)
        .join(shards, "shard")
        .select("doc_id", (F.col("shard_start") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids_crc32")
    )

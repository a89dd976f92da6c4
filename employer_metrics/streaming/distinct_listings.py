"""A clean table of listings, kept from deliveries that repeat themselves.

Copies of a listing share its record_id and may arrive at any time, in the
same batch or months later. So the ids seen so far are streaming state without
a time limit. The state holds ids only and lies in RocksDB, on the executors'
disks and in the checkpoint, not in their memory. Each batch appends the
listings that are new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from employer_metrics.schema import RECORD_SCHEMA, conform

LISTING_SCHEMA = ", ".join(
    ["record_id bigint", "company_id bigint"]
    + [f"{field.name} {field.dataType.simpleString()}" for field in RECORD_SCHEMA]
    + ["scraped_at timestamp"]
)
# Files per micro-batch: large enough that per-batch overhead stays small.
FILES_PER_BATCH = 1000

_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_distinct_listings(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Start adding each new listing of the Parquet files under ``source`` to the table, once.

    A batch that is replayed after a failure replaces its own folder, so it
    neither loses nor repeats a listing.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    listings = spark.readStream.schema(LISTING_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    writer = (
        conform(listings)
        .dropDuplicates(["record_id"])
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    # A query copies the session's settings when it starts.
    before = spark.conf.get(_PROVIDER_KEY)
    spark.conf.set(_PROVIDER_KEY, _ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(_PROVIDER_KEY, before)


def stream_distinct_listings(
    spark: SparkSession, source: str, table_path: str, checkpoint_path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Process every file available under ``source`` and return the table of distinct listings."""
    start_distinct_listings(spark, source, table_path, checkpoint_path, files_per_batch).awaitTermination()
    return spark.read.schema(LISTING_SCHEMA).parquet(table_path).drop("batch_id")

"""Record counts per broad sector, maintained over a stream of company records.

The counts are a streaming aggregation: each micro-batch is aggregated per
task, then merged into a state store kept in the checkpoint, so a restarted
query continues from the committed counts and the file source never hands
out a file twice. Rows count whenever they arrive; there is no event-time
window, so late rows need no watermark. The full table of at most six rows
is rewritten after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from employer_metrics.functions.labels import broad_sector

RECORD_STREAM_SCHEMA = "description string"
# Files per micro-batch: large enough that per-batch overhead stays small.
FILES_PER_BATCH = 1000


def _overwrite_counts(table_path: str):
    def write_counts(counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(table_path)

    return write_counts


def start_sector_counts(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Start counting records per broad sector over the Parquet files under ``source``."""
    records = (
        spark.readStream.schema(RECORD_STREAM_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    counts = records.groupBy(broad_sector().alias("broad_sector")).agg(F.count(F.lit(1)).alias("companies"))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_counts(table_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_sector_counts(
    spark: SparkSession, source: str, table_path: str, checkpoint_path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Count every record available under ``source`` and return the counts table."""
    start_sector_counts(spark, source, table_path, checkpoint_path, files_per_batch).awaitTermination()
    return spark.read.parquet(table_path)

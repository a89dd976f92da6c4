"""Streaming ingest of export lines into a typed company table.

Lines arrive either as Parquet files of ``(line_no, value)`` rows, in
``line_no`` order, or as plain text export files landing in a folder, where
the order is the files' modification time, then path, then position in the
file. Each micro-batch is typed with the same steps as the batch loader and
appended to a Parquet table. Restarts lose and repeat nothing:

* the file source records in the checkpoint which files each batch holds,
  so a restarted query replays an unfinished batch with the same files;
* each batch writes into its own ``batch_id=N`` folder with overwrite, so a
  replayed batch replaces its earlier partial output instead of adding to it;
* the header (the first line of the stream) is kept in a small table next to
  the data; a replay of the batch that found it finds the same line again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from employer_metrics.schema import RECORD_COLUMNS
from employer_metrics.sources.text_export import (
    drop_header_lines,
    drop_malformed_rows,
    parse_company_rows,
)

LINE_SCHEMA = "line_no bigint, value string"
# Files per micro-batch: large enough that per-batch overhead stays small.
FILES_PER_BATCH = 1000
HEADER_FOLDER = "_export_header"


def _read_header(spark: SparkSession, header_path: str) -> tuple[int, str] | None:
    """The stored ``(batch_id, header)``, or None before the first header was found."""
    try:
        rows = spark.read.parquet(header_path).collect()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    if not rows:
        return None
    return rows[0]["batch_id"], rows[0]["value"]


def _line_order(batch: DataFrame) -> Column:
    return F.col("line_no")


def _text_order(batch: DataFrame) -> Column:
    # Within one split of one file, row ids increase in line order.
    return F.struct(
        F.col("file_time"), F.col("file_path"), F.col("file_block_start"), F.monotonically_increasing_id()
    )


def _batch_writer(table_path: str, order: Callable[[DataFrame], Column] = _line_order):
    header_path = f"{table_path}/{HEADER_FOLDER}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = _read_header(spark, header_path)
        if stored is None or stored[0] == batch_id:
            ordered = batch.select("value", order(batch).alias("line_order"))
            first = ordered.agg(F.min_by("value", "line_order").alias("value")).collect()[0]["value"]
            if first is None:  # no lines yet: an empty part, so that the table exists
                no_lines = parse_company_rows(drop_malformed_rows(batch.limit(0)))
                no_lines.select(*RECORD_COLUMNS).write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
                return
            spark.createDataFrame([(batch_id, first)], "batch_id bigint, value string").write.mode(
                "overwrite"
            ).parquet(header_path)
            header = first
        else:
            header = stored[1]
        typed = parse_company_rows(drop_malformed_rows(drop_header_lines(batch, header)))
        typed.select(*RECORD_COLUMNS).write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    return write_batch


def start_export_ingest(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting the ``(line_no, value)`` Parquet files under ``source``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps watching ``source`` for new files. A batch takes at
    most ``files_per_batch`` files, which bounds the work a restart repeats.
    """
    lines = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    writer = (
        lines.writeStream.foreachBatch(_batch_writer(table_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_export_text_ingest(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting plain text export files as they land under ``source``.

    The header is the first line of the earliest file (by modification time,
    then path); every later line equal to it, such as the header of each
    further file, is dropped.
    """
    lines = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .text(source)
        .select(
            "value",
            F.col("_metadata.file_modification_time").alias("file_time"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("file_block_start"),
        )
    )
    writer = (
        lines.writeStream.foreachBatch(_batch_writer(table_path, _text_order))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_export_text(
    spark: SparkSession, source: str, table_path: str, checkpoint_path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Ingest every text export file available under ``source`` and return the typed table."""
    start_export_text_ingest(spark, source, table_path, checkpoint_path, files_per_batch).awaitTermination()
    return read_ingested_companies(spark, table_path)


def ingest_export_lines(
    spark: SparkSession, source: str, table_path: str, checkpoint_path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Ingest every line available under ``source`` and return the typed table."""
    start_export_ingest(spark, source, table_path, checkpoint_path, files_per_batch).awaitTermination()
    return read_ingested_companies(spark, table_path)


def read_ingested_companies(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed rows appended so far, as the ten record columns."""
    return spark.read.parquet(table_path).select(*RECORD_COLUMNS)

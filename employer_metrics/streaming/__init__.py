"""Structured Streaming jobs: export ingest, distinct listings and running sector counts."""

from employer_metrics.streaming.distinct_listings import start_distinct_listings, stream_distinct_listings
from employer_metrics.streaming.ingest import (
    ingest_export_lines,
    ingest_export_text,
    read_ingested_companies,
    start_export_ingest,
    start_export_text_ingest,
)
from employer_metrics.streaming.sector_counts import start_sector_counts, stream_sector_counts

__all__ = [
    "ingest_export_lines",
    "ingest_export_text",
    "read_ingested_companies",
    "start_distinct_listings",
    "start_export_ingest",
    "start_export_text_ingest",
    "start_sector_counts",
    "stream_distinct_listings",
    "stream_sector_counts",
]

"""Streaming jobs over the tables, run until every available file is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from employer_metrics.plans.sql_common import CONFORMED_RECORDS, LOADED_LINES
from employer_metrics.plans.statistics import SECTOR_COUNTS_SQL
from employer_metrics.sources.tables import COMPANY_LINES, COMPANY_RECORDS, table_path
from employer_metrics.streaming import distinct_listings, ingest, sector_counts
from employer_metrics.workspace import run_folder


def file_stream_path(path: str) -> str:
    """A glob that matches exactly ``path``; file streams watch folders or globs, not single files."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/{{{name}}}"


def stream_load_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the export lines as a stream into a typed table under the shared work folder."""
    root = run_folder(spark, "stream-load-companies")
    source = file_stream_path(table_path(tables_dir, COMPANY_LINES))
    return ingest.ingest_export_lines(spark, source, f"{root}/table", f"{root}/checkpoint")


STREAM_LOAD_COMPANIES_SQL = (
    "WITH "
    + LOADED_LINES
    + """
SELECT company_name, description, rating, highly_rated_for, critically_rated_for,
  total_reviews, avg_salary, interviews_taken, total_jobs, total_benefits
FROM loaded"""
)


def stream_sector_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count company records per broad sector as a stream, with state in a checkpoint."""
    root = run_folder(spark, "stream-sector-counts")
    source = file_stream_path(table_path(tables_dir, COMPANY_RECORDS))
    return sector_counts.stream_sector_counts(spark, source, f"{root}/table", f"{root}/checkpoint")


STREAM_SECTOR_COUNTS_SQL = SECTOR_COUNTS_SQL


def stream_distinct_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep each delivered listing once, however late its copies arrive."""
    root = run_folder(spark, "stream-distinct-companies")
    source = file_stream_path(table_path(tables_dir, COMPANY_RECORDS))
    return distinct_listings.stream_distinct_listings(spark, source, f"{root}/table", f"{root}/checkpoint")


STREAM_DISTINCT_COMPANIES_SQL = (
    "WITH "
    + CONFORMED_RECORDS
    + """
SELECT DISTINCT record_id, company_id, company_name, description, rating, highly_rated_for, critically_rated_for,
  total_reviews, avg_salary, interviews_taken, total_jobs, total_benefits, scraped_at
FROM records"""
)

"""Jobs over the raw export lines and the CSV sink.

The export table holds one ``(line_no, value)`` row per text line; the jobs
here apply each loading step to it directly, in parallel over the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from employer_metrics.functions.parsing import clean_double as clean_double_rule
from employer_metrics.functions.parsing import clean_long as clean_long_rule
from employer_metrics.plans.sql_common import CONFORMED_RECORDS, LOADED_LINES, RECORD_SELECT
from employer_metrics.schema import RECORD_ID_COLUMNS
from employer_metrics.sources import csv_sink, load_audit, text_export
from employer_metrics.sources.tables import read_company_lines, read_company_records
from employer_metrics.workspace import run_folder


def drop_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line except exact copies of the first line."""
    return text_export.company_lines_without_header(spark, tables_dir).select("line_no", "value")


DROP_HEADER_LINES_SQL = """
WITH header AS (SELECT value FROM company_lines ORDER BY line_no LIMIT 1)
SELECT line_no, value FROM company_lines WHERE value <> (SELECT value FROM header)"""


def drop_malformed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-header lines with at least ten comma-separated fields, split."""
    return text_export.drop_malformed_rows(text_export.company_lines_without_header(spark, tables_dir))


DROP_MALFORMED_ROWS_SQL = "WITH " + LOADED_LINES + "\nSELECT line_no, fields FROM wellformed"


def parse_company_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed export lines typed into the ten record fields."""
    return text_export.companies_from_lines(read_company_lines(spark, tables_dir))


PARSE_COMPANY_ROWS_SQL = (
    "WITH "
    + LOADED_LINES
    + """
SELECT line_no, company_name, description, rating, highly_rated_for, critically_rated_for,
  total_reviews, avg_salary, interviews_taken, total_jobs, total_benefits
FROM loaded"""
)


def clean_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of every export line with its lenient decimal value."""
    fields = text_export.field_values(read_company_lines(spark, tables_dir))
    return fields.select("line_no", "position", "field", clean_double_rule("field").alias("value"))


_EXPLODED_FIELDS = """
exploded AS (
  SELECT line_no,
    CASE WHEN regexp_replace(value, ',+\\z', '') = '' THEN []::VARCHAR[]
      ELSE string_split(regexp_replace(value, ',+\\z', ''), ',') END AS fields
  FROM company_lines
),
fields AS (
  SELECT line_no, CAST(generate_subscripts(fields, 1) - 1 AS INTEGER) AS position, unnest(fields) AS field
  FROM exploded
)"""

CLEAN_DOUBLE_SQL = (
    "WITH "
    + _EXPLODED_FIELDS
    + """
SELECT line_no, position, field,
  CASE WHEN regexp_full_match(regexp_replace(field, '[^0-9.\\-]', '', 'g'), '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
    THEN CAST(regexp_replace(field, '[^0-9.\\-]', '', 'g') AS DOUBLE) ELSE 0e0 END AS value
FROM fields"""
)


def clean_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of every export line with its lenient integer value."""
    fields = text_export.field_values(read_company_lines(spark, tables_dir))
    return fields.select("line_no", "position", "field", clean_long_rule("field").alias("value"))


CLEAN_LONG_SQL = (
    "WITH "
    + _EXPLODED_FIELDS
    + """
SELECT line_no, position, field,
  coalesce(TRY_CAST(regexp_replace(field, '[^0-9]', '', 'g') AS BIGINT), 0) AS value
FROM fields"""
)


def write_results_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the conformed records as CSV to a fresh folder and read them back.

    The whole table is written with one part file per task, since a single
    part file would funnel every row through one writer.
    """
    records = read_company_records(spark, tables_dir).select(*RECORD_ID_COLUMNS)
    path = run_folder(spark, "records-csv")
    csv_sink.write_results_csv(records, path, single_file=False)
    return csv_sink.read_results_csv(spark, path, records.schema)


WRITE_RESULTS_CSV_SQL = "WITH " + CONFORMED_RECORDS + f"\nSELECT {RECORD_SELECT} FROM records"



def audited_company_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the export lines into a table and return the lines that were lost or lost a number."""
    folder = run_folder(spark, "audited-load")
    return load_audit.audited_load(read_company_lines(spark, tables_dir), f"{folder}/records", f"{folder}/problems")


AUDITED_COMPANY_LOAD_SQL = (
    "WITH "
    + LOADED_LINES
    + """,
unread AS (
  SELECT line_no, list_filter([
    CASE WHEN NOT regexp_full_match(rating_digits, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN 2 END,
    CASE WHEN NOT regexp_full_match(reviews_digits, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN 5 END,
    CASE WHEN NOT regexp_full_match(salary_digits, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN 6 END,
    CASE WHEN NOT regexp_full_match(interviews_digits, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN 7 END,
    CASE WHEN TRY_CAST(jobs_digits AS BIGINT) IS NULL THEN 8 END,
    CASE WHEN NOT regexp_full_match(benefits_digits, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN 9 END
  ], lambda p: p IS NOT NULL) AS zeroed
  FROM raw_fields
),
judged AS (
  SELECT l.line_no, l.value,
    CASE WHEN l.value = (SELECT value FROM header) THEN 'header_copy'
      WHEN u.line_no IS NULL THEN 'too_few_fields'
      WHEN len(u.zeroed) > 0 THEN 'unreadable_number' END AS problem,
    coalesce(u.zeroed, []) AS zeroed_fields
  FROM company_lines l LEFT JOIN unread u USING (line_no)
  WHERE l.line_no > (SELECT min(line_no) FROM company_lines)
)
SELECT * FROM judged WHERE problem IS NOT NULL"""
)

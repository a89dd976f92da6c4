"""Readers for the typed Parquet tables.

Readers return lazy DataFrames; Catalyst pushes filters into the Parquet scan
and reads only the columns a query uses. Tables are addressed by folder and
name, so the same code reads a local test folder or a cluster path.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from employer_metrics.schema import conform

COMPANY_RECORDS = "company_records"
COMPANY_LINES = "company_lines"
SALARY_HISTORY = "salary_history"
SECTOR_SALARY_BENCHMARKS = "sector_salary_benchmarks"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_company_records(
    spark: SparkSession,
    tables_dir: str,
    at_least: Mapping[str, float] | None = None,
    above: Mapping[str, float] | None = None,
) -> DataFrame:
    """The typed company table, conformed (no NULL or NaN in record columns).

    ``at_least`` and ``above`` name lower bounds that the caller's own filter
    will apply to conformed numbers (``value >= bound`` and ``value > bound``).
    A filter on a conformed column is an expression Parquet cannot evaluate,
    but for a positive bound (or ``> 0``) a NULL or NaN, which conforms to 0,
    can never pass, so the same bound on the stored column is implied. That
    stored-column bound is applied before conforming, where it reaches the
    Parquet reader and lets it skip row groups. The caller's exact filter on
    conformed values still decides; these bounds only drop rows it would drop.
    """
    raw = read_table(spark, tables_dir, COMPANY_RECORDS)
    for name, bound in (at_least or {}).items():
        if bound > 0:
            raw = raw.where(F.col(name) >= F.lit(float(bound)))
    for name, bound in (above or {}).items():
        if bound >= 0:
            raw = raw.where(F.col(name) > F.lit(float(bound)))
    return conform(raw)


def read_raw_company_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed company table exactly as stored."""
    return read_table(spark, tables_dir, COMPANY_RECORDS)


def read_company_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export lines as ``(line_no, value)``."""
    return read_table(spark, tables_dir, COMPANY_LINES)


def read_salary_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly salary per company as ``(company_id, period, salary)``."""
    return read_table(spark, tables_dir, SALARY_HISTORY)


def read_sector_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The caller-supplied ``(sector, average_salary)`` lookup table."""
    return read_table(spark, tables_dir, SECTOR_SALARY_BENCHMARKS)

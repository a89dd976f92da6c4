"""Loading the comma-separated company export into typed records.

The export is plain text with no reliable quoting. Loading follows fixed
rules: the first line is the header and every line equal to it is dropped
(concatenated exports repeat it); each other line is split at every comma,
trailing empty fields are removed, lines with fewer than ten fields are
dropped silently, and fields 0-9 are typed by position. Numbers are parsed
leniently (junk becomes 0), so the loaded table holds no NULLs.

The steps are DataFrame transforms that work both on text files
(``spark.read.text``) and on tables of ``(line_no, value)`` rows, and they
carry any extra column (such as ``line_no``) through.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from employer_metrics.functions.parsing import clean_double, clean_long, split_fields, trim_control
from employer_metrics.schema import RECORD_COLUMNS, RECORD_FIELDS
from employer_metrics.sources.tables import read_company_lines

MIN_FIELDS = 10

_TEXT_FIELDS = {"company_name", "description", "highly_rated_for", "critically_rated_for"}


def _require_path(path: str) -> None:
    if path is None or not str(path).strip():
        raise ValueError("file path must not be blank")


def read_export_text(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text file (or a folder of text files) as ``(value)``.

    Raises FileNotFoundError when nothing exists at ``path``.
    """
    _require_path(path)
    try:
        return spark.read.text(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"no export file at {path}") from exc


def export_header(spark: SparkSession, path: str) -> str:
    """The first line of the export: the first line of its first file by name.

    Only the first split of that file is read, and only up to its first line.
    Raises ValueError when the export holds no line at all.
    """
    files = sorted(read_export_text(spark, path).inputFiles())
    for file in files:
        first = (
            spark.read.text(file)
            .where(F.col("_metadata.file_block_start") == 0)
            .limit(1)
            .collect()
        )
        if first:
            return first[0]["value"]
    raise ValueError(f"export at {path} is empty")


def first_line_value(lines: DataFrame, order: str = "line_no") -> Column:
    """The value of the line with the smallest ``order``, as a scalar subquery.

    The smallest ``order`` is found first, from that column alone; ``value``
    is then read only where it can occur. Nothing is joined or sent through
    the driver.
    """
    smallest = lines.agg(F.min(order)).scalar()
    return lines.where(F.col(order) == smallest).agg(F.min("value")).scalar()


def drop_header_lines(lines: DataFrame, header: str | Column) -> DataFrame:
    """Drop every line exactly equal to ``header``; all other lines stay as they are."""
    header_col = F.lit(header) if isinstance(header, str) else header
    return lines.where(F.col("value") != header_col)


def drop_malformed_rows(lines: DataFrame, min_fields: int = MIN_FIELDS) -> DataFrame:
    """Add ``fields`` (the comma-split line) and keep lines with enough fields.

    Extra fields are kept; a blank line, a short line and a ten-field line
    whose last field is empty are dropped.
    """
    return (
        lines.select(*[c for c in lines.columns if c != "value"], split_fields("value").alias("fields"))
        .where(F.size("fields") >= min_fields)
    )


def typed_fields(fields: Column | str = "fields") -> list[Column]:
    """The ten record columns typed from fields 0-9 of a split line.

    Texts are trimmed; numbers need no trimming, as their rules delete every
    character that is not part of a number.
    """
    arr = F.col(fields) if isinstance(fields, str) else fields
    out = []
    for position, (name, dtype) in enumerate(RECORD_FIELDS):
        raw = F.get(arr, position)
        if name in _TEXT_FIELDS:
            value = trim_control(raw)
        elif dtype.typeName() == "long":
            value = clean_long(raw)
        else:
            value = clean_double(raw)
        out.append(value.alias(name))
    return out


def parse_company_rows(rows: DataFrame) -> DataFrame:
    """Type each split line into the ten record columns; further fields are ignored.

    Columns other than ``fields`` (such as ``line_no``) come first, unchanged.
    """
    keep = [c for c in rows.columns if c != "fields"]
    return rows.select(*keep, *typed_fields("fields"))


def load_companies(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw export text file into the ten typed record columns.

    Fails on a missing or empty file. The header line is read once; the rest
    is a lazy text scan, a filter and one projection in one codegen stage, so
    the load scales with the number of file splits.
    """
    header = export_header(spark, path)
    lines = read_export_text(spark, path)
    return parse_company_rows(drop_malformed_rows(drop_header_lines(lines, header))).select(
        *RECORD_COLUMNS
    )


def companies_from_lines(lines: DataFrame) -> DataFrame:
    """Load records from a ``(line_no, value)`` table; the header is the first line_no.

    Returns ``line_no`` and the ten record columns.
    """
    kept = drop_header_lines(lines, first_line_value(lines))
    return parse_company_rows(drop_malformed_rows(kept))


def company_lines_without_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_company_lines(spark, tables_dir)
    return drop_header_lines(lines, first_line_value(lines))


def field_values(lines: DataFrame) -> DataFrame:
    """One row per comma-separated field of every line: ``(line_no, position, field)``.

    Trailing empty fields are removed first, as when loading.
    """
    return lines.select("line_no", F.posexplode(split_fields("value")).alias("position", "field"))

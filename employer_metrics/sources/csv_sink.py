"""Writing flat results as comma-separated text, and reading them back.

A result folder holds CSV part files with a header line. Writing replaces
whatever the folder held before. By default the result is written as one
part file, which suits the small report tables; large row-level results
should pass ``single_file=False`` so that every task writes its own part.

Texts are quoted and quotes doubled, so commas, quotes and line breaks in a
value survive a round trip, and surrounding spaces are kept. Empty strings are written as ``""`` and NULLs
as nothing, and :func:`read_results_csv` keeps the two apart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_QUOTE = '"'


def _require_path(path: str) -> None:
    if path is None or not str(path).strip():
        raise ValueError("output path must not be blank")


def write_results_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``df`` under ``path`` as CSV with a header, replacing earlier output."""
    _require_path(path)
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", _QUOTE)
        .option("escape", _QUOTE)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_results_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a folder written by :func:`write_results_csv` with the given schema.

    The NULL marker is new for each read, so that no text equals it; a quoted
    empty field then reads back as "" and an unquoted empty one as NULL.
    """
    _require_path(path)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", _QUOTE)
        .option("escape", _QUOTE)
        .option("multiLine", True)
        .option("nullValue", uuid.uuid4().hex)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )

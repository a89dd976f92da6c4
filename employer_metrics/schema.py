"""The company record, its Spark schema, and the conform step.

A company record has ten fields, always in this order. Text exports bind
them by position; typed tables carry them by name next to identifiers such
as ``record_id`` and ``company_id``.

Every analysis treats a missing number as 0 and a missing text as "".
Typed sources such as Parquet can hold NULL and NaN, so :func:`conform`
maps them to those values once, at the boundary. In Spark ``NaN >= 4.0`` is
true and ``least(NULL, 50)`` is 50, so skipping this step would silently
put NaN ratings in the top band and give NULL salaries full points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The ten record fields, in export order, with their types.
RECORD_FIELDS: list[tuple[str, DataType]] = [
    ("company_name", StringType()),
    ("description", StringType()),
    ("rating", DoubleType()),
    ("highly_rated_for", StringType()),
    ("critically_rated_for", StringType()),
    ("total_reviews", DoubleType()),
    ("avg_salary", DoubleType()),
    ("interviews_taken", DoubleType()),
    ("total_jobs", LongType()),
    ("total_benefits", DoubleType()),
]

RECORD_COLUMNS: list[str] = [name for name, _ in RECORD_FIELDS]

RECORD_SCHEMA = StructType([StructField(name, dtype, True) for name, dtype in RECORD_FIELDS])

# The typed table adds identifiers and the scrape time around the record.
RECORD_ID_COLUMNS = ["record_id"] + RECORD_COLUMNS


def zero_if_missing(c: Column | str) -> Column:
    """A double column with NULL and NaN replaced by 0.0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))


def empty_if_missing(c: Column | str) -> Column:
    """A string column with NULL replaced by the empty string."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(""))


def _conform_column(name: str, dtype: DataType) -> Column:
    if isinstance(dtype, StringType):
        return empty_if_missing(name).alias(name)
    if isinstance(dtype, DoubleType):
        return zero_if_missing(name).alias(name)
    if isinstance(dtype, LongType):
        return F.coalesce(F.col(name), F.lit(0).cast("bigint")).alias(name)
    return F.col(name)


def conform(df: DataFrame) -> DataFrame:
    """Return ``df`` with NULL/NaN record numbers as 0 and NULL record texts as "".

    Only the ten record columns are touched; any other column (identifiers,
    timestamps, labels) passes through unchanged, and column order is kept.
    Strings keep their case and padding; negative and out-of-range numbers
    stay as they are. Conforming twice gives the same rows. The step is a
    single projection, so Catalyst fuses it into the scan's codegen stage
    and still prunes the columns a later step does not use.
    """
    types = dict(RECORD_FIELDS)
    return df.select(
        *[
            _conform_column(name, types[name]) if name in types else F.col(name)
            for name in df.columns
        ]
    )

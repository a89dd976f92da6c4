"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from employer_metrics.workspace import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    This cuts the lineage: what follows neither repeats the work nor depends
    on the executors that did it.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def body(text: str = "text") -> Column:
    """A document's text; a missing one counts as empty."""
    return F.coalesce(F.col(text), F.lit(""))


def id_remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the id's decimal digits modulo ``divisor``: a fixed split into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor

"""Setting records with impossible values aside before they reach any analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RATING = 5.0
NUMBER_COLUMNS = ("rating", "total_reviews", "avg_salary", "interviews_taken", "total_jobs", "total_benefits")


def impossible(name: str) -> Column:
    """Whether a column holds a value that can't be: negative, infinite, or a rating over 5. Missing ones can."""
    value = F.col(name).cast("double")
    most = value > F.lit(MAX_RATING) if name == "rating" else value == float("inf")
    return F.coalesce(((value < 0) | most) & ~F.isnan(value), F.lit(False))


def impossible_values(df: DataFrame) -> DataFrame:
    """``(record_id, field, value)`` for each impossible value; copies of a record give it once."""
    found = [F.when(impossible(c), F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("value"))) for c in NUMBER_COLUMNS]
    rows = df.select("record_id", F.explode(F.array_compact(F.array(*found))).alias("found"))
    return rows.select("record_id", "found.field", "found.value").distinct()


def split_valid(df: DataFrame, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Write each record, unchanged, to one of two Parquet tables; return what is wrong with the quarantined ones.

    Both tables replace what an earlier run wrote there.
    """
    wrong = F.lit(False)
    for name in NUMBER_COLUMNS:
        wrong = wrong | impossible(name)
    df.where(~wrong).write.mode("overwrite").parquet(accepted_path)
    df.where(wrong).write.mode("overwrite").parquet(quarantine_path)
    return impossible_values(df.sparkSession.read.schema(df.schema).parquet(quarantine_path))

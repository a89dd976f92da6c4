"""Numbers of listings that are really known, and their medians per employer.

These operators take company records as stored. A number is known if it is
finite and above 0, a rating only up to 5.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from employer_metrics.operators.aggregates import exact_median

MAX_RATING = 5.0


def known(name: str) -> Column:
    """The column's value, or NULL if it is unknown."""
    value = F.col(name)
    most = value <= F.lit(MAX_RATING) if name == "rating" else value < float("inf")
    return F.when((value > 0) & most & ~F.isnan(name), value)


def distinct_listings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of each record_id once, however often the listing was delivered."""
    return df.select("record_id", *columns).dropDuplicates(["record_id"])


def known_medians(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``(by..., columns...)``: exact medians of the known values; groups that lack one are left out.

    All columns go through one aggregation per (group, column, value), so a
    very large employer is counted in every task before the shuffle.
    """
    values = F.array(*[F.struct(F.lit(c).alias("name"), known(c).cast("double").alias("value")) for c in columns])
    rows = df.select(*by, F.explode(values).alias("known")).select(*by, "known.name", "known.value")
    medians = exact_median(rows, "value", [*by, "name"])
    return (
        medians.groupBy(*by)
        .agg(*[F.max(F.when(F.col("name") == c, F.col("median"))).alias(c) for c in columns])
        .dropna(subset=list(columns))
    )

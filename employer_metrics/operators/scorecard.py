"""Per-sector scorecard combining counts, means and the high-potential screen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from employer_metrics.functions.scores import attractiveness_score
from employer_metrics.operators.joins import high_potential_condition, with_sector_salary_average


def sector_scorecard(df: DataFrame) -> DataFrame:
    """One row per broad sector with at least one record.

    Columns: ``companies`` (all rows), ``avg_salary`` and ``avg_rating``
    (means of the positive values, NULL if none), ``avg_attractiveness``
    (mean score over all rows) and ``high_potential`` (rows passing the
    high-potential screen). The screen needs each sector's mean salary
    first, so the records are read twice: once for the (at most six) sector
    means, which are broadcast, and once for everything else in a single
    partial aggregation.
    """
    enriched = with_sector_salary_average(df, how="left")
    return enriched.groupBy("broad_sector").agg(
        F.count(F.lit(1)).alias("companies"),
        F.avg(F.when(F.col("avg_salary") > 0, F.col("avg_salary"))).alias("avg_salary"),
        F.avg(F.when(F.col("rating") > 0, F.col("rating"))).alias("avg_rating"),
        F.avg(attractiveness_score()).alias("avg_attractiveness"),
        F.count(F.when(high_potential_condition(), F.lit(1))).alias("high_potential"),
    )

"""Bundled summaries that share one aggregation.

The summary needs the record count, the mean rating, the counts per sector
and per rating band, and the mean salary per sector. All of them roll up
from one aggregation at (sector, rating band) grain, which has at most 36
rows, so the records are scanned once for all five, plus once for the
top-rated list.

Operators expect conformed records (see :func:`employer_metrics.schema.conform`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from employer_metrics.functions.labels import broad_sector
from employer_metrics.operators.aggregates import sector_band_totals
from employer_metrics.operators.rankings import TOP_SECTORS, rating_leaderboard

SUMMARY_TOP_RATED = 5


def _mean(sum_col: str, count_col: str) -> Column:
    total = F.sum(count_col)
    return F.when(total > 0, F.sum(sum_col) / total)


def _no_label() -> Column:
    return F.lit(None).cast("string")


def _no_position() -> Column:
    return F.lit(None).cast("int")


def _rows(df: DataFrame, metric: str, label: Column, position: Column, value: Column) -> DataFrame:
    return df.select(
        F.lit(metric).alias("metric"),
        label.cast("string").alias("label"),
        position.cast("int").alias("position"),
        value.cast("double").alias("value"),
    )


# Rollup levels of label_rollups: grouping ids over (broad_sector, rating_category).
SECTOR_LEVEL = 1
BAND_LEVEL = 2
TOTAL_LEVEL = 3


def label_rollups(df: DataFrame) -> DataFrame:
    """Per sector, per rating band and overall, in one pass over the records.

    Returns ``(level, label, companies, avg_rating, avg_salary, position)``:
    ``level`` is SECTOR_LEVEL, BAND_LEVEL or TOTAL_LEVEL, ``label`` the sector
    or band (NULL for the total), the means are over positive values (NULL if
    none), and ``position`` ranks the rows of a level by count descending,
    then label. The records are aggregated once at (sector, band) grain, at
    most 36 rows; grouping sets roll that up to all three levels in one more
    aggregation, and the ranking window is partitioned by level. An empty
    table has the total row alone, with a count of 0.
    """
    totals = sector_band_totals(df)
    # Grouping sets over no rows have no total, so one row without companies always takes part.
    nothing = df.sparkSession.range(1).select(
        *(F.lit(0 if f.name == "companies" else None).cast(f.dataType).alias(f.name) for f in totals.schema)
    )
    rolled = (
        totals.unionByName(nothing)
        .groupingSets([["broad_sector"], ["rating_category"], []], "broad_sector", "rating_category")
        .agg(
            F.grouping_id().alias("level"),
            F.sum("companies").alias("companies"),
            _mean("rating_sum", "rating_count").alias("avg_rating"),
            _mean("salary_sum", "salary_count").alias("avg_salary"),
        )
        .select(
            F.col("level").cast("int").alias("level"),
            F.coalesce("broad_sector", "rating_category").alias("label"),
            "companies",
            "avg_rating",
            "avg_salary",
        )
    )
    rolled = rolled.where((F.col("companies") > 0) | (F.col("level") == TOTAL_LEVEL))
    rank = Window.partitionBy("level").orderBy(F.desc("companies"), F.asc("label"))
    return rolled.withColumn("position", F.row_number().over(rank))


def ranked_distributions(df: DataFrame) -> DataFrame:
    """Sector counts and rating-band counts, each ranked on its own, without limit.

    Returns ``(distribution, position, label, companies)``.
    """
    return (
        label_rollups(df)
        .where(F.col("level") != TOTAL_LEVEL)
        .select(
            F.when(F.col("level") == SECTOR_LEVEL, F.lit("sector")).otherwise(F.lit("rating_band")).alias("distribution"),
            F.col("position").cast("int").alias("position"),
            "label",
            "companies",
        )
    )


def _metric(name: str, label: Column, position: Column, value: Column) -> Column:
    return F.struct(
        F.lit(name).alias("metric"),
        label.cast("string").alias("label"),
        position.cast("int").alias("position"),
        value.cast("double").alias("value"),
    )


def analytics_summary(df: DataFrame, top_n: int = SUMMARY_TOP_RATED, ranked: bool = False) -> DataFrame:
    """Long-form summary ``(metric, label, position, value)``.

    Metrics: ``company_count``; ``average_rating`` (mean positive rating);
    ``sector_count`` per broad sector; ``top_rated`` (name, 1..top_n, rating);
    ``rating_band`` per rating band; ``sector_avg_salary`` per sector with a
    positive salary. Counts become doubles. With ``ranked=True`` the sector
    and band rows carry their rank by count (descending, then label).

    Everything but the top list comes from :func:`label_rollups`; each rollup
    row is turned into its metric rows with one ``explode``.
    """
    level, label = F.col("level"), F.col("label")
    position = F.col("position") if ranked else _no_position()
    metrics = (
        F.when(
            level == SECTOR_LEVEL,
            F.array(
                _metric("sector_count", label, position, F.col("companies")),
                _metric("sector_avg_salary", label, _no_position(), F.col("avg_salary")),
            ),
        )
        .when(level == BAND_LEVEL, F.array(_metric("rating_band", label, position, F.col("companies"))))
        .otherwise(
            F.array(
                _metric("company_count", _no_label(), _no_position(), F.col("companies")),
                _metric("average_rating", _no_label(), _no_position(), F.col("avg_rating")),
            )
        )
    )
    rolled = (
        label_rollups(df)
        .select(F.explode(metrics).alias("m"))
        .select("m.*")
        .where((F.col("metric") != "sector_avg_salary") | F.col("value").isNotNull())
    )
    top_rows = _rows(
        rating_leaderboard(df, top_n), "top_rated", F.col("company_name"), F.col("position"), F.col("rating")
    )
    return rolled.unionByName(top_rows)


def sector_overview(df: DataFrame, k: int = TOP_SECTORS) -> DataFrame:
    """Per broad sector: count, mean positive salary and its top-k ranks.

    Returns ``(broad_sector, companies, avg_salary, count_rank, salary_rank)``;
    ``avg_salary`` is NULL for a sector without a positive salary, and a rank
    is NULL outside the top k. One partial aggregation yields at most six
    rows, which the two ranking windows then order.
    """
    sectors = df.groupBy(broad_sector().alias("broad_sector")).agg(
        F.count(F.lit(1)).alias("companies"),
        F.avg(F.when(F.col("avg_salary") > 0, F.col("avg_salary"))).alias("avg_salary"),
    )
    by_count = F.row_number().over(Window.orderBy(F.desc("companies"), F.asc("broad_sector")))
    by_salary = F.row_number().over(Window.orderBy(F.desc_nulls_last("avg_salary"), F.asc("broad_sector")))
    return sectors.select(
        "broad_sector",
        "companies",
        "avg_salary",
        F.when(by_count <= k, by_count).cast("int").alias("count_rank"),
        F.when(F.col("avg_salary").isNotNull() & (by_salary <= k), by_salary).cast("int").alias("salary_rank"),
    )

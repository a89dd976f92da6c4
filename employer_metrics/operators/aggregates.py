"""Counts, means, medians and distributions over company records.

Grouping keys are the fixed label sets of :mod:`employer_metrics.functions.labels`
(six sectors, six rating bands, ...), so every grouped result has a handful of
rows however large the input is. Spark aggregates each task's rows first
(partial aggregation) and shuffles only one small buffer per key and task;
a sector that holds most of the rows costs no more than a small one.

Populations differ on purpose: counts use every row, mean rating uses
``rating > 0``, sector salary uses ``avg_salary > 0``, and medians and
benchmarks use the "valid" rows with both positive.

Operators expect conformed records (see :func:`employer_metrics.schema.conform`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from employer_metrics.functions.labels import (
    broad_sector,
    growth_potential,
    popularity_category,
    rating_category,
    salary_category,
)

# Relative accuracy parameter of the approximate median (error about 1/accuracy of the rank).
APPROX_MEDIAN_ACCURACY = 10000


def valid_record() -> Column:
    """Rows that carry both a rating and a salary."""
    return (F.col("rating") > 0) & (F.col("avg_salary") > 0)


def _positive(name: str) -> Column:
    return F.when(F.col(name) > 0, F.col(name))


def company_count(df: DataFrame) -> DataFrame:
    """One row: ``companies``, the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("companies"))


def count_by(df: DataFrame, label: Column, name: str) -> DataFrame:
    """Rows per value of ``label``: ``(name, companies)``."""
    return df.groupBy(label.alias(name)).agg(F.count(F.lit(1)).alias("companies"))


def sector_counts(df: DataFrame) -> DataFrame:
    return count_by(df, broad_sector(), "broad_sector")


def rating_distribution(df: DataFrame) -> DataFrame:
    return count_by(df, rating_category(), "rating_category")


def popularity_distribution(df: DataFrame) -> DataFrame:
    return count_by(df, popularity_category(), "popularity_category")


def growth_potential_distribution(df: DataFrame) -> DataFrame:
    return count_by(df, growth_potential(), "growth_potential")


def salary_distribution(df: DataFrame) -> DataFrame:
    """Rows per salary band, ordered by band label descending (binary order)."""
    return count_by(df, salary_category(), "salary_category").orderBy(F.desc("salary_category"))


def sector_rating_matrix(df: DataFrame) -> DataFrame:
    """Rows per (broad sector, rating band) pair that occurs."""
    return df.groupBy(
        broad_sector().alias("broad_sector"), rating_category().alias("rating_category")
    ).agg(F.count(F.lit(1)).alias("companies"))


def sector_avg_salary(df: DataFrame) -> DataFrame:
    """Mean positive salary per broad sector; sectors without one are absent."""
    return (
        df.where(F.col("avg_salary") > 0)
        .groupBy(broad_sector().alias("broad_sector"))
        .agg(F.avg("avg_salary").alias("avg_salary"))
    )


def average_rating(df: DataFrame) -> DataFrame:
    """One row: ``avg_rating``, the mean positive rating (NULL if none)."""
    return df.agg(F.avg(_positive("rating")).alias("avg_rating"))


def with_running_counts(counts: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``_middle``: whether a ``(by..., value, _n)`` row holds a middle rank of its group.

    A running count over each group's distinct values, in value order, gives
    the ranks each row covers; the middle ranks are ``(n + 1) // 2`` and
    ``n // 2 + 1``, the same rank for an odd count. The running count is a
    sort-based window that spills to disk, so memory does not grow with the
    number of distinct values.
    """
    keys = list(by)
    order = Window.partitionBy(*keys).orderBy(value) if keys else Window.orderBy(value)
    upto = F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("_n").over(Window.partitionBy(*keys) if keys else Window.partitionBy())
    running = counts.withColumn("_upto", upto).withColumn("_total", total)
    low_rank = F.floor((F.col("_total") + 1) / 2)
    high_rank = F.floor(F.col("_total") / 2) + 1
    first_rank = F.col("_upto") - F.col("_n") + 1
    middle = ((first_rank <= low_rank) & (F.col("_upto") >= low_rank)) | (
        (first_rank <= high_rank) & (F.col("_upto") >= high_rank)
    )
    return running.withColumn("_middle", middle)


def middle_value(value: str) -> Column:
    """Aggregate over :func:`with_running_counts` rows: the median (mean of the middle two)."""
    picked = F.when(F.col("_middle"), F.col(value).cast("double"))
    return (F.min(picked) + F.max(picked)) / 2


def median_from_counts(counts: DataFrame, value: str, by: Sequence[str] = (), name: str = "median") -> DataFrame:
    """Exact median per group from a table of ``(by..., value, _n)`` row counts.

    With no grouping, an empty table gives one NULL.
    """
    running = with_running_counts(counts, value, by)
    return running.groupBy(*by).agg(middle_value(value).alias(name)) if by else running.agg(
        middle_value(value).alias(name)
    )


def exact_median(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group of ``by`` (one row overall when ``by`` is empty).

    Rows are first counted per (group, value), a partial aggregation that
    shuffles one row per distinct value and task; :func:`median_from_counts`
    then finds the middle. Groups without rows are absent; with no grouping,
    an empty input gives one NULL.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    return median_from_counts(counts, value, by, name)


def median_rating(df: DataFrame) -> DataFrame:
    """One row: the exact median rating of the valid rows (NULL if none).

    See :func:`exact_median`; memory stays bounded however many distinct
    ratings there are. An even count gives the mean of the middle two.
    """
    return exact_median(df.where(valid_record()), "rating", name="median_rating")


def approx_median_rating(df: DataFrame, accuracy: int = APPROX_MEDIAN_ACCURACY) -> DataFrame:
    """One row: an approximate median of the valid ratings, in bounded memory.

    ``percentile_approx`` keeps a fixed-size quantile summary per task, so
    it suits inputs with many distinct values; its rank error is about
    ``n / accuracy``.
    """
    return df.where(valid_record()).agg(
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating")
    )


def _benchmark_counts(valid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Valid rows per (keys, rating) with the sums the benchmark means need."""
    return valid.groupBy(*keys, "rating").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("total_reviews").alias("_reviews"),
        F.sum("avg_salary").alias("_salary"),
        F.sum("total_benefits").alias("_benefits"),
    )


def _benchmark_means() -> list[Column]:
    rows = F.sum("_n")
    return [
        (F.sum("_reviews") / rows).alias("avg_reviews"),
        (F.sum("_salary") / rows).alias("avg_salary"),
        (F.sum("_benefits") / rows).alias("avg_benefits"),
    ]


def industry_benchmarks(df: DataFrame) -> DataFrame:
    """One row over the valid rows: median rating and mean reviews, salary, benefits.

    The valid rows are aggregated once per distinct rating, with counts and
    sums. Over that small table a running count marks the middle ranks, and
    one aggregation then yields the exact median and the means, with no join.
    All four are NULL when no row is valid.
    """
    running = with_running_counts(_benchmark_counts(df.where(valid_record()), []), "rating")
    return running.agg(middle_value("rating").alias("median_rating"), *_benchmark_means())


def sector_benchmarks(df: DataFrame) -> DataFrame:
    """The industry benchmarks per broad sector, with the number of valid rows.

    The valid rows are aggregated once per (sector, rating); a running count
    per sector marks the middle ranks, and one aggregation per sector yields
    the count, the exact median and the means. The records are scanned once.
    """
    valid = df.where(valid_record()).withColumn("broad_sector", broad_sector())
    running = with_running_counts(_benchmark_counts(valid, ["broad_sector"]), "rating", ["broad_sector"])
    return running.groupBy("broad_sector").agg(
        F.sum("_n").alias("valid_companies"), middle_value("rating").alias("median_rating"), *_benchmark_means()
    )


def sector_band_totals(df: DataFrame) -> DataFrame:
    """Partial sums per (broad sector, rating band): the basis of the summary.

    At most 36 rows. Counts, mean rating, sector counts, rating bands and
    sector salaries all derive from this one aggregation, so a summary built
    on it scans the records once for all of them.
    """
    return df.groupBy(
        broad_sector().alias("broad_sector"), rating_category().alias("rating_category")
    ).agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum(_positive("rating")).alias("rating_sum"),
        F.count(_positive("rating")).alias("rating_count"),
        F.sum(_positive("avg_salary")).alias("salary_sum"),
        F.count(_positive("avg_salary")).alias("salary_count"),
    )


def distinct_record_counts(df: DataFrame) -> DataFrame:
    """Per broad sector: all rows and distinct ``record_id`` values.

    Re-delivered listings are exact copies sharing a record_id, so the gap
    between the two counts is what re-delivery adds to every count. Spark
    removes repeated (sector, record_id) pairs in each task before the
    shuffle, so copies of a listing travel once per task.
    """
    return df.groupBy(broad_sector().alias("broad_sector")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("record_id").alias("distinct_records"),
    )


def sector_review_weighted_rating(df: DataFrame) -> DataFrame:
    """Per broad sector: mean positive rating, plain and weighted by review count.

    The weighted mean counts rows with a positive rating and a positive
    review count, each weighted by its reviews; it is NULL when there are
    none. Returns ``(broad_sector, rated, avg_rating, reviews, weighted_rating)``.
    """
    rated = F.col("rating") > 0
    weighted = rated & (F.col("total_reviews") > 0)
    reviews = F.sum(F.when(weighted, F.col("total_reviews")))
    return df.groupBy(broad_sector().alias("broad_sector")).agg(
        F.count(F.when(rated, F.lit(1))).alias("rated"),
        F.avg(F.when(rated, F.col("rating"))).alias("avg_rating"),
        reviews.alias("reviews"),
        (F.sum(F.when(weighted, F.col("rating") * F.col("total_reviews"))) / reviews).alias("weighted_rating"),
    )


def sector_company_counts(df: DataFrame) -> DataFrame:
    """Per broad sector: listing rows and distinct company_ids.

    An employer listing many profiles counts once per sector it appears in.
    Repeated (sector, company) pairs are removed in each task before the
    shuffle, so an employer with a large share of all rows sends one pair
    per sector and task.
    """
    return df.groupBy(broad_sector().alias("broad_sector")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("company_id").alias("companies"),
    )

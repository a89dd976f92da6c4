"""Row filters, screens and the two combinators.

Conditions are boolean Spark columns, so any number of them fuse into one
``Filter`` that Catalyst can push towards the scan (plain comparisons on
stored columns reach the Parquet reader as pushed filters). Spark promises no
evaluation order inside a conjunction, so every condition here is safe on
its own.

Operators expect conformed records (see :func:`employer_metrics.schema.conform`).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from employer_metrics.functions.labels import sector_label
from employer_metrics.functions.scores import popularity_score

# Share of the industry average that counts as competitive benefits.
COMPETITIVE_BENEFITS_SHARE = 0.9
# Ratings are on a 0..5 scale when a screen validates its bound.
MIN_RATING_BOUNDS = (0.0, 5.0)
# Popularity score a screened record needs.
SCREEN_MIN_POPULARITY = 50


def min_rating(bound: float) -> Column:
    """``rating >= bound``; the bound is not validated."""
    return F.col("rating") >= F.lit(float(bound))


def min_salary(bound: float) -> Column:
    """``avg_salary >= bound``."""
    return F.col("avg_salary") >= F.lit(float(bound))


def sector_is(sector: str, level: str = "fine") -> Column:
    """The record's fine or broad sector equals ``sector``, ignoring case.

    The argument is not trimmed. The two label sets share no label, so a
    broad label never matches at the fine level and vice versa.
    """
    return F.lower(sector_label(level)) == F.lower(F.lit(sector))


def min_popularity(score: int) -> Column:
    """``popularity_score >= score``."""
    return popularity_score() >= F.lit(score)


def combine_filters(*conditions: Column) -> Column:
    """The conjunction of one or more conditions; an empty list is an error."""
    if not conditions:
        raise ValueError("combine_filters needs at least one condition")
    return reduce(and_, conditions)


def chain_transforms(
    *transforms: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame], DataFrame]:
    """Compose table transforms, applied left to right; an empty chain is an error."""
    if not transforms:
        raise ValueError("chain_transforms needs at least one transform")

    def chained(df: DataFrame) -> DataFrame:
        for transform in transforms:
            df = df.transform(transform)
        return df

    return chained


def filter_min_rating(df: DataFrame, bound: float) -> DataFrame:
    return df.where(min_rating(bound))


def filter_min_salary(df: DataFrame, bound: float) -> DataFrame:
    return df.where(min_salary(bound))


def filter_sector(df: DataFrame, sector: str, level: str = "fine") -> DataFrame:
    return df.where(sector_is(sector, level))


def competitive_benefits(df: DataFrame, industry_average: float | Column) -> DataFrame:
    """Add ``competitive``: benefits reach 90% of the industry average.

    A literal average must not be negative. A column average (such as a
    scalar subquery) may be NULL, in which case no record is competitive.
    """
    if not isinstance(industry_average, Column):
        if industry_average is None or industry_average < 0:
            raise ValueError("industry average must be a number >= 0")
        industry_average = F.lit(float(industry_average))
    flag = F.col("total_benefits") >= industry_average * F.lit(COMPETITIVE_BENEFITS_SHARE)
    return df.withColumn("competitive", F.coalesce(flag, F.lit(False)))


def screen_condition(
    rating_bound: float,
    sector: str,
    level: str = "fine",
    popularity_bound: int = SCREEN_MIN_POPULARITY,
) -> Column:
    """Rated at least ``rating_bound``, in ``sector``, and popular enough."""
    low, high = MIN_RATING_BOUNDS
    if rating_bound is None or not (low <= rating_bound <= high):
        raise ValueError(f"minimum rating must lie in {low}..{high}")
    if sector is None or not sector.strip():
        raise ValueError("sector must not be blank")
    return combine_filters(
        min_rating(rating_bound), sector_is(sector, level), min_popularity(popularity_bound)
    )


def screen_companies(
    df: DataFrame,
    rating_bound: float,
    sector: str,
    level: str = "fine",
    popularity_bound: int = SCREEN_MIN_POPULARITY,
) -> DataFrame:
    """Well-rated, popular records of one sector."""
    return df.where(screen_condition(rating_bound, sector, level, popularity_bound))


def count_sector_rated(
    df: DataFrame, sector: str, rating_bound: float, level: str = "fine"
) -> DataFrame:
    """One row, ``companies``: records of ``sector`` rated at least ``rating_bound``.

    There is no popularity condition. The count is a partial aggregate in
    each task, so only one number per task is shuffled.
    """
    return df.where(combine_filters(sector_is(sector, level), min_rating(rating_bound))).agg(
        F.count(F.lit(1)).alias("companies")
    )

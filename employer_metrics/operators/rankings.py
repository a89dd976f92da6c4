"""Top-n lists and numbered rankings.

A global top-n is ``orderBy(...).limit(n)``, which Spark runs as
``TakeOrderedAndProject``: every task keeps its own n best rows and only
those are merged, so nothing is fully sorted. Positions are then numbered
over those n rows. A top-n per group is a ``row_number`` window with a
``position <= k`` filter, which Spark turns into a ``WindowGroupLimit``
that keeps k rows per group in each task before the shuffle, so a huge group
sends no more than k rows per task.

Ties at a cut are broken by name (or id) ascending in binary string order.
Operators expect conformed records (see :func:`employer_metrics.schema.conform`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from employer_metrics.functions.labels import broad_sector
from employer_metrics.functions.scores import attractiveness_score

TOP_RATED_DEFAULT = 10
TOP_SECTORS = 5
TOP_PER_SECTOR = 3
TOP_ATTRACTIVE = 10


def _require_positive(n: int, name: str = "n") -> None:
    if n is None or n <= 0:
        raise ValueError(f"{name} must be > 0")


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Prefix ``df`` with a 1-based ``name`` column numbering its rows in ``order``.

    Tied rows get different, consecutive numbers. The window has no
    partition, so it runs in one task: use it only on small, bounded inputs
    such as top-n results or per-label aggregates.
    """
    return df.select(F.row_number().over(Window.orderBy(*order)).alias(name), *df.columns)


def _rating_order() -> list[Column]:
    return [F.desc("rating"), F.asc("company_name")]


def top_by_rating(df: DataFrame, n: int = TOP_RATED_DEFAULT) -> DataFrame:
    """The n best ``(company_name, rating)`` pairs among positive ratings."""
    _require_positive(n)
    return (
        df.where(F.col("rating") > 0)
        .select("company_name", "rating")
        .orderBy(*_rating_order())
        .limit(n)
    )


def rating_leaderboard(df: DataFrame, n: int = TOP_RATED_DEFAULT) -> DataFrame:
    """:func:`top_by_rating` numbered 1..k as ``(position, company_name, rating)``."""
    return number_rows(top_by_rating(df, n), _rating_order())


def top_sectors_by_count(counts: DataFrame, k: int = TOP_SECTORS) -> DataFrame:
    """From ``(broad_sector, companies)``: the k largest, as ``(position, broad_sector, companies)``."""
    _require_positive(k, "k")
    order = [F.desc("companies"), F.asc("broad_sector")]
    return number_rows(counts.orderBy(*order).limit(k), order)


def top_sectors_by_salary(averages: DataFrame, k: int = TOP_SECTORS) -> DataFrame:
    """From ``(broad_sector, avg_salary)``: the k highest, as ``(position, broad_sector, avg_salary)``."""
    _require_positive(k, "k")
    order = [F.desc("avg_salary"), F.asc("broad_sector")]
    return number_rows(averages.orderBy(*order).limit(k), order)


def top_attractive_companies(df: DataFrame, n: int = TOP_ATTRACTIVE) -> DataFrame:
    """The n records with the best attractiveness score; ties by record_id ascending."""
    _require_positive(n)
    order = [F.desc("attractiveness_score"), F.asc("record_id")]
    best = (
        df.select("record_id", "company_name", attractiveness_score().alias("attractiveness_score"))
        .orderBy(*order)
        .limit(n)
    )
    return number_rows(best, order)


def top_rated_per_sector(df: DataFrame, k: int = TOP_PER_SECTOR) -> DataFrame:
    """The k best-rated records of each broad sector, among positive ratings.

    Returns ``(broad_sector, position, company_name, rating)``.
    """
    _require_positive(k, "k")
    window = Window.partitionBy("broad_sector").orderBy(*_rating_order())
    return (
        df.where(F.col("rating") > 0)
        .select(broad_sector().alias("broad_sector"), "company_name", "rating")
        .withColumn("position", F.row_number().over(window))
        .where(F.col("position") <= k)
        .select("broad_sector", "position", "company_name", "rating")
    )

"""Company-level and time-based views of the scraped listings.

A company lists many profiles, listings are re-delivered as exact copies, and
about one in fifty arrives late. These operators reduce listings to one per
company and follow sectors month by month. Both are partial aggregations:
a company with a large share of all rows sends one candidate per task.

Operators expect conformed records (see :func:`employer_metrics.schema.conform`).
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from employer_metrics.functions.labels import broad_sector

MICROS_PER_DAY = 86_400_000_000

# A longer time without a listing ends a burst of scraping.
SESSION_GAP = datetime.timedelta(days=7)

PROFILE_COLUMNS = ["record_id", "scraped_at", "company_name", "broad_sector", "rating", "avg_salary", "total_reviews"]


def latest_company_profiles(df: DataFrame) -> DataFrame:
    """The most recently scraped listing of each company_id.

    Ties on ``scraped_at`` go to the larger ``record_id``; copies share a
    record_id, so they never compete. Late arrival does not matter, as the
    choice depends on the scrape time only. Returns ``company_id``, the listing's
    ``record_id``, ``scraped_at``, name, broad sector, rating, salary and
    reviews, and ``listings``, the number of listing rows of the company.
    """
    latest = F.max_by(
        F.struct(*[F.col(c) for c in PROFILE_COLUMNS]),
        F.struct(F.col("scraped_at"), F.col("record_id")),
    )
    return (
        df.withColumn("broad_sector", broad_sector())
        .groupBy("company_id")
        .agg(latest.alias("p"), F.count(F.lit(1)).alias("listings"))
        .select(
            "company_id",
            "p.record_id",
            "p.scraped_at",
            "p.company_name",
            "p.broad_sector",
            "p.rating",
            "p.avg_salary",
            "p.total_reviews",
            "listings",
        )
    )


def monthly_sector_ratings(df: DataFrame) -> DataFrame:
    """Per broad sector and calendar month of ``scraped_at`` (UTC): listings and mean rating.

    Returns ``(broad_sector, month, companies, rated, avg_rating)``: ``month``
    is the first day of the month, ``rated`` the listings with a positive
    rating and ``avg_rating`` their mean (NULL if none). Rows are first
    aggregated by UTC day number, which is integer arithmetic on the stored
    microseconds and independent of the session time zone; only the few
    (sector, day) groups are then mapped to months and merged.
    """
    day = F.floor(F.unix_micros("scraped_at") / F.lit(MICROS_PER_DAY)).cast("int")
    positive = F.when(F.col("rating") > 0, F.col("rating"))
    daily = df.groupBy(broad_sector().alias("broad_sector"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("companies"),
        F.count(positive).alias("rated"),
        F.sum(positive).alias("rating_sum"),
    )
    month = F.trunc(F.date_from_unix_date("day"), "month")
    return (
        daily.groupBy("broad_sector", month.alias("month"))
        .agg(
            F.sum("companies").alias("companies"),
            F.sum("rated").alias("rated"),
            F.sum("rating_sum").alias("rating_sum"),
        )
        .select(
            "broad_sector",
            "month",
            "companies",
            "rated",
            F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).alias("avg_rating"),
        )
    )


def sector_rating_trend(df: DataFrame) -> DataFrame:
    """Per broad sector and quarter (UTC): the mean positive rating and its change.

    The change is from the sector's previous quarter with a rating, NULL for
    the first one. Quarters without a rating are left out. Returns
    ``(broad_sector, quarter, rated, avg_rating, change)``; ``quarter`` is its
    first day.
    """
    rated = F.sum("rated")
    quarters = (
        monthly_sector_ratings(df)
        .where("rated > 0")
        .groupBy("broad_sector", F.trunc("month", "quarter").alias("quarter"))
        .agg(rated.alias("rated"), (F.sum(F.col("avg_rating") * F.col("rated")) / rated).alias("avg_rating"))
    )
    previous = F.lag("avg_rating").over(Window.partitionBy("broad_sector").orderBy("quarter"))
    return quarters.withColumn("change", F.col("avg_rating") - previous)


def scrape_sessions(df: DataFrame, gap: datetime.timedelta = SESSION_GAP) -> DataFrame:
    """The bursts in which each employer was scraped: ``(company_id, first_scraped, last_scraped, listings)``.

    Listings of an employer that lie at most ``gap`` apart, directly or through
    others between them, are one burst. Copies count once, and the order of
    arrival doesn't matter. Listings are first counted by stretches of time as
    long as ``gap``, none of which a burst can end within and begin anew, so a
    very large employer has only a few rows left to be sorted.
    """
    micros = gap // datetime.timedelta(microseconds=1)
    if micros <= 0:
        raise ValueError("gap must be positive")
    time = F.unix_micros("scraped_at")
    stretches = (
        df.select("record_id", "company_id", "scraped_at")
        .dropDuplicates(["record_id"])
        .groupBy("company_id", (time - F.pmod(time, F.lit(micros))).alias("stretch"))
        .agg(F.min("scraped_at").alias("first"), F.max("scraped_at").alias("last"), F.count(F.lit(1)).alias("n"))
    )
    in_order = Window.partitionBy("company_id").orderBy("stretch")
    begins = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order)) > micros
    marked = stretches.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int"))
    return (
        marked.withColumn("session", F.sum("begins").over(in_order))
        .groupBy("company_id", "session")
        .agg(F.min("first").alias("first_scraped"), F.max("last").alias("last_scraped"), F.sum("n").alias("listings"))
        .drop("session")
    )

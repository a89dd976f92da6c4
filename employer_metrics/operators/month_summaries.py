"""Monthly summaries of listings that can be merged for any range of months.

Each month's listings become one row of sketches: small summaries of which
employers were listed, and of how ratings and salaries are distributed. Sketches
of several months merge into one for all of them, so a question about a range
reads a few rows instead of its listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from employer_metrics.operators.known_values import distinct_listings, known
from employer_metrics.operators.profiles import MICROS_PER_DAY

# 2 ** 14 counters: a standard error of 0.8 % in the number of employers.
EMPLOYER_SKETCH_BITS = 14
# Values kept at each level: ranks are right to about half a percent.
VALUE_SKETCH_SIZE = 800


def utc_month(timestamp: str = "scraped_at") -> Column:
    """The first day of the UTC calendar month, whatever the session's time zone."""
    day = F.floor(F.unix_micros(timestamp) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")


def summarise_months(df: DataFrame) -> DataFrame:
    """``(month, employers, ratings, salaries)``: one row of sketches per month of scraping.

    ``df`` holds records as stored; copies count once, and only known ratings
    and salaries count.
    """
    listings = distinct_listings(df, ["company_id", "rating", "avg_salary", "scraped_at"])
    sketch = lambda c: F.kll_sketch_agg_double(known(c), F.lit(VALUE_SKETCH_SIZE))
    return listings.groupBy(utc_month().alias("month")).agg(
        F.hll_sketch_agg("company_id", F.lit(EMPLOYER_SKETCH_BITS)).alias("employers"),
        sketch("rating").alias("ratings"),
        sketch("avg_salary").alias("salaries"),
    )


def add_to_summaries(df: DataFrame, path: str) -> None:
    """Summarise newly delivered listings and add them to the table of summaries at ``path``.

    Listings of earlier deliveries are not read again. A month may have several
    rows, one for each delivery with listings of it; they are merged when read.
    """
    summarise_months(df).write.mode("append").parquet(path)


def _median(sketch: str) -> Column:
    return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(0.5)))


def summarise_ranges(summaries: DataFrame) -> DataFrame:
    """Distinct employers, median rating and median salary for every range of months in ``summaries``.

    Returns ``(first_month, last_month, employers, median_rating,
    median_salary)``, all within the sketches' small errors; a median is NULL
    if no value is known.
    """
    months = summaries.select("month").distinct()
    first, last = (months.select(F.col("month").alias(c)) for c in ("first_month", "last_month"))
    ranges = first.join(last, F.col("first_month") <= F.col("last_month"))
    merged = (
        summaries.join(F.broadcast(ranges), F.col("month").between(F.col("first_month"), F.col("last_month")))
        .groupBy("first_month", "last_month")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("employers")).alias("employers"),
            F.kll_merge_agg_double("ratings").alias("ratings"),
            F.kll_merge_agg_double("salaries").alias("salaries"),
        )
    )
    return merged.select(
        "first_month", "last_month", "employers", _median("ratings").alias("median_rating"), _median("salaries").alias("median_salary")
    )

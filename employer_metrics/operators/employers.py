"""Employers over time, and what reviewers say of them.

Operators expect conformed records (see :func:`employer_metrics.schema.conform`).
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from employer_metrics.functions.labels import broad_sector
from employer_metrics.functions.parsing import trim_control
from employer_metrics.operators.joins import high_potential_condition, join_per_key, with_sector_salary_average
from employer_metrics.operators.profiles import MICROS_PER_DAY


def _topics(column: str) -> Column:
    """The distinct topics of a comma-separated list, without empty ones."""
    trimmed = F.transform(F.split(column, ","), trim_control)
    return F.array_distinct(F.filter(trimmed, lambda topic: topic != ""))


def sector_review_topics(df: DataFrame) -> DataFrame:
    """Per broad sector and topic: the listings praised and criticised for it.

    A topic named twice in one field counts once. Returns ``(broad_sector,
    topic, praised, criticised)``.
    """
    named = lambda column, praised: F.transform(
        _topics(column), lambda topic: F.struct(topic.alias("topic"), F.lit(praised).alias("praised"))
    )
    both = F.concat(named("highly_rated_for", True), named("critically_rated_for", False))
    return (
        df.select(broad_sector().alias("broad_sector"), F.explode(both).alias("t"))
        .groupBy("broad_sector", F.col("t.topic").alias("topic"))
        .agg(F.count_if(F.col("t.praised")).alias("praised"), F.count_if(~F.col("t.praised")).alias("criticised"))
    )


def salary_vs_own_history(df: DataFrame, history: DataFrame) -> DataFrame:
    """Each listing's salary beside its employer's last known yearly salary when it was scraped.

    Only years up to the UTC year of ``scraped_at`` with a positive salary
    count. An employer's few years are gathered into one row first, so the
    join never multiplies listings.
    """
    known = history.where((F.col("salary") > 0) & ~F.isnan("salary"))
    years = known.groupBy("company_id").agg(F.collect_set(F.struct("period", "salary")).alias("years"))
    day = F.floor(F.unix_micros("scraped_at") / F.lit(MICROS_PER_DAY)).cast("int")
    listed = df.select("record_id", "company_id", "avg_salary", F.year(F.date_from_unix_date(day)).alias("year"))
    last = F.array_max(F.filter("years", lambda y: y["period"] <= F.col("year")))
    joined = join_per_key(listed, years, "company_id", "left").withColumn("last", last)
    return joined.select(
        "record_id",
        "company_id",
        "avg_salary",
        F.col("last.period").alias("history_period"),
        F.col("last.salary").alias("history_salary"),
        F.when(F.col("avg_salary") > 0, F.col("avg_salary") / F.col("last.salary")).alias("salary_ratio"),
    )


def high_potential_changes(df: DataFrame, since: datetime.datetime) -> DataFrame:
    """Employers that entered or left the high-potential search at ``since``.

    The search runs on the listings scraped before and since then by
    themselves, each with its own sector means. An employer is high-potential
    in a part if one of its listings is; NULL marks one not listed there.
    Returns ``(company_id, was_high, is_high)`` where exactly one is true.
    """
    bound = F.timestamp_micros(F.lit(round(since.timestamp() * 1_000_000)))
    high = F.coalesce(high_potential_condition(), F.lit(False))
    part = lambda rows, later: with_sector_salary_average(rows, how="left").select(
        "company_id", F.lit(later).alias("later"), high.alias("high")
    )
    listed = part(df.where(F.col("scraped_at") < bound), False).unionAll(part(df.where(F.col("scraped_at") >= bound), True))
    return (
        listed.groupBy("company_id")
        .agg(F.max(F.when(~F.col("later"), F.col("high"))).alias("was_high"), F.max(F.when(F.col("later"), F.col("high"))).alias("is_high"))
        .where(F.coalesce("was_high", F.lit(False)) != F.coalesce("is_high", F.lit(False)))
    )

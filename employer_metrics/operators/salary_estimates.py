"""Estimating a listing's salary from the other listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from employer_metrics.functions.labels import broad_sector
from employer_metrics.operators.joins import join_per_key
from employer_metrics.workspace import stored_table


# Sums of estimates are decimals, so that taking one salary away leaves exactly the others.
# What counts of a salary lies between these bounds, and a decimal holds the sum of a hundred billion.
_SMALLEST_SALARY, _LARGEST_SALARY = 1e-9, 1e18
_MONEY = "decimal(38,9)"


def _totals(listings: DataFrame, key: str, prefix: str) -> DataFrame:
    return listings.groupBy(F.col(key).alias(f"{prefix}_key")).agg(
        F.sum("salary").alias(f"{prefix}_sum"), F.count("salary").alias(f"{prefix}_known")
    )


def _mean_of_others(total: Column, known: Column) -> Column:
    """The mean without the row's own salary; NULL if no other is known."""
    others = known - F.col("salary").isNotNull().cast("int")
    return F.when(others > 0, (total - F.coalesce("salary", F.lit(0))).cast("double") / others)


def _join_employers(listings: DataFrame, employers: DataFrame) -> DataFrame:
    return join_per_key(listings, employers.withColumnRenamed("employer_key", "company_id"), "company_id")


def estimate_salaries(df: DataFrame) -> DataFrame:
    """Each listing's known salary beside an estimate that doesn't rest on it.

    The estimate is the mean known salary of the employer's other listings;
    without any, that of the broad sector's, then of all. It is NULL only if no
    other listing has a known salary. Salaries that are not positive or not
    finite are unknown. Copies of a listing count once. Returns ``(record_id,
    known_salary, estimated_salary)``, one row per record_id.
    """
    known = F.when((F.col("avg_salary") > 0) & (F.col("avg_salary") < float("inf")), F.col("avg_salary"))
    counted = F.greatest(F.least(F.col("known_salary"), F.lit(_LARGEST_SALARY)), F.lit(_SMALLEST_SALARY)).cast(_MONEY)
    listings = df.select("record_id", "company_id", broad_sector().alias("broad_sector"), known.alias("known_salary"))
    listings = listings.dropDuplicates(["record_id"]).withColumn("salary", F.when(F.col("known_salary").isNotNull(), counted))
    listings = stored_table(listings, "listed-salaries")
    sectors = _totals(listings, "broad_sector", "sector")
    overall = sectors.agg(F.struct(F.sum("sector_sum").alias("sum"), F.sum("sector_known").alias("known"))).scalar()
    joined = _join_employers(listings, _totals(listings, "company_id", "employer")).join(
        F.broadcast(sectors), F.col("broad_sector") == F.col("sector_key")  # six rows at most
    )
    joined = joined.withColumn("overall", overall)
    estimate = F.coalesce(
        _mean_of_others(F.col("employer_sum"), F.col("employer_known")),
        _mean_of_others(F.col("sector_sum"), F.col("sector_known")),
        _mean_of_others(F.col("overall.sum"), F.col("overall.known")),
    )
    return joined.select("record_id", "known_salary", estimate.alias("estimated_salary"))


def implausible_salaries(df: DataFrame, factor: float = 3.0, min_others: int = 3) -> DataFrame:
    """Listings paid ``factor`` times more or less than the employer's other listings.

    Those are summed up by their geometric mean, which one wrong salary moves
    little; with fewer than ``min_others`` of them a listing isn't judged. Copies
    of a listing count once. Returns ``(record_id, company_id, avg_salary,
    others_salary, salary_ratio)``.
    """
    known = df.where((F.col("avg_salary") > 0) & (F.col("avg_salary") < float("inf")))
    listings = known.select("record_id", "company_id", "avg_salary", F.log("avg_salary").alias("salary"))
    listings = stored_table(listings.dropDuplicates(["record_id"]), "listed-salaries")
    employers = _totals(listings, "company_id", "employer").where(F.col("employer_known") > min_others)
    others = F.exp(_mean_of_others(F.col("employer_sum"), F.col("employer_known")))
    return (
        _join_employers(listings, employers)
        .select("record_id", "company_id", "avg_salary", others.alias("others_salary"))
        .withColumn("salary_ratio", F.col("avg_salary") / F.col("others_salary"))
        .where(~F.col("salary_ratio").between(1 / factor, factor))
    )

"""Compound growth of yearly salary series, per company.

The rate of one ordered series is ``(product of factors) ** (1 / periods) - 1``
where each adjacent pair ``(prev, next)`` contributes ``next / prev`` when
``prev > 0`` and 1 otherwise. It is not ``last / first``: a zero in the
middle of a series makes the product 0 and the rate -1, and a negative
value can make the product negative and the rate NaN. The number of periods
is an argument of its own and must be positive.

Each company's series is a group of its own. Re-delivered copies of a
``(company, period)`` row are dropped first with a partial aggregation, so
copies of a hot company collapse inside each task before any shuffle; the
remaining series has one row per period. A ``lag`` window then pairs each
period with the previous one, and the product is an aggregate on the same
partitioning, so no third shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from employer_metrics.functions.labels import BROAD_SECTOR_OF_FINE, broad_sector, ladder
from employer_metrics.operators.rankings import number_rows
from employer_metrics.schema import zero_if_missing

DEFAULT_PERIODS = 5
TOP_GROWTH = 10

# Bands of the compound growth rate (lower bound, label).
GROWTH_RATE_BANDS: list[tuple[float, str]] = [
    (0.10, "high"),
    (0.02, "moderate"),
    (0.0, "flat"),
]
GROWTH_RATE_BAND_DEFAULT = "negative"
BOUND_TOLERANCE = 1e-9


def compound_growth(
    history: DataFrame,
    periods: int = DEFAULT_PERIODS,
    key: str = "company_id",
    order: str = "period",
    value: str = "salary",
) -> DataFrame:
    """One row per ``key``: ``(key, growth_rate)`` over its series ordered by ``order``.

    A NULL or NaN value counts as 0. A single-row series gives 0.0. The rate
    may be NaN (negative product), never NULL.
    """
    if periods is None or periods <= 0:
        raise ValueError("periods must be > 0")
    series = history.select(key, order, zero_if_missing(value).alias("value")).dropDuplicates([key, order])
    paired = series.withColumn("prev", F.lag("value").over(Window.partitionBy(key).orderBy(order)))
    prev = F.col("prev")
    factors = paired.select(key, F.when(prev > 0, F.col("value") / prev).otherwise(F.lit(1.0)).alias("factor"))
    return factors.groupBy(key).agg(
        (F.pow(F.product("factor"), F.lit(1.0 / periods)) - F.lit(1.0)).alias("growth_rate")
    )


def company_growth_rank(growth: DataFrame, n: int = TOP_GROWTH, key: str = "company_id") -> DataFrame:
    """The n best growth rates, NaN excluded: ``(position, key, growth_rate)``."""
    if n is None or n <= 0:
        raise ValueError("n must be > 0")
    order = [F.desc("growth_rate"), F.asc(key)]
    best = growth.where(~F.isnan("growth_rate")).select(key, "growth_rate").orderBy(*order).limit(n)
    return number_rows(best, order)


def company_sectors(records: DataFrame) -> DataFrame:
    """One row per company and broad sector it has records in.

    Each sector is one bit, so a company's sectors are one number, combined
    within each task before the shuffle however many records it has.
    """
    sectors = list(BROAD_SECTOR_OF_FINE.values())
    label = broad_sector()
    bit = F.lit(0)
    for position, sector in enumerate(sectors):
        bit = F.when(label == sector, F.lit(1 << position)).otherwise(bit)
    found = records.groupBy("company_id").agg(F.bit_or(bit).alias("bits"))
    held = F.array(*(F.when(F.col("bits").bitwiseAND(1 << k) > 0, F.lit(s)) for k, s in enumerate(sectors)))
    return found.select("company_id", F.explode(F.array_compact(held)).alias("broad_sector"))


def growth_with_sector(growth: DataFrame, records: DataFrame) -> DataFrame:
    """Mean growth rate per broad sector of the companies listed in it.

    Each company counts once per sector it has records in; companies without
    records are left out. Returns ``(broad_sector, companies, avg_growth)``,
    where ``avg_growth`` ignores NaN rates and is NULL if all are NaN.
    """
    return (
        company_sectors(records)
        .join(growth, "company_id")
        .groupBy("broad_sector")
        .agg(
            F.count(F.lit(1)).alias("companies"),
            F.avg(F.when(~F.isnan("growth_rate"), F.col("growth_rate"))).alias("avg_growth"),
        )
    )


def company_growth_bands(growth: DataFrame, records: DataFrame) -> DataFrame:
    """Companies per broad sector and band of compound growth: (broad_sector, growth_band, companies).

    A company counts once in each sector it has records in. Companies without
    records, and those whose rate is NaN, are left out. A rate within 1e-9 of a
    bound counts as equal to it.
    """
    band = ladder(F.col("growth_rate") + F.lit(BOUND_TOLERANCE), GROWTH_RATE_BANDS, GROWTH_RATE_BAND_DEFAULT)
    banded = growth.where(~F.isnan("growth_rate")).select("company_id", band.alias("growth_band"))
    return (
        company_sectors(records)
        .join(banded, "company_id")
        .groupBy("broad_sector", "growth_band")
        .agg(F.count(F.lit(1)).alias("companies"))
    )

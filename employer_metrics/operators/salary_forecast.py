"""Forecasting employers' salaries from their own last one and what the market did before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Yearly growth counts up to this much (as a logarithm) in either direction, so that bad entries move the market little.
LARGEST_GROWTH = 0.5
_LARGEST_SALARY = 1.7e308
_SMALLEST_SALARY = 1e-300


def _forecast(salary: Column, period: Column, target: Column, market: Column) -> Column:
    """``salary`` of year ``period`` carried on to year ``target`` by the mean growth of all years before it."""
    before = F.filter(market, lambda year: year["period"] < target)
    total = lambda name: F.aggregate(before, F.lit(0.0), lambda sum_, year: sum_ + year[name])
    growth = F.when(total("steps") > 0, total("growth") / total("steps")).otherwise(0.0)
    forecast = salary * F.exp(growth * (target - period))
    return F.when(salary.isNotNull(), F.least(F.greatest(forecast, F.lit(_SMALLEST_SALARY)), F.lit(_LARGEST_SALARY)))


def forecast_salaries(history: DataFrame) -> DataFrame:
    """A forecast of each employer's salary for the year after its last known one, and one for that year as a test.

    The forecast is the employer's last known salary, raised by the mean yearly growth of
    all employers up to then; it never rests on rows of the forecast year
    or later. Salaries that are missing, not positive or not finite are
    unknown; copies count once. Returns ``(company_id, last_period,
    last_salary, forecast_salary, backtest_salary)``; the last is NULL for an
    employer with only one known salary.
    """
    salary = F.col("salary")
    known = history.where((salary > 0) & (salary < float("inf")) & ~F.isnan(salary))
    known = known.groupBy("company_id", "period").agg(F.max("salary").alias("salary"))
    years = Window.partitionBy("company_id").orderBy("period")
    steps = known.select(
        "company_id", "period", "salary",
        F.lag("period").over(years).alias("earlier_period"), F.lag("salary").over(years).alias("earlier_salary"),
        F.lead("period").over(years).isNull().alias("is_last"),
    )
    growth = (F.log("salary") - F.log("earlier_salary")) / (F.col("period") - F.col("earlier_period"))
    growth = F.greatest(F.least(growth, F.lit(LARGEST_GROWTH)), F.lit(-LARGEST_GROWTH))
    by_year = steps.where("earlier_salary IS NOT NULL").groupBy("period").agg(F.sum(growth).alias("growth"), F.count("*").cast("double").alias("steps"))
    # One entry per calendar year.
    market = by_year.agg(F.sort_array(F.collect_list(F.struct("period", "growth", "steps")))).scalar()
    last = steps.where("is_last").withColumn("market", market)
    return last.select(
        "company_id",
        F.col("period").alias("last_period"),
        F.col("salary").alias("last_salary"),
        _forecast(salary, F.col("period"), F.col("period") + 1, F.col("market")).alias("forecast_salary"),
        _forecast(F.col("earlier_salary"), F.col("earlier_period"), F.col("period"), F.col("market")).alias("backtest_salary"),
    )

"""Employers' yearly salary trend, hardly moved by single wrong entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _median(values: Column) -> Column:
    """The median of an array of numbers; NULL if it is empty."""
    ordered, n = F.sort_array(values), F.size(values)
    at = lambda place: F.get(ordered, F.floor(place).cast("int"))
    return at((n - 1) / 2) / 2 + at(n / 2) / 2


def robust_salary_trend(history: DataFrame) -> DataFrame:
    """Each employer's typical yearly change of salary, and where that puts its salary in its last known year.

    The change is the median over all pairs of the employer's years, each taken
    as change per year. The trend salary is the median of the known salaries,
    each carried on to the last year by that change, so a last salary far from
    it is suspicious. Salaries that are missing, not positive or not finite are
    unknown; copies count once. Returns ``(company_id, years, last_period,
    yearly_change, trend_salary)``; an employer with one known year has no change.

    An employer's known years are gathered in one row, one entry per calendar year.
    """
    salary = F.col("salary")
    known = history.where((salary > 0) & (salary < float("inf")) & ~F.isnan(salary))
    known = known.groupBy("company_id", "period").agg(F.max("salary").alias("salary"))
    series = known.groupBy("company_id").agg(
        F.collect_list(F.struct("period", "salary")).alias("known"), F.max("period").alias("last_period")
    )
    changes = F.transform(
        "known",
        lambda a: F.transform(
            F.filter("known", lambda b: b["period"] > a["period"]),
            lambda b: (b["salary"] - a["salary"]) / (b["period"] - a["period"]),
        ),
    )
    change = F.coalesce("yearly_change", F.lit(0.0))
    carried_on = F.transform("known", lambda year: year["salary"] + change * (F.col("last_period") - year["period"]))
    return series.withColumn("yearly_change", _median(F.flatten(changes))).select(
        "company_id", F.size("known").alias("years"), "last_period", "yearly_change", _median(carried_on).alias("trend_salary")
    )

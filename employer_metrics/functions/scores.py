"""Per-record scores as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from employer_metrics.functions.labels import HIGH_RATING, ladder
from employer_metrics.schema import zero_if_missing

# Popularity base points by number of reviews (lower bound, points).
POPULARITY_POINTS: list[tuple[float, int]] = [
    (50000, 100),
    (20000, 80),
    (10000, 60),
    (5000, 40),
    (1000, 20),
]
POPULARITY_POINTS_DEFAULT = 10
# Bonus points for a rating of at least HIGH_RATING; the score is not capped.
HIGH_RATING_BONUS = 20

# Attractiveness weights and caps: (rating*20)*0.4 + (popularity*0.5)*0.3
# + min(salary/10, 50)*0.2 + min(benefits/100, 30)*0.1.
RATING_SCALE = 20
RATING_WEIGHT = 0.4
POPULARITY_SCALE = 0.5
POPULARITY_WEIGHT = 0.3
SALARY_DIVISOR = 10
SALARY_CAP = 50
SALARY_WEIGHT = 0.2
BENEFITS_DIVISOR = 100
BENEFITS_CAP = 30
BENEFITS_WEIGHT = 0.1


def popularity_score(
    total_reviews: Column | str = "total_reviews",
    rating: Column | str = "rating",
) -> Column:
    """Points by review count plus 20 for a rating of 4.0 or more.

    The result is one of 10, 20, 30, 40, 60, 80, 100 or 120 (integer).
    """
    base = ladder(zero_if_missing(total_reviews), POPULARITY_POINTS, POPULARITY_POINTS_DEFAULT)
    bonus = F.when(zero_if_missing(rating) >= F.lit(HIGH_RATING), F.lit(HIGH_RATING_BONUS)).otherwise(
        F.lit(0)
    )
    return (base + bonus).cast("int")


def attractiveness_score(
    rating: Column | str = "rating",
    total_reviews: Column | str = "total_reviews",
    avg_salary: Column | str = "avg_salary",
    total_benefits: Column | str = "total_benefits",
) -> Column:
    """Weighted mix of rating, popularity, salary and benefits (double, unrounded).

    Salary and benefits points are capped from above only, so negative
    salaries lower the score. The terms are evaluated in the order written
    above; the weights are not merged, as that would change rounding.
    """
    r = zero_if_missing(rating)
    popularity = popularity_score(total_reviews, rating)
    salary = zero_if_missing(avg_salary)
    benefits = zero_if_missing(total_benefits)
    return (
        (r * F.lit(RATING_SCALE)) * F.lit(RATING_WEIGHT)
        + (popularity * F.lit(POPULARITY_SCALE)) * F.lit(POPULARITY_WEIGHT)
        + F.least(salary / F.lit(SALARY_DIVISOR), F.lit(float(SALARY_CAP))) * F.lit(SALARY_WEIGHT)
        + F.least(benefits / F.lit(BENEFITS_DIVISOR), F.lit(float(BENEFITS_CAP))) * F.lit(BENEFITS_WEIGHT)
    )

"""Per-record labels: sectors, bands and flags, as Spark column expressions.

Each rule is a ``CASE WHEN`` chain in which the first match wins and every
numeric bound is inclusive (``>=``). The keywords, bounds and labels are
kept as data next to one ladder builder. Every rule maps NULL and NaN
inputs to 0 (or "" for text) by itself, so a rule is correct even on rows
that were not conformed, and rules can be combined in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from employer_metrics.schema import empty_if_missing, zero_if_missing

# Fine sector by keywords in the lower-cased description: plain substring
# tests, first match wins, no word boundaries.
FINE_SECTOR_KEYWORDS: list[tuple[tuple[str, ...], str]] = [
    (("it services", "consulting"), "IT Services"),
    (("banking",), "Banking"),
    (("telecom",), "Telecommunications"),
    (("pharma", "healthcare"), "Healthcare"),
    (("retail",), "Retail"),
]
FINE_SECTOR_DEFAULT = "Other"

# Broad sector: a one-to-one relabelling of the fine sector.
BROAD_SECTOR_OF_FINE: dict[str, str] = {
    "IT Services": "Technology",
    "Banking": "Financial Services",
    "Healthcare": "Healthcare & Life Sciences",
    "Telecommunications": "Communications",
    "Retail": "Consumer Services",
    "Other": "Other Industries",
}

# Rating bands (lower bound, label).
RATING_BANDS: list[tuple[float, str]] = [
    (4.5, "Excellent"),
    (4.0, "Very Good"),
    (3.5, "Good"),
    (3.0, "Average"),
    (2.0, "Below Average"),
]
RATING_BAND_DEFAULT = "Poor"

# Popularity bands by number of reviews (lower bound, label).
POPULARITY_BANDS: list[tuple[float, str]] = [
    (50000, "Very Popular"),
    (20000, "Popular"),
    (5000, "Moderately Popular"),
]
POPULARITY_BAND_DEFAULT = "Less Popular"

# Salary bands by average salary (lower bound, label).
SALARY_BANDS: list[tuple[float, str]] = [
    (1000, "Excellent Salary"),
    (500, "Good Salary"),
    (200, "Average Salary"),
]
SALARY_BAND_DEFAULT = "Below Average Salary"

# Growth bands by open jobs per interview (lower bound, label).
GROWTH_BANDS: list[tuple[float, str]] = [
    (2.0, "High Growth"),
    (1.0, "Moderate Growth"),
    (0.5, "Steady Growth"),
]
GROWTH_BAND_DEFAULT = "Limited Growth"

# A rating at or above this is "highly rated".
HIGH_RATING = 4.0


def ladder(value: Column, bands: Sequence[tuple[float, object]], default: object) -> Column:
    """``CASE WHEN value >= b1 THEN l1 WHEN value >= b2 THEN l2 ... ELSE default``."""
    expr = None
    for bound, label in bands:
        cond = value >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def fine_sector(description: Column | str = "description") -> Column:
    """One of six fine sectors from keywords in the description."""
    text = F.lower(empty_if_missing(description))
    expr = None
    for keywords, label in FINE_SECTOR_KEYWORDS:
        cond = text.contains(keywords[0])
        for keyword in keywords[1:]:
            cond = cond | text.contains(keyword)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(FINE_SECTOR_DEFAULT))


def broad_sector(description: Column | str = "description") -> Column:
    """One of six broad sectors; shares no label with :func:`fine_sector`.

    Evaluated straight from the keywords, so no intermediate fine label is
    materialised.
    """
    text = F.lower(empty_if_missing(description))
    expr = None
    for keywords, fine in FINE_SECTOR_KEYWORDS:
        cond = text.contains(keywords[0])
        for keyword in keywords[1:]:
            cond = cond | text.contains(keyword)
        label = F.lit(BROAD_SECTOR_OF_FINE[fine])
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(BROAD_SECTOR_OF_FINE[FINE_SECTOR_DEFAULT]))


def sector_label(level: str, description: Column | str = "description") -> Column:
    """The fine or broad sector label, by ``level``."""
    if level == "fine":
        return fine_sector(description)
    if level == "broad":
        return broad_sector(description)
    raise ValueError(f"level must be 'fine' or 'broad', not {level!r}")


def rating_category(rating: Column | str = "rating") -> Column:
    """Six rating bands; out-of-range values are not corrected (41 is Excellent)."""
    return ladder(zero_if_missing(rating), RATING_BANDS, RATING_BAND_DEFAULT)


def popularity_category(total_reviews: Column | str = "total_reviews") -> Column:
    """Four popularity bands by review count."""
    return ladder(zero_if_missing(total_reviews), POPULARITY_BANDS, POPULARITY_BAND_DEFAULT)


def salary_category(avg_salary: Column | str = "avg_salary") -> Column:
    """Four salary bands; 0 and negative salaries are Below Average Salary."""
    return ladder(zero_if_missing(avg_salary), SALARY_BANDS, SALARY_BAND_DEFAULT)


def jobs_per_interview(
    total_jobs: Column | str = "total_jobs",
    interviews_taken: Column | str = "interviews_taken",
) -> Column:
    """Open jobs per interview, or 0.0 unless interviews are positive."""
    interviews = zero_if_missing(interviews_taken)
    jobs = F.coalesce(F.col(total_jobs) if isinstance(total_jobs, str) else total_jobs, F.lit(0))
    return F.when(interviews > 0, jobs / interviews).otherwise(F.lit(0.0))


def growth_potential(
    total_jobs: Column | str = "total_jobs",
    interviews_taken: Column | str = "interviews_taken",
) -> Column:
    """Four growth labels from open jobs per interview."""
    return ladder(jobs_per_interview(total_jobs, interviews_taken), GROWTH_BANDS, GROWTH_BAND_DEFAULT)


def is_highly_rated(rating: Column | str = "rating") -> Column:
    """True when the rating is at least 4.0; never NULL."""
    return zero_if_missing(rating) >= F.lit(HIGH_RATING)

"""Row-level rules as Spark column expressions: parsing, labels and scores."""

from employer_metrics.functions.labels import (
    broad_sector,
    fine_sector,
    growth_potential,
    is_highly_rated,
    jobs_per_interview,
    popularity_category,
    rating_category,
    salary_category,
    sector_label,
)
from employer_metrics.functions.parsing import clean_double, clean_long, split_fields, trim_control
from employer_metrics.functions.scores import attractiveness_score, popularity_score

__all__ = [
    "attractiveness_score",
    "broad_sector",
    "clean_double",
    "clean_long",
    "fine_sector",
    "growth_potential",
    "is_highly_rated",
    "jobs_per_interview",
    "popularity_category",
    "popularity_score",
    "rating_category",
    "salary_category",
    "sector_label",
    "split_fields",
    "trim_control",
]

"""All per-record labels and scores in one projection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from employer_metrics.functions.labels import (
    broad_sector,
    fine_sector,
    growth_potential,
    is_highly_rated,
    popularity_category,
    rating_category,
    salary_category,
)
from employer_metrics.functions.scores import attractiveness_score, popularity_score

LABEL_COLUMNS = [
    "fine_sector",
    "broad_sector",
    "rating_category",
    "popularity_category",
    "salary_category",
    "popularity_score",
    "attractiveness_score",
    "growth_potential",
    "highly_rated",
]


def with_labels(df: DataFrame) -> DataFrame:
    """``df`` plus every sector label, band, score and flag of each record.

    Each label depends on its own row only, so this is one narrow projection
    that runs in the scan's codegen stage, with no shuffle.
    """
    return df.select(
        *df.columns,
        fine_sector().alias("fine_sector"),
        broad_sector().alias("broad_sector"),
        rating_category().alias("rating_category"),
        popularity_category().alias("popularity_category"),
        salary_category().alias("salary_category"),
        popularity_score().alias("popularity_score"),
        attractiveness_score().alias("attractiveness_score"),
        growth_potential().alias("growth_potential"),
        is_highly_rated().alias("highly_rated"),
    )

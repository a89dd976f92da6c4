"""Analytics for employer-review data on Spark.

Load and clean company records, label them by sector, rating, salary,
popularity and growth, score them, aggregate and rank them, screen them
against their sector's pay, compute compound salary growth, and write the
results as CSV reports, all with built-in DataFrame operations.
"""

from employer_metrics.schema import RECORD_COLUMNS, RECORD_SCHEMA, conform

__all__ = ["RECORD_COLUMNS", "RECORD_SCHEMA", "conform"]

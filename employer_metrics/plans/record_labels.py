"""Jobs that label or conform every company record.

Each job reads ``company_records`` from a tables folder and returns one row
per input row; all are single narrow projections with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from employer_metrics.functions import labels, scores
from employer_metrics.operators.enrich import LABEL_COLUMNS, with_labels
from employer_metrics.plans.sql_common import CONFORMED_RECORDS, LABELED_RECORDS
from employer_metrics.schema import RECORD_COLUMNS
from employer_metrics.sources.tables import read_company_records, read_raw_company_records
from employer_metrics.workspace import run_folder


def _label_job(spark: SparkSession, tables_dir: str, name: str, expr) -> DataFrame:
    return read_raw_company_records(spark, tables_dir).select("record_id", expr.alias(name))


def fine_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fine sector of every record, from keywords in its description."""
    return _label_job(spark, tables_dir, "fine_sector", labels.fine_sector())


FINE_SECTOR_SQL = "WITH " + LABELED_RECORDS + "\nSELECT record_id, fine_sector FROM labeled"


def broad_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The broad sector of every record, relabelled from its fine sector."""
    return _label_job(spark, tables_dir, "broad_sector", labels.broad_sector())


BROAD_SECTOR_SQL = "WITH " + LABELED_RECORDS + "\nSELECT record_id, broad_sector FROM labeled"


def rating_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating band of every record."""
    return _label_job(spark, tables_dir, "rating_category", labels.rating_category())


RATING_CATEGORY_SQL = "WITH " + LABELED_RECORDS + "\nSELECT record_id, rating_category FROM labeled"


def popularity_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The popularity band of every record, from its review count."""
    return _label_job(spark, tables_dir, "popularity_category", labels.popularity_category())


POPULARITY_CATEGORY_SQL = "WITH " + LABELED_RECORDS + "\nSELECT record_id, popularity_category FROM labeled"


def salary_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The salary band of every record."""
    return _label_job(spark, tables_dir, "salary_category", labels.salary_category())


SALARY_CATEGORY_SQL = "WITH " + LABELED_RECORDS + "\nSELECT record_id, salary_category FROM labeled"


def popularity_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The popularity score of every record: review points plus a high-rating bonus."""
    return _label_job(spark, tables_dir, "popularity_score", scores.popularity_score())


POPULARITY_SCORE_SQL = (
    "WITH " + LABELED_RECORDS + "\nSELECT record_id, CAST(popularity_score AS INTEGER) AS popularity_score FROM labeled"
)


def attractiveness_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attractiveness score of every record: rating, popularity, salary and benefits weighted."""
    return _label_job(spark, tables_dir, "attractiveness_score", scores.attractiveness_score())


ATTRACTIVENESS_SCORE_SQL = "WITH " + LABELED_RECORDS + "\nSELECT record_id, attractiveness_score FROM labeled"


def growth_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The growth label of every record, from open jobs per interview."""
    return _label_job(spark, tables_dir, "growth_potential", labels.growth_potential())


GROWTH_POTENTIAL_SQL = "WITH " + LABELED_RECORDS + "\nSELECT record_id, growth_potential FROM labeled"


def is_highly_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every record is rated 4.0 or more."""
    return _label_job(spark, tables_dir, "highly_rated", labels.is_highly_rated())


IS_HIGHLY_RATED_SQL = "WITH " + LABELED_RECORDS + "\nSELECT record_id, highly_rated FROM labeled"


def company_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with all its labels, bands, scores and flags, in one pass."""
    records = read_company_records(spark, tables_dir).select("record_id", "company_id", *RECORD_COLUMNS)
    return with_labels(records).select("record_id", "company_id", *LABEL_COLUMNS)


COMPANY_LABELS_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """
SELECT record_id, company_id, fine_sector, broad_sector, rating_category, popularity_category,
  salary_category, CAST(popularity_score AS INTEGER) AS popularity_score, attractiveness_score,
  growth_potential, highly_rated
FROM labeled"""
)


def conform_company_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the conformed company table under the shared work folder and read it back.

    Every later analysis can then read this null-free copy directly.
    """
    path = run_folder(spark, "conformed-company-records")
    read_company_records(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


CONFORM_COMPANY_RECORDS_SQL = (
    "WITH "
    + CONFORMED_RECORDS
    + """
SELECT record_id, company_id, company_name, description, rating, highly_rated_for, critically_rated_for,
  total_reviews, avg_salary, interviews_taken, total_jobs, total_benefits, scraped_at
FROM records"""
)

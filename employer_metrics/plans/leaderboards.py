"""Jobs that rank records and sectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from employer_metrics.operators import aggregates, rankings, summary
from employer_metrics.plans.sql_common import LABELED_RECORDS
from employer_metrics.sources.tables import read_company_records

TOP_RATED = 10


def top_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-rated records as (company_name, rating)."""
    return rankings.top_by_rating(read_company_records(spark, tables_dir, above={"rating": 0}), TOP_RATED)


TOP_BY_RATING_SQL = (
    "WITH "
    + LABELED_RECORDS
    + "\nSELECT company_name, rating FROM labeled WHERE rating > 0 ORDER BY rating DESC, company_name LIMIT 10"
)


def rating_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-rated records, numbered 1..10."""
    return rankings.rating_leaderboard(read_company_records(spark, tables_dir, above={"rating": 0}), TOP_RATED)


RATING_LEADERBOARD_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY rating DESC, company_name) AS INTEGER) AS position, company_name, rating
  FROM labeled WHERE rating > 0
) WHERE position <= 10"""
)


def top_sectors_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five broad sectors with the most records."""
    return rankings.top_sectors_by_count(aggregates.sector_counts(read_company_records(spark, tables_dir)))


TOP_SECTORS_BY_COUNT_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, broad_sector) AS INTEGER) AS position,
    broad_sector, count(*) AS companies
  FROM labeled GROUP BY broad_sector
) WHERE position <= 5"""
)


def top_sectors_by_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five broad sectors with the highest mean positive salary."""
    records = read_company_records(spark, tables_dir, above={"avg_salary": 0})
    return rankings.top_sectors_by_salary(aggregates.sector_avg_salary(records))


TOP_SECTORS_BY_SALARY_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY avg(avg_salary) DESC, broad_sector) AS INTEGER) AS position,
    broad_sector, avg(avg_salary) AS avg_salary
  FROM labeled WHERE avg_salary > 0 GROUP BY broad_sector
) WHERE position <= 5"""
)


def ranked_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector counts and rating-band counts, each ranked by count."""
    return summary.ranked_distributions(read_company_records(spark, tables_dir))


RANKED_DISTRIBUTIONS_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """
SELECT 'sector' AS distribution,
  CAST(row_number() OVER (ORDER BY count(*) DESC, broad_sector) AS INTEGER) AS position,
  broad_sector AS label, count(*) AS companies
FROM labeled GROUP BY broad_sector
UNION ALL
SELECT 'rating_band',
  CAST(row_number() OVER (ORDER BY count(*) DESC, rating_category) AS INTEGER),
  rating_category, count(*)
FROM labeled GROUP BY rating_category"""
)


def top_attractive_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten records with the best attractiveness score."""
    return rankings.top_attractive_companies(read_company_records(spark, tables_dir))


TOP_ATTRACTIVE_COMPANIES_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY attractiveness_score DESC, record_id) AS INTEGER) AS position,
    record_id, company_name, attractiveness_score
  FROM labeled
) WHERE position <= 10"""
)


def top_rated_per_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-rated records of each broad sector."""
    return rankings.top_rated_per_sector(read_company_records(spark, tables_dir, above={"rating": 0}))


TOP_RATED_PER_SECTOR_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """
SELECT * FROM (
  SELECT broad_sector,
    CAST(row_number() OVER (PARTITION BY broad_sector ORDER BY rating DESC, company_name) AS INTEGER) AS position,
    company_name, rating
  FROM labeled WHERE rating > 0
) WHERE position <= 3"""
)

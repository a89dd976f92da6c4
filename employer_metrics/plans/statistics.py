"""Jobs that count, average and summarise the company records.

All grouped results are keyed by fixed label sets, so they are tiny; the
work is one column-pruned scan with partial aggregation per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from employer_metrics.operators import aggregates, profiles, scorecard, summary
from employer_metrics.plans.sql_common import HIGH_POTENTIAL_ROWS, LABELED_RECORDS
from employer_metrics.sources.tables import read_company_records


def company_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of company records, copies included."""
    return aggregates.company_count(read_company_records(spark, tables_dir))


COMPANY_COUNT_SQL = "SELECT count(*) AS companies FROM company_records"


def sector_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per broad sector."""
    return aggregates.sector_counts(read_company_records(spark, tables_dir))


SECTOR_COUNTS_SQL = (
    "WITH " + LABELED_RECORDS + "\nSELECT broad_sector, count(*) AS companies FROM labeled GROUP BY broad_sector"
)


def sector_avg_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean positive salary per broad sector."""
    return aggregates.sector_avg_salary(read_company_records(spark, tables_dir, above={"avg_salary": 0}))


SECTOR_AVG_SALARY_SQL = (
    "WITH "
    + LABELED_RECORDS
    + "\nSELECT broad_sector, avg(avg_salary) AS avg_salary FROM labeled WHERE avg_salary > 0 GROUP BY broad_sector"
)


def average_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean positive rating."""
    return aggregates.average_rating(read_company_records(spark, tables_dir, above={"rating": 0}))


AVERAGE_RATING_SQL = (
    "WITH " + LABELED_RECORDS + "\nSELECT avg(rating) FILTER (WHERE rating > 0) AS avg_rating FROM labeled"
)


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per rating band."""
    return aggregates.rating_distribution(read_company_records(spark, tables_dir))


RATING_DISTRIBUTION_SQL = (
    "WITH "
    + LABELED_RECORDS
    + "\nSELECT rating_category, count(*) AS companies FROM labeled GROUP BY rating_category"
)


def salary_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per salary band, by band label descending."""
    return aggregates.salary_distribution(read_company_records(spark, tables_dir))


SALARY_DISTRIBUTION_SQL = (
    "WITH "
    + LABELED_RECORDS
    + "\nSELECT salary_category, count(*) AS companies FROM labeled GROUP BY salary_category"
    + " ORDER BY salary_category DESC"
)


def popularity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per popularity band."""
    return aggregates.popularity_distribution(read_company_records(spark, tables_dir))


POPULARITY_DISTRIBUTION_SQL = (
    "WITH "
    + LABELED_RECORDS
    + "\nSELECT popularity_category, count(*) AS companies FROM labeled GROUP BY popularity_category"
)


def growth_potential_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per growth-potential label."""
    return aggregates.growth_potential_distribution(read_company_records(spark, tables_dir))


GROWTH_POTENTIAL_DISTRIBUTION_SQL = (
    "WITH "
    + LABELED_RECORDS
    + "\nSELECT growth_potential, count(*) AS companies FROM labeled GROUP BY growth_potential"
)


def sector_rating_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per (broad sector, rating band)."""
    return aggregates.sector_rating_matrix(read_company_records(spark, tables_dir))


SECTOR_RATING_MATRIX_SQL = (
    "WITH "
    + LABELED_RECORDS
    + "\nSELECT broad_sector, rating_category, count(*) AS companies FROM labeled"
    + " GROUP BY broad_sector, rating_category"
)


def median_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median rating of the valid records."""
    return aggregates.median_rating(read_company_records(spark, tables_dir, above={"rating": 0, "avg_salary": 0}))


MEDIAN_RATING_SQL = (
    "WITH "
    + LABELED_RECORDS
    + "\nSELECT median(rating) AS median_rating FROM labeled WHERE rating > 0 AND avg_salary > 0"
)


def approx_median_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median rating of the valid records (bounded memory)."""
    return aggregates.approx_median_rating(read_company_records(spark, tables_dir, above={"rating": 0, "avg_salary": 0}))


def industry_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median rating and mean reviews, salary and benefits over the valid records."""
    return aggregates.industry_benchmarks(read_company_records(spark, tables_dir, above={"rating": 0, "avg_salary": 0}))


INDUSTRY_BENCHMARKS_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """
SELECT median(rating) AS median_rating, avg(total_reviews) AS avg_reviews,
  avg(avg_salary) AS avg_salary, avg(total_benefits) AS avg_benefits
FROM labeled WHERE rating > 0 AND avg_salary > 0"""
)


def sector_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The industry benchmarks per broad sector."""
    return aggregates.sector_benchmarks(read_company_records(spark, tables_dir, above={"rating": 0, "avg_salary": 0}))


SECTOR_BENCHMARKS_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """
SELECT broad_sector, count(*) AS valid_companies, median(rating) AS median_rating,
  avg(total_reviews) AS avg_reviews, avg(avg_salary) AS avg_salary, avg(total_benefits) AS avg_benefits
FROM labeled WHERE rating > 0 AND avg_salary > 0 GROUP BY broad_sector"""
)


def analytics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form bundle of count, mean rating, sector counts, top five, bands, sector salaries."""
    return summary.analytics_summary(read_company_records(spark, tables_dir))


ANALYTICS_SUMMARY_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """,
top_rated AS (
  SELECT company_name, rating,
    CAST(row_number() OVER (ORDER BY rating DESC, company_name ASC) AS INTEGER) AS position
  FROM labeled WHERE rating > 0
)
SELECT 'company_count' AS metric, NULL::VARCHAR AS label, NULL::INTEGER AS position,
  CAST(count(*) AS DOUBLE) AS value FROM labeled
UNION ALL
SELECT 'average_rating', NULL, NULL, avg(rating) FILTER (WHERE rating > 0) FROM labeled
UNION ALL
SELECT 'sector_count', broad_sector, NULL, CAST(count(*) AS DOUBLE) FROM labeled GROUP BY broad_sector
UNION ALL
SELECT 'top_rated', company_name, position, rating FROM top_rated WHERE position <= 5
UNION ALL
SELECT 'rating_band', rating_category, NULL, CAST(count(*) AS DOUBLE) FROM labeled GROUP BY rating_category
UNION ALL
SELECT 'sector_avg_salary', broad_sector, NULL, avg(avg_salary) FROM labeled WHERE avg_salary > 0 GROUP BY broad_sector"""
)


def sector_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broad sector: count, mean salary and rating, mean attractiveness, high-potential count."""
    return scorecard.sector_scorecard(read_company_records(spark, tables_dir))


SECTOR_SCORECARD_SQL = (
    "WITH "
    + HIGH_POTENTIAL_ROWS
    + """,
hp AS (SELECT broad_sector, count(*) AS n FROM high_potential GROUP BY broad_sector),
base AS (
  SELECT broad_sector, count(*) AS companies,
    avg(avg_salary) FILTER (WHERE avg_salary > 0) AS avg_salary,
    avg(rating) FILTER (WHERE rating > 0) AS avg_rating,
    avg(attractiveness_score) AS avg_attractiveness
  FROM labeled GROUP BY broad_sector
)
SELECT b.broad_sector, b.companies, b.avg_salary, b.avg_rating, b.avg_attractiveness,
  coalesce(hp.n, 0) AS high_potential
FROM base b LEFT JOIN hp USING (broad_sector)"""
)


def latest_company_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently scraped listing of each company, with its number of listings."""
    return profiles.latest_company_profiles(read_company_records(spark, tables_dir))


LATEST_COMPANY_PROFILES_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """,
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY company_id ORDER BY scraped_at DESC, record_id DESC) AS rn,
    count(*) OVER (PARTITION BY company_id) AS listings
  FROM labeled
)
SELECT company_id, record_id, scraped_at, company_name, broad_sector, rating, avg_salary, total_reviews, listings
FROM ranked WHERE rn = 1"""
)


def monthly_sector_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and mean positive rating per broad sector and month of scraping."""
    return profiles.monthly_sector_ratings(read_company_records(spark, tables_dir))


MONTHLY_SECTOR_RATINGS_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """
SELECT broad_sector, CAST(date_trunc('month', scraped_at AT TIME ZONE 'UTC') AS DATE) AS month,
  count(*) AS companies, count(*) FILTER (WHERE rating > 0) AS rated,
  avg(rating) FILTER (WHERE rating > 0) AS avg_rating
FROM labeled
GROUP BY broad_sector, CAST(date_trunc('month', scraped_at AT TIME ZONE 'UTC') AS DATE)"""
)


def distinct_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and distinct record ids per broad sector."""
    return aggregates.distinct_record_counts(read_company_records(spark, tables_dir))


DISTINCT_RECORD_COUNTS_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """
SELECT broad_sector, count(*) AS listings, count(DISTINCT record_id) AS distinct_records
FROM labeled GROUP BY broad_sector"""
)


def sector_review_weighted_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean positive rating per broad sector, plain and weighted by reviews."""
    return aggregates.sector_review_weighted_rating(read_company_records(spark, tables_dir))


SECTOR_REVIEW_WEIGHTED_RATING_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """
SELECT broad_sector,
  count(*) FILTER (WHERE rating > 0) AS rated,
  avg(rating) FILTER (WHERE rating > 0) AS avg_rating,
  sum(total_reviews) FILTER (WHERE rating > 0 AND total_reviews > 0) AS reviews,
  sum(rating * total_reviews) FILTER (WHERE rating > 0 AND total_reviews > 0)
    / sum(total_reviews) FILTER (WHERE rating > 0 AND total_reviews > 0) AS weighted_rating
FROM labeled GROUP BY broad_sector"""
)


def sector_company_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows and distinct companies per broad sector."""
    return aggregates.sector_company_counts(read_company_records(spark, tables_dir))


SECTOR_COMPANY_COUNTS_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """
SELECT broad_sector, count(*) AS listings, count(DISTINCT company_id) AS companies
FROM labeled GROUP BY broad_sector"""
)


def sector_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean positive rating per broad sector and quarter, and its change from the quarter before."""
    return profiles.sector_rating_trend(read_company_records(spark, tables_dir))


SECTOR_RATING_TREND_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """,
quarters AS (
  SELECT broad_sector, CAST(date_trunc('quarter', scraped_at AT TIME ZONE 'UTC') AS DATE) AS quarter, count(*) AS rated, avg(rating) AS avg_rating
  FROM labeled WHERE rating > 0 GROUP BY ALL
)
SELECT *, avg_rating - lag(avg_rating) OVER (PARTITION BY broad_sector ORDER BY quarter) AS change FROM quarters"""
)

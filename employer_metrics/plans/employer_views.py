"""Jobs that compare, match and follow employers, and set impossible records aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from employer_metrics.operators import month_summaries, name_matching, profiles, salary_forecast, salary_trend, segments, skyline
from employer_metrics.plans.sql_common import LABELED_RECORDS
from employer_metrics.sources import record_validation
from employer_metrics.sources.tables import read_raw_company_records, read_salary_history
from employer_metrics.workspace import run_folder


def employer_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employer names that are probably spellings of one name, under at least two ids."""
    return name_matching.employer_name_matches(read_raw_company_records(spark, tables_dir))


EMPLOYER_NAME_MATCHES_SQL = r"""
WITH listed AS (
  SELECT DISTINCT company_id, trim(regexp_replace(lower(company_name), '[\x00-\x20]+', ' ', 'g'), ' ') AS name
  FROM company_records WHERE company_name IS NOT NULL
),
names AS (
  SELECT name, list(company_id) AS ids,
    list_distinct([substring(name, i, 3) FOR i IN range(1, greatest(length(name) - 2, 1) + 1)]) AS pieces
  FROM listed WHERE name <> '' GROUP BY name
),
pairs AS (
  SELECT a.name AS name_a, b.name AS name_b, len(list_intersect(a.pieces, b.pieces)) AS common,
    len(a.pieces) + len(b.pieces) AS total, len(list_distinct(a.ids || b.ids)) AS employers
  FROM names a JOIN names b ON a.name <= b.name
)
SELECT name_a, name_b, common / (total - common) AS similarity, employers
FROM pairs WHERE employers >= 2 AND common / (total - common) >= 0.7e0
"""


def employer_skyline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broad sector the employers that no other beats in rating, salary and benefits."""
    return skyline.employer_skyline(read_raw_company_records(spark, tables_dir))


EMPLOYER_SKYLINE_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """,
listings AS (SELECT DISTINCT record_id, company_id, broad_sector, rating, avg_salary, total_benefits FROM labeled),
candidates AS (
  SELECT broad_sector, company_id,
    median(rating) FILTER (WHERE rating > 0 AND rating <= 5) AS rating,
    median(avg_salary) FILTER (WHERE avg_salary > 0 AND isfinite(avg_salary)) AS avg_salary,
    median(total_benefits) FILTER (WHERE total_benefits > 0 AND isfinite(total_benefits)) AS total_benefits
  FROM listings GROUP BY ALL
)
SELECT * FROM candidates c
WHERE rating IS NOT NULL AND avg_salary IS NOT NULL AND total_benefits IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM candidates o
  WHERE o.broad_sector = c.broad_sector AND o.rating >= c.rating AND o.avg_salary >= c.avg_salary
    AND o.total_benefits >= c.total_benefits
    AND (o.rating > c.rating OR o.avg_salary > c.avg_salary OR o.total_benefits > c.total_benefits)
)"""
)


def employer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employers in five segments alike in rating, pay and popularity."""
    return segments.employer_segments(read_raw_company_records(spark, tables_dir))


def rating_range_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct employers, median rating and median salary for every range of months, from monthly summaries."""
    folder = run_folder(spark, "month-summaries")
    month_summaries.add_to_summaries(read_raw_company_records(spark, tables_dir), folder)
    return month_summaries.summarise_ranges(spark.read.parquet(folder))


def forecast_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employer's salary forecast for the year after its last known one, and a test of the method."""
    return salary_forecast.forecast_salaries(read_salary_history(spark, tables_dir))


def robust_salary_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employer's yearly salary trend, which one bad entry can't move much."""
    return salary_trend.robust_salary_trend(read_salary_history(spark, tables_dir))


ROBUST_SALARY_TREND_SQL = """
WITH known AS (
  SELECT company_id, period, max(salary) AS salary FROM salary_history
  WHERE salary > 0 AND isfinite(salary) GROUP BY company_id, period
),
changes AS (
  SELECT company_id, median((b.salary - a.salary) / (b.period - a.period)) AS yearly_change
  FROM known a JOIN known b USING (company_id) WHERE a.period < b.period GROUP BY company_id
),
lasts AS (SELECT company_id, count(*) AS years, max(period) AS last_period FROM known GROUP BY company_id)
SELECT company_id, years, last_period, yearly_change,
  median(salary + coalesce(yearly_change, 0) * (last_period - period)) AS trend_salary
FROM known JOIN lasts USING (company_id) LEFT JOIN changes USING (company_id)
GROUP BY company_id, years, last_period, yearly_change"""


def scrape_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bursts in which each employer was scraped, more than a week apart."""
    return profiles.scrape_sessions(read_raw_company_records(spark, tables_dir))


SCRAPE_SESSIONS_SQL = """
WITH listings AS (SELECT DISTINCT record_id, company_id, epoch_us(scraped_at) AS time, scraped_at FROM company_records),
marked AS (
  SELECT *, coalesce(time - lag(time) OVER (PARTITION BY company_id ORDER BY time, record_id) > 7 * 86400000000, true) AS begins
  FROM listings
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY company_id ORDER BY time, record_id) AS session FROM marked
)
SELECT company_id, min(scraped_at) AS first_scraped, max(scraped_at) AS last_scraped, count(*) AS listings
FROM numbered GROUP BY company_id, session"""


def validate_company_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the records into accepted and quarantined ones, and list every impossible value."""
    folder = run_folder(spark, "validated-records")
    records = read_raw_company_records(spark, tables_dir)
    return record_validation.split_valid(records, f"{folder}/accepted", f"{folder}/quarantined")


VALIDATE_COMPANY_RECORDS_SQL = """
WITH numbers AS (
  SELECT record_id, unnest(['rating', 'total_reviews', 'avg_salary', 'interviews_taken', 'total_jobs', 'total_benefits']) AS field,
    unnest([rating, total_reviews, avg_salary, interviews_taken, total_jobs::DOUBLE, total_benefits]) AS value
  FROM company_records
)
SELECT DISTINCT record_id, field, value FROM numbers
WHERE NOT isnan(value) AND (value < 0 OR isinf(value) OR (field = 'rating' AND value > 5))"""

"""Jobs that filter, screen and join company records.

Row-level jobs return ``record_id`` and the ten conformed record columns.
Filters are narrow and run in the scan's stage; the joins to sector means
broadcast a table of at most six rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from employer_metrics.functions.labels import fine_sector as fine_sector_label
from employer_metrics.operators import filters, joins
from employer_metrics.plans.sql_common import HIGH_POTENTIAL_ROWS, LABELED_RECORDS, RECORD_SELECT
from employer_metrics.schema import RECORD_ID_COLUMNS
from employer_metrics.sources.tables import read_company_records, read_sector_benchmarks

# Parameters the standard jobs run with.
MIN_RATING = 4.0
MIN_SALARY = 500.0
FINE_SECTOR = "IT Services"
BROAD_SECTOR = "Financial Services"
SCREEN_BROAD_SECTOR = "Technology"
INDUSTRY_AVERAGE_BENEFITS = 10.0
RATED_SECTOR = "Banking"
RATED_MIN_RATING = 3.5


def _records(spark: SparkSession, tables_dir: str, **bounds) -> DataFrame:
    return read_company_records(spark, tables_dir, **bounds).select(*RECORD_ID_COLUMNS)


def filter_min_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records rated at least 4.0."""
    return filters.filter_min_rating(_records(spark, tables_dir, at_least={"rating": MIN_RATING}), MIN_RATING)


FILTER_MIN_RATING_SQL = "WITH " + LABELED_RECORDS + f"\nSELECT {RECORD_SELECT} FROM labeled WHERE rating >= 4"


def filter_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose fine sector is 'IT Services'."""
    return filters.filter_sector(_records(spark, tables_dir), FINE_SECTOR, level="fine")


FILTER_SECTOR_SQL = (
    "WITH " + LABELED_RECORDS + f"\nSELECT {RECORD_SELECT} FROM labeled WHERE lower(fine_sector) = 'it services'"
)


def filter_sector_broad(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose broad sector is 'Financial Services'."""
    return filters.filter_sector(_records(spark, tables_dir), BROAD_SECTOR, level="broad")


FILTER_SECTOR_BROAD_SQL = (
    "WITH "
    + LABELED_RECORDS
    + f"\nSELECT {RECORD_SELECT} FROM labeled WHERE lower(broad_sector) = 'financial services'"
)


def filter_min_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with an average salary of at least 500."""
    return filters.filter_min_salary(_records(spark, tables_dir, at_least={"avg_salary": MIN_SALARY}), MIN_SALARY)


FILTER_MIN_SALARY_SQL = "WITH " + LABELED_RECORDS + f"\nSELECT {RECORD_SELECT} FROM labeled WHERE avg_salary >= 500"


def competitive_benefits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag benefits reaching 90% of an industry average of 10.0."""
    records = read_company_records(spark, tables_dir).select("record_id", "total_benefits")
    return filters.competitive_benefits(records, INDUSTRY_AVERAGE_BENEFITS)


COMPETITIVE_BENEFITS_SQL = (
    "WITH "
    + LABELED_RECORDS
    + "\nSELECT record_id, total_benefits, total_benefits >= 10e0 * 9e-1 AS competitive FROM labeled"
)


def screen_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popular records rated 4.0+ whose fine sector is 'IT Services'."""
    records = _records(spark, tables_dir, at_least={"rating": MIN_RATING})
    return filters.screen_companies(records, MIN_RATING, FINE_SECTOR, level="fine")


SCREEN_COMPANIES_SQL = (
    "WITH "
    + LABELED_RECORDS
    + f"""
SELECT {RECORD_SELECT} FROM labeled
WHERE rating >= 4 AND lower(fine_sector) = 'it services' AND popularity_score >= 50"""
)


def screen_companies_broad(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popular records rated 4.0+ whose broad sector is 'Technology'."""
    records = _records(spark, tables_dir, at_least={"rating": MIN_RATING})
    return filters.screen_companies(records, MIN_RATING, SCREEN_BROAD_SECTOR, level="broad")


SCREEN_COMPANIES_BROAD_SQL = (
    "WITH "
    + LABELED_RECORDS
    + f"""
SELECT {RECORD_SELECT} FROM labeled
WHERE rating >= 4 AND lower(broad_sector) = 'technology' AND popularity_score >= 50"""
)


def count_sector_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of fine sector 'Banking' rated at least 3.5."""
    records = _records(spark, tables_dir, at_least={"rating": RATED_MIN_RATING})
    return filters.count_sector_rated(records, RATED_SECTOR, RATED_MIN_RATING, level="fine")


COUNT_SECTOR_RATED_SQL = (
    "WITH "
    + LABELED_RECORDS
    + "\nSELECT count(*) AS companies FROM labeled WHERE lower(fine_sector) = 'banking' AND rating >= 3.5"
)


def combine_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records passing three combined conditions: rating, popularity and fine sector."""
    condition = filters.combine_filters(
        filters.min_rating(MIN_RATING),
        filters.min_popularity(filters.SCREEN_MIN_POPULARITY),
        filters.sector_is(FINE_SECTOR, level="fine"),
    )
    return _records(spark, tables_dir, at_least={"rating": MIN_RATING}).where(condition)


COMBINE_FILTERS_SQL = SCREEN_COMPANIES_SQL


def chain_transforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A min-rating filter, then a fine-sector label, applied in that order."""
    chained = filters.chain_transforms(
        lambda df: filters.filter_min_rating(df, MIN_RATING),
        lambda df: df.withColumn("fine_sector", fine_sector_label()),
    )
    records = read_company_records(spark, tables_dir, at_least={"rating": MIN_RATING})
    return chained(records.select("record_id", "company_name", "description", "rating")).select("record_id", "company_name", "rating", "fine_sector")


CHAIN_TRANSFORMS_SQL = (
    "WITH " + LABELED_RECORDS + "\nSELECT record_id, company_name, rating, fine_sector FROM labeled WHERE rating >= 4"
)


def with_sector_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records joined to the caller-supplied sector salary benchmarks by broad sector."""
    return joins.with_sector_average(_records(spark, tables_dir), read_sector_benchmarks(spark, tables_dir))


WITH_SECTOR_AVERAGE_SQL = (
    "WITH "
    + LABELED_RECORDS
    + f"""
SELECT {RECORD_SELECT}, broad_sector, b.average_salary AS sector_average
FROM labeled JOIN sector_salary_benchmarks b ON labeled.broad_sector = b.sector"""
)


def _high_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Sector means come from every record; only records rated 4.0+ can pass,
    # so the side that is screened reads with that bound pushed to the scan.
    averages = joins.sector_average_table(read_company_records(spark, tables_dir, above={"avg_salary": 0}))
    candidates = _records(spark, tables_dir, at_least={"rating": joins.HIGH_POTENTIAL_MIN_RATING})
    return joins.high_potential(candidates, sector_averages=averages)


def high_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popular records rated 4.0+ paid at least 90% of their sector's mean salary."""
    return _high_potential(spark, tables_dir)


HIGH_POTENTIAL_SQL = "WITH " + HIGH_POTENTIAL_ROWS + f"\nSELECT {RECORD_SELECT} FROM high_potential"


def high_potential_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five high-potential records as (company_name, fine_sector, rating)."""
    return joins.high_potential_preview(_high_potential(spark, tables_dir))


HIGH_POTENTIAL_PREVIEW_SQL = (
    "WITH "
    + HIGH_POTENTIAL_ROWS
    + """
SELECT company_name, fine_sector, rating FROM high_potential
ORDER BY rating DESC, company_name, fine_sector LIMIT 5"""
)


def salary_gap_to_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's salary against its sector's mean positive salary."""
    records = read_company_records(spark, tables_dir).select("record_id", "description", "avg_salary")
    return joins.salary_gap_to_sector(records)


SALARY_GAP_TO_SECTOR_SQL = (
    "WITH "
    + HIGH_POTENTIAL_ROWS
    + """
SELECT record_id, broad_sector, avg_salary, s.sector_avg, avg_salary / s.sector_avg AS salary_ratio
FROM labeled JOIN sector_avg s USING (broad_sector)"""
)


def benefits_vs_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag benefits reaching 90% of the valid records' mean benefits."""
    records = read_company_records(spark, tables_dir).select("record_id", "rating", "avg_salary", "total_benefits")
    return joins.benefits_vs_industry(records).select("record_id", "total_benefits", "industry_avg", "competitive")


BENEFITS_VS_INDUSTRY_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """,
industry AS (SELECT avg(total_benefits) AS industry_avg FROM labeled WHERE rating > 0 AND avg_salary > 0)
SELECT record_id, total_benefits, industry.industry_avg,
  coalesce(total_benefits >= industry.industry_avg * 9e-1, false) AS competitive
FROM labeled, industry"""
)



def sector_salary_vs_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sector's mean positive salary against the external benchmark for its label."""
    records = read_company_records(spark, tables_dir, above={"avg_salary": 0})
    return joins.sector_salary_vs_benchmark(records, read_sector_benchmarks(spark, tables_dir))


SECTOR_SALARY_VS_BENCHMARK_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """,
sector_avg AS (
  SELECT broad_sector, avg(avg_salary) AS avg_salary FROM labeled WHERE avg_salary > 0 GROUP BY broad_sector
)
SELECT s.broad_sector, s.avg_salary, b.average_salary AS benchmark,
  CASE WHEN b.average_salary <> 0 THEN s.avg_salary / b.average_salary END AS salary_to_benchmark
FROM sector_salary_benchmarks b JOIN sector_avg s ON b.sector = s.broad_sector"""
)


def benchmark_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which record sectors the external salary benchmarks cover, miss or list twice."""
    return joins.benchmark_coverage(read_company_records(spark, tables_dir), read_sector_benchmarks(spark, tables_dir))


BENCHMARK_COVERAGE_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """,
labels AS (
  SELECT DISTINCT broad_sector AS label, 1 AS from_records, 0 AS lookup_rows FROM labeled
  UNION ALL
  SELECT sector, 0, 1 FROM sector_salary_benchmarks
)
SELECT label, max(from_records) > 0 AS in_records, CAST(sum(lookup_rows) AS BIGINT) AS benchmark_rows
FROM labels GROUP BY label"""
)

"""Jobs that follow employers over time and sum up their reviews."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from employer_metrics.operators import employers, salary_estimates
from employer_metrics.plans.sql_common import CONFORMED_RECORDS, LABELED_RECORDS
from employer_metrics.sources.tables import read_company_records, read_salary_history

COMPARED_SINCE = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)


def sector_review_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What reviewers praise and criticise in each broad sector, topic by topic."""
    return employers.sector_review_topics(read_company_records(spark, tables_dir))


SECTOR_REVIEW_TOPICS_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """,
numbered AS (SELECT row_number() OVER () AS row, * FROM labeled),
named AS (
  SELECT row, broad_sector, true AS praised, unnest(string_split(highly_rated_for, ',')) AS topic FROM numbered
  UNION ALL
  SELECT row, broad_sector, false, unnest(string_split(critically_rated_for, ',')) FROM numbered
),
topics AS (
  SELECT DISTINCT row, broad_sector, praised, regexp_replace(topic, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS topic FROM named
)
SELECT broad_sector, topic, count(*) FILTER (WHERE praised) AS praised, count(*) FILTER (WHERE NOT praised) AS criticised
FROM topics WHERE topic <> '' GROUP BY broad_sector, topic"""
)


def salary_vs_own_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's salary against the employer's last known yearly salary."""
    return employers.salary_vs_own_history(read_company_records(spark, tables_dir), read_salary_history(spark, tables_dir))


SALARY_VS_OWN_HISTORY_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """,
numbered AS (SELECT row_number() OVER () AS row, * FROM labeled),
known AS (SELECT DISTINCT company_id, period, salary FROM salary_history WHERE salary > 0 AND NOT isnan(salary)),
latest AS (
  SELECT row, max(period) AS period FROM numbered JOIN known USING (company_id)
  WHERE period <= year(scraped_at) GROUP BY row
)
SELECT n.record_id, n.company_id, n.avg_salary, k.period AS history_period, k.salary AS history_salary,
  CASE WHEN n.avg_salary > 0 THEN n.avg_salary / k.salary END AS salary_ratio
FROM numbered n LEFT JOIN latest l USING (row)
LEFT JOIN known k ON k.company_id = n.company_id AND k.period = l.period"""
)


def high_potential_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employers that entered or left the high-potential search since the start of 2026."""
    return employers.high_potential_changes(read_company_records(spark, tables_dir), COMPARED_SINCE)


def estimate_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's known salary beside an estimate from the other listings."""
    return salary_estimates.estimate_salaries(read_company_records(spark, tables_dir))


ESTIMATE_SALARIES_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """,
listings AS (
  SELECT DISTINCT record_id, company_id, broad_sector, CASE WHEN avg_salary > 0 THEN avg_salary END AS salary FROM labeled
),
totals AS (
  SELECT *, count(salary) OVER e AS e_known, sum(salary) OVER e AS e_sum,
    count(salary) OVER s AS s_known, sum(salary) OVER s AS s_sum,
    count(salary) OVER () AS a_known, sum(salary) OVER () AS a_sum,
    CASE WHEN salary IS NULL THEN 0 ELSE 1 END AS own
  FROM listings WINDOW e AS (PARTITION BY company_id), s AS (PARTITION BY broad_sector)
)
SELECT record_id, salary AS known_salary,
  CASE WHEN e_known > own THEN (e_sum - coalesce(salary, 0)) / (e_known - own)
    WHEN s_known > own THEN (s_sum - coalesce(salary, 0)) / (s_known - own)
    WHEN a_known > own THEN (a_sum - coalesce(salary, 0)) / (a_known - own) END AS estimated_salary
FROM totals"""
)


def implausible_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings paid three times more or less than their employer's other listings."""
    return salary_estimates.implausible_salaries(read_company_records(spark, tables_dir, above={"avg_salary": 0}))


IMPLAUSIBLE_SALARIES_SQL = (
    "WITH "
    + CONFORMED_RECORDS
    + """,
listings AS (SELECT DISTINCT record_id, company_id, avg_salary FROM records WHERE avg_salary > 0),
others AS (
  SELECT a.record_id, a.company_id, a.avg_salary, count(*) AS n, exp(avg(ln(b.avg_salary))) AS others_salary
  FROM listings a JOIN listings b ON a.company_id = b.company_id AND a.record_id <> b.record_id
  GROUP BY ALL
)
SELECT record_id, company_id, avg_salary, others_salary, avg_salary / others_salary AS salary_ratio
FROM others WHERE n >= 3 AND (avg_salary / others_salary > 3 OR others_salary / avg_salary > 3)"""
)

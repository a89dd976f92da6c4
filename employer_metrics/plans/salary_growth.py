"""Jobs over the yearly salary history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from employer_metrics.operators import growth
from employer_metrics.plans.sql_common import LABELED_RECORDS
from employer_metrics.sources.tables import read_company_records, read_salary_history

PERIODS = 5


def compound_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compound salary growth rate of each company over 5 periods."""
    return growth.compound_growth(read_salary_history(spark, tables_dir), PERIODS)


# Series per company: copies removed, NULL/NaN salaries as 0, each period
# paired with the previous one.
_GROWTH_CTE = """
series AS (
  SELECT DISTINCT company_id, period,
    CASE WHEN salary IS NULL OR isnan(salary) THEN 0e0 ELSE salary END AS salary
  FROM salary_history
),
pairs AS (
  SELECT company_id, salary,
    lag(salary) OVER (PARTITION BY company_id ORDER BY period) AS prev
  FROM series
),
growth AS (
  SELECT company_id,
    pow(product(CASE WHEN prev > 0 THEN salary / prev ELSE 1e0 END), 1e0 / 5) - 1 AS growth_rate
  FROM pairs GROUP BY company_id
)"""

COMPOUND_GROWTH_SQL = "WITH " + _GROWTH_CTE + "\nSELECT company_id, growth_rate FROM growth"


def company_growth_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten companies with the highest compound salary growth."""
    return growth.company_growth_rank(compound_growth(spark, tables_dir))


COMPANY_GROWTH_RANK_SQL = (
    "WITH "
    + _GROWTH_CTE
    + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY growth_rate DESC, company_id) AS INTEGER) AS position,
    company_id, growth_rate
  FROM growth WHERE NOT isnan(growth_rate)
) WHERE position <= 10"""
)


def growth_with_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean compound salary growth per broad sector of the companies listed in it."""
    records = read_company_records(spark, tables_dir).select("company_id", "description")
    return growth.growth_with_sector(compound_growth(spark, tables_dir), records)


GROWTH_WITH_SECTOR_SQL = (
    "WITH "
    + LABELED_RECORDS
    + ","
    + _GROWTH_CTE
    + """,
company_sectors AS (SELECT DISTINCT company_id, broad_sector FROM labeled)
SELECT broad_sector, count(*) AS companies,
  avg(growth_rate) FILTER (WHERE NOT isnan(growth_rate)) AS avg_growth
FROM company_sectors JOIN growth USING (company_id)
GROUP BY broad_sector"""
)


def company_salary_growth_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies per broad sector and band of compound salary growth."""
    records = read_company_records(spark, tables_dir).select("company_id", "description")
    return growth.company_growth_bands(compound_growth(spark, tables_dir), records)


COMPANY_SALARY_GROWTH_BANDS_SQL = (
    "WITH "
    + LABELED_RECORDS
    + ","
    + _GROWTH_CTE
    + """,
company_sectors AS (SELECT DISTINCT company_id, broad_sector FROM labeled)
SELECT broad_sector,
  CASE WHEN growth_rate + 1e-9 >= 0.10 THEN 'high' WHEN growth_rate + 1e-9 >= 0.02 THEN 'moderate'
    WHEN growth_rate + 1e-9 >= 0 THEN 'flat' ELSE 'negative' END AS growth_band,
  count(*) AS companies
FROM company_sectors JOIN growth USING (company_id)
WHERE NOT isnan(growth_rate)
GROUP BY ALL"""
)

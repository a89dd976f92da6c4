"""Shared pieces of the DuckDB check statements.

Every job in :mod:`employer_metrics.plans` has a SQL statement beside it that
states what the job returns, for DuckDB over the same Parquet tables
registered as views under their table names. The statements are written by
hand from the rules, not generated from the Python code, so a wrong bound
cannot agree with itself. Numeric literals are written as doubles
(``20e0``) because plain decimals such as ``0.4`` are DECIMAL in DuckDB.
"""

# Conformed company records: NULL/NaN numbers as 0, NULL texts as ''.
CONFORMED_RECORDS = """
records AS (
  SELECT
    record_id,
    company_id,
    coalesce(company_name, '') AS company_name,
    coalesce(description, '') AS description,
    CASE WHEN rating IS NULL OR isnan(rating) THEN 0e0 ELSE rating END AS rating,
    coalesce(highly_rated_for, '') AS highly_rated_for,
    coalesce(critically_rated_for, '') AS critically_rated_for,
    CASE WHEN total_reviews IS NULL OR isnan(total_reviews) THEN 0e0 ELSE total_reviews END AS total_reviews,
    CASE WHEN avg_salary IS NULL OR isnan(avg_salary) THEN 0e0 ELSE avg_salary END AS avg_salary,
    CASE WHEN interviews_taken IS NULL OR isnan(interviews_taken) THEN 0e0 ELSE interviews_taken END AS interviews_taken,
    coalesce(total_jobs, 0) AS total_jobs,
    CASE WHEN total_benefits IS NULL OR isnan(total_benefits) THEN 0e0 ELSE total_benefits END AS total_benefits,
    scraped_at
  FROM company_records
)"""

# Every label and score of the rows of a `records` CTE.
RECORD_LABEL_CTES = """
fine AS (
  SELECT *,
    CASE
      WHEN contains(lower(description), 'it services') OR contains(lower(description), 'consulting') THEN 'IT Services'
      WHEN contains(lower(description), 'banking') THEN 'Banking'
      WHEN contains(lower(description), 'telecom') THEN 'Telecommunications'
      WHEN contains(lower(description), 'pharma') OR contains(lower(description), 'healthcare') THEN 'Healthcare'
      WHEN contains(lower(description), 'retail') THEN 'Retail'
      ELSE 'Other'
    END AS fine_sector,
    CASE
      WHEN total_reviews >= 50000 THEN 100
      WHEN total_reviews >= 20000 THEN 80
      WHEN total_reviews >= 10000 THEN 60
      WHEN total_reviews >= 5000 THEN 40
      WHEN total_reviews >= 1000 THEN 20
      ELSE 10
    END + CASE WHEN rating >= 4 THEN 20 ELSE 0 END AS popularity_score
  FROM records
),
labeled AS (
  SELECT *,
    CASE fine_sector
      WHEN 'IT Services' THEN 'Technology'
      WHEN 'Banking' THEN 'Financial Services'
      WHEN 'Healthcare' THEN 'Healthcare & Life Sciences'
      WHEN 'Telecommunications' THEN 'Communications'
      WHEN 'Retail' THEN 'Consumer Services'
      ELSE 'Other Industries'
    END AS broad_sector,
    CASE
      WHEN rating >= 4.5 THEN 'Excellent'
      WHEN rating >= 4.0 THEN 'Very Good'
      WHEN rating >= 3.5 THEN 'Good'
      WHEN rating >= 3.0 THEN 'Average'
      WHEN rating >= 2.0 THEN 'Below Average'
      ELSE 'Poor'
    END AS rating_category,
    CASE
      WHEN total_reviews >= 50000 THEN 'Very Popular'
      WHEN total_reviews >= 20000 THEN 'Popular'
      WHEN total_reviews >= 5000 THEN 'Moderately Popular'
      ELSE 'Less Popular'
    END AS popularity_category,
    CASE
      WHEN avg_salary >= 1000 THEN 'Excellent Salary'
      WHEN avg_salary >= 500 THEN 'Good Salary'
      WHEN avg_salary >= 200 THEN 'Average Salary'
      ELSE 'Below Average Salary'
    END AS salary_category,
    (rating * 20e0) * 4e-1
      + (popularity_score * 5e-1) * 3e-1
      + least(avg_salary / 10e0, 50e0) * 2e-1
      + least(total_benefits / 100e0, 30e0) * 1e-1 AS attractiveness_score,
    CASE
      WHEN (CASE WHEN interviews_taken > 0 THEN total_jobs / interviews_taken ELSE 0e0 END) >= 2 THEN 'High Growth'
      WHEN (CASE WHEN interviews_taken > 0 THEN total_jobs / interviews_taken ELSE 0e0 END) >= 1 THEN 'Moderate Growth'
      WHEN (CASE WHEN interviews_taken > 0 THEN total_jobs / interviews_taken ELSE 0e0 END) >= 0.5 THEN 'Steady Growth'
      ELSE 'Limited Growth'
    END AS growth_potential,
    rating >= 4 AS highly_rated
  FROM fine
)"""

# Conformed records with every label and score.
LABELED_RECORDS = CONFORMED_RECORDS + ",\n" + RECORD_LABEL_CTES

# Mean positive salary per broad sector, and the high-potential rows, over `labeled`.
HIGH_POTENTIAL_CTES = """
sector_avg AS (
  SELECT broad_sector, avg(avg_salary) AS sector_avg
  FROM labeled WHERE avg_salary > 0 GROUP BY broad_sector
),
high_potential AS (
  SELECT l.*
  FROM labeled l JOIN sector_avg s USING (broad_sector)
  WHERE l.rating >= 4 AND l.avg_salary >= s.sector_avg * 9e-1 AND l.popularity_score >= 60
)"""

HIGH_POTENTIAL_ROWS = LABELED_RECORDS + ",\n" + HIGH_POTENTIAL_CTES

# The record columns returned by row-level jobs.
RECORD_SELECT = """record_id, company_name, description, rating, highly_rated_for, critically_rated_for,
  total_reviews, avg_salary, interviews_taken, total_jobs, total_benefits"""

# Export lines loaded as typed records (header copies, short lines dropped).
LOADED_LINES = """
header AS (
  SELECT value FROM company_lines ORDER BY line_no LIMIT 1
),
split AS (
  SELECT line_no,
    CASE WHEN regexp_replace(value, ',+\\z', '') = '' THEN []::VARCHAR[]
      ELSE string_split(regexp_replace(value, ',+\\z', ''), ',') END AS fields
  FROM company_lines
  WHERE value <> (SELECT value FROM header)
),
wellformed AS (
  SELECT line_no, fields FROM split WHERE len(fields) >= 10
),
raw_fields AS (
  SELECT line_no,
    regexp_replace(fields[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+\\z', '', 'g') AS company_name,
    regexp_replace(fields[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+\\z', '', 'g') AS description,
    regexp_replace(fields[3], '[^0-9.\\-]', '', 'g') AS rating_digits,
    regexp_replace(fields[4], '^[\\x00-\\x20]+|[\\x00-\\x20]+\\z', '', 'g') AS highly_rated_for,
    regexp_replace(fields[5], '^[\\x00-\\x20]+|[\\x00-\\x20]+\\z', '', 'g') AS critically_rated_for,
    regexp_replace(fields[6], '[^0-9.\\-]', '', 'g') AS reviews_digits,
    regexp_replace(fields[7], '[^0-9.\\-]', '', 'g') AS salary_digits,
    regexp_replace(fields[8], '[^0-9.\\-]', '', 'g') AS interviews_digits,
    regexp_replace(fields[9], '[^0-9]', '', 'g') AS jobs_digits,
    regexp_replace(fields[10], '[^0-9.\\-]', '', 'g') AS benefits_digits
  FROM wellformed
),
loaded AS (
  SELECT line_no, company_name, description,
    CASE WHEN regexp_full_match(rating_digits, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(rating_digits AS DOUBLE) ELSE 0e0 END AS rating,
    highly_rated_for, critically_rated_for,
    CASE WHEN regexp_full_match(reviews_digits, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(reviews_digits AS DOUBLE) ELSE 0e0 END AS total_reviews,
    CASE WHEN regexp_full_match(salary_digits, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(salary_digits AS DOUBLE) ELSE 0e0 END AS avg_salary,
    CASE WHEN regexp_full_match(interviews_digits, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(interviews_digits AS DOUBLE) ELSE 0e0 END AS interviews_taken,
    coalesce(TRY_CAST(jobs_digits AS BIGINT), 0) AS total_jobs,
    CASE WHEN regexp_full_match(benefits_digits, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(benefits_digits AS DOUBLE) ELSE 0e0 END AS total_benefits
  FROM raw_fields
)"""

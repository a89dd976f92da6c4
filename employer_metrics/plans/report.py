"""The six-stage company report.

The report loads company records once, runs six stages over them and
writes five CSV results under one output folder:

==========================  =============================================
stage                       writes (under the output root)
==========================  =============================================
basic statistics            nothing; reports the bundled summary
sector analysis             ``sector-analysis/sector-counts``
rating analysis             ``rating-analysis`` (top ten by rating)
salary analysis             ``salary-analysis`` (counts per salary band)
advanced filtering          ``advanced-filtering`` (screen, even if empty)
high potential              ``high-potential-analysis`` (even if empty)
==========================  =============================================

The records are read once: a text export is parsed once into a Parquet
table in the shared work area, and a typed table is conformed once and
written there too, so no stage parses or conforms the input again. Small results are written as one part
file; the two row-level results are written by all tasks in parallel.
Every write is attempted; if any failed, the report raises afterwards.
Side results that stages report (counts, a five-row preview, benchmarks)
have a fixed small size and are logged.
"""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from employer_metrics.operators import aggregates, filters, joins, rankings, summary
from employer_metrics.schema import RECORD_ID_COLUMNS, conform
from employer_metrics.sources.csv_sink import write_results_csv
from employer_metrics.sources.tables import read_company_records, read_raw_company_records
from employer_metrics.sources.text_export import load_companies
from employer_metrics.plans.leaderboards import RATING_LEADERBOARD_SQL
from employer_metrics.plans.screening import HIGH_POTENTIAL_SQL, SCREEN_COMPANIES_BROAD_SQL
from employer_metrics.plans.sql_common import HIGH_POTENTIAL_ROWS, LABELED_RECORDS
from employer_metrics.plans.statistics import SALARY_DISTRIBUTION_SQL
from employer_metrics.workspace import run_folder, written_once

log = logging.getLogger(__name__)

# Parameters of the report's stages.
SUMMARY_TOP_RATED = 5
REPORT_TOP_RATED = 10
SCREEN_MIN_RATING = 4.0
SCREEN_SECTOR = "Technology"
RATED_SECTOR = "Financial Services"
RATED_MIN_RATING = 3.5

# Bounds that every result of a stage implies, for the Parquet reader.
STAGE_BOUNDS = {
    "advanced_filtering": {"rating": min(SCREEN_MIN_RATING, RATED_MIN_RATING)},
    "high_potential": {"rating": joins.HIGH_POTENTIAL_MIN_RATING},
}

SECTOR_COUNTS_PATH = "sector-analysis/sector-counts"
RATING_ANALYSIS_PATH = "rating-analysis"
SALARY_ANALYSIS_PATH = "salary-analysis"
ADVANCED_FILTERING_PATH = "advanced-filtering"
HIGH_POTENTIAL_PATH = "high-potential-analysis"


@dataclass
class StageResult:
    """What one stage computed: its main table, what it writes of it, and its reported side results.

    A write is a path, the rows to write as a function of the table, and
    whether they go to one file.
    """

    table: DataFrame
    writes: list[tuple[str, Callable[[DataFrame], DataFrame], bool]] = field(default_factory=list)
    reported: dict[str, DataFrame] = field(default_factory=dict)
    persisted: list[DataFrame] = field(default_factory=list)


class ReportWriteError(RuntimeError):
    """One or more report results could not be written."""


def _all_rows(table: DataFrame) -> DataFrame:
    return table


def _record_columns(records: DataFrame) -> list[str]:
    return [c for c in RECORD_ID_COLUMNS if c in records.columns]


def basic_statistics_stage(records: DataFrame) -> StageResult:
    """Summary with ranked sector and band counts and a numbered top five."""
    return StageResult(summary.analytics_summary(records, top_n=SUMMARY_TOP_RATED, ranked=True))


def sector_analysis_stage(records: DataFrame) -> StageResult:
    """Per sector: count, mean positive salary and top-five ranks; writes the counts."""
    overview = summary.sector_overview(records)
    counts = lambda table: table.select("broad_sector", "companies").orderBy(F.desc("companies"), "broad_sector")
    return StageResult(overview, [(SECTOR_COUNTS_PATH, counts, True)])


def rating_analysis_stage(records: DataFrame) -> StageResult:
    """The ten best-rated records, numbered; writes them as (company_name, rating)."""
    leaderboard = rankings.rating_leaderboard(records, REPORT_TOP_RATED)
    written = lambda table: table.orderBy("position").select("company_name", "rating")
    return StageResult(leaderboard, [(RATING_ANALYSIS_PATH, written, True)])


def salary_analysis_stage(records: DataFrame) -> StageResult:
    """Counts per salary band; also reports the industry benchmarks."""
    distribution = aggregates.salary_distribution(records)
    return StageResult(
        distribution,
        [(SALARY_ANALYSIS_PATH, _all_rows, True)],
        {"industry_benchmarks": aggregates.industry_benchmarks(records)},
    )


def advanced_filtering_stage(records: DataFrame) -> StageResult:
    """Popular Technology records rated 4.0+; also counts Financial Services rated 3.5+.

    Both compare broad sector labels.
    """
    screened = filters.screen_companies(records, SCREEN_MIN_RATING, SCREEN_SECTOR, level="broad").select(
        *_record_columns(records)
    )
    rated = filters.count_sector_rated(records, RATED_SECTOR, RATED_MIN_RATING, level="broad")
    return StageResult(
        screened, [(ADVANCED_FILTERING_PATH, _all_rows, False)], {"financial_services_rated": rated}
    )


def high_potential_stage(records: DataFrame, sector_averages: DataFrame | None = None) -> StageResult:
    """High-potential records; also reports their count and a five-row preview.

    The count is the number of rows written, observed during the write. The
    found rows are kept while the stage runs, so the preview reads them
    instead of repeating the sector join. With ``sector_averages`` given,
    ``records`` need only hold those rated well enough.
    """
    found = joins.high_potential(records.select(*_record_columns(records)), sector_averages)
    found = found.persist(StorageLevel.MEMORY_AND_DISK)
    return StageResult(
        found,
        [(HIGH_POTENTIAL_PATH, _all_rows, False)],
        {"high_potential_preview": joins.high_potential_preview(found)},
        [found],
    )


REPORT_STAGES: list[tuple[str, Callable[[DataFrame], StageResult]]] = [
    ("basic_statistics", basic_statistics_stage),
    ("sector_analysis", sector_analysis_stage),
    ("rating_analysis", rating_analysis_stage),
    ("salary_analysis", salary_analysis_stage),
    ("advanced_filtering", advanced_filtering_stage),
    ("high_potential", high_potential_stage),
]


def _require_output(output_root: str) -> str:
    if output_root is None or not str(output_root).strip():
        raise ValueError("output path must not be blank")
    return str(output_root).rstrip("/")


def run_stage(
    name: str,
    stage: Callable[[DataFrame], StageResult],
    records: DataFrame,
    output_root: str,
    table_path: str | None = None,
) -> tuple[StageResult, list[tuple[str, int]], list[tuple[str, Exception]]]:
    """Run one stage: attempt each of its writes and log its reported results.

    The rows of each result are counted while it is written, by an
    observation on the write itself, so counting costs no extra job. With a
    ``table_path`` the stage's table is first written there as Parquet, and
    everything else, the returned table too, is read from it.
    """
    result = stage(records)
    if table_path:
        small = all(single_file for _, _, single_file in result.writes)
        (result.table.coalesce(1) if small else result.table).write.parquet(table_path)
        result.table = records.sparkSession.read.schema(result.table.schema).parquet(table_path)
    written: list[tuple[str, int]] = []
    failed: list[tuple[str, Exception]] = []
    for relative, rows_of, single_file in result.writes:
        df = rows_of(result.table)
        path = f"{output_root}/{relative}"
        rows = Observation(f"{name}:{relative}")
        try:
            write_results_csv(df.observe(rows, F.count(F.lit(1)).alias("rows")), path, single_file=single_file)
            written.append((relative, rows.get["rows"]))
            log.info("stage %s wrote %d rows to %s", name, rows.get["rows"], path)
        except Exception as exc:
            log.error("stage %s could not write %s: %s", name, path, exc)
            failed.append((relative, exc))
    try:
        for label, side in result.reported.items():
            log.info("stage %s, %s: %s", name, label, [row.asDict() for row in side.collect()])
    finally:
        for kept in result.persisted:
            kept.unpersist()
    return result, written, failed


def _use_scheduler_pool(spark: SparkSession, pool: str) -> None:
    """Submit this thread's jobs to ``pool``; with fair scheduling, pools share executors evenly.

    Without fair scheduling the setting has no effect. Sessions without direct
    access to the cluster (such as Spark Connect clients) skip it.
    """
    try:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", pool)
    except Exception:
        return


def run_report(records: DataFrame, output_root: str) -> DataFrame:
    """Run the six stages over ``records``; return ``(result_path, rows)`` per written result.

    The stages do not depend on each other, so they are submitted together
    from a thread pool and Spark runs their jobs side by side, each stage in
    its own scheduler pool; each stage's small side results are logged as
    they arrive. ``records`` should already
    be persisted or otherwise cheap to re-read.
    """
    output_root = _require_output(output_root)

    def run(named: tuple[str, Callable[[DataFrame], StageResult]]):
        name, stage = named
        _use_scheduler_pool(records.sparkSession, f"employer-metrics-{name}")
        result, stage_written, stage_failed = run_stage(name, stage, records, output_root)
        if name == "basic_statistics":
            log.info("stage %s: %s", name, [row.asDict() for row in result.table.collect()])
        return stage_written, stage_failed

    written: list[tuple[str, int]] = []
    failed: list[tuple[str, Exception]] = []
    with ThreadPoolExecutor(max_workers=len(REPORT_STAGES)) as pool:
        for stage_written, stage_failed in pool.map(run, REPORT_STAGES):
            written.extend(stage_written)
            failed.extend(stage_failed)
    if failed:
        raise ReportWriteError(
            "could not write: " + ", ".join(f"{path} ({exc})" for path, exc in failed)
        ) from failed[0][1]
    return records.sparkSession.createDataFrame(written, "result_path string, rows bigint")


def company_report(spark: SparkSession, export_path: str, output_root: str) -> DataFrame:
    """Load the company export text file and run the report on it.

    The text is parsed once and the typed records are written as Parquet to a
    fresh folder of the shared work area; every stage then reads that table,
    each only the columns it needs. Parsing is the costly step, and a written
    table needs no re-parsing if an executor is lost. It is deleted at the
    end. Fails on a missing or empty export and on a blank output path.
    """
    _require_output(output_root)
    with written_once(load_companies(spark, export_path), "typed-companies") as records:
        return run_report(records, output_root)


def company_report_from_records(records: DataFrame, output_root: str) -> DataFrame:
    """Run the report on a typed company table, writing the same results.

    The table is conformed and written once; every stage reads its columns from there.
    """
    _require_output(output_root)
    with written_once(conform(records), "typed-companies") as conformed:
        return run_report(conformed, output_root)


def company_report_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over ``company_records``, written under a fresh folder of the shared work area."""
    records = read_raw_company_records(spark, tables_dir).select(*RECORD_ID_COLUMNS)
    return company_report_from_records(records, run_folder(spark, "company-report"))


def stage_records(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The conformed records that a stage needs."""
    return read_company_records(spark, tables_dir, at_least=STAGE_BOUNDS.get(name)).select(*RECORD_ID_COLUMNS)


def _stage_job(spark: SparkSession, tables_dir: str, name: str, **inputs: DataFrame) -> DataFrame:
    """Run one stage over the conformed records, with its writes, and return its table."""
    stage = functools.partial(dict(REPORT_STAGES)[name], **inputs)
    records = stage_records(spark, tables_dir, name)
    folder = run_folder(spark, f"{name}-stage")
    result, _, failed = run_stage(name, stage, records, folder, f"{folder}/table")
    if failed:
        raise ReportWriteError(f"stage {name} could not write its result") from failed[0][1]
    return result.table


def basic_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage one over the conformed records: the bundled summary with ranked counts."""
    return _stage_job(spark, tables_dir, "basic_statistics")


def sector_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage two: per sector count, mean positive salary and top-five ranks; writes the counts."""
    return _stage_job(spark, tables_dir, "sector_analysis")


def rating_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage three: the ten best-rated records, numbered; writes them."""
    return _stage_job(spark, tables_dir, "rating_analysis")


def salary_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage four: records per salary band; writes them and reports the industry benchmarks."""
    return _stage_job(spark, tables_dir, "salary_analysis")


def advanced_filtering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage five: the Technology screen; writes it and reports the Financial Services count."""
    return _stage_job(spark, tables_dir, "advanced_filtering")


def high_potential_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage six: high-potential records; writes them and reports a five-row preview."""
    averages = joins.sector_average_table(read_company_records(spark, tables_dir, above={"avg_salary": 0}))
    return _stage_job(spark, tables_dir, "high_potential", sector_averages=averages)



# Check statements for the stage jobs and the table-based report.
BASIC_STATISTICS_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """,
top_rated AS (
  SELECT company_name, rating,
    CAST(row_number() OVER (ORDER BY rating DESC, company_name ASC) AS INTEGER) AS position
  FROM labeled WHERE rating > 0
),
sectors AS (
  SELECT broad_sector, count(*) AS n,
    CAST(row_number() OVER (ORDER BY count(*) DESC, broad_sector) AS INTEGER) AS position
  FROM labeled GROUP BY broad_sector
),
bands AS (
  SELECT rating_category, count(*) AS n,
    CAST(row_number() OVER (ORDER BY count(*) DESC, rating_category) AS INTEGER) AS position
  FROM labeled GROUP BY rating_category
)
SELECT 'company_count' AS metric, NULL::VARCHAR AS label, NULL::INTEGER AS position,
  CAST(count(*) AS DOUBLE) AS value FROM labeled
UNION ALL
SELECT 'average_rating', NULL, NULL, avg(rating) FILTER (WHERE rating > 0) FROM labeled
UNION ALL
SELECT 'sector_count', broad_sector, position, CAST(n AS DOUBLE) FROM sectors
UNION ALL
SELECT 'top_rated', company_name, position, rating FROM top_rated WHERE position <= 5
UNION ALL
SELECT 'rating_band', rating_category, position, CAST(n AS DOUBLE) FROM bands
UNION ALL
SELECT 'sector_avg_salary', broad_sector, NULL, avg(avg_salary) FROM labeled WHERE avg_salary > 0 GROUP BY broad_sector"""
)

SECTOR_ANALYSIS_SQL = (
    "WITH "
    + LABELED_RECORDS
    + """,
sectors AS (
  SELECT broad_sector, count(*) AS companies, avg(avg_salary) FILTER (WHERE avg_salary > 0) AS avg_salary
  FROM labeled GROUP BY broad_sector
),
by_count AS (
  SELECT broad_sector, row_number() OVER (ORDER BY companies DESC, broad_sector) AS r FROM sectors
),
by_salary AS (
  SELECT broad_sector, row_number() OVER (ORDER BY avg_salary DESC, broad_sector) AS r
  FROM sectors WHERE avg_salary IS NOT NULL
)
SELECT s.broad_sector, s.companies, s.avg_salary,
  CAST(CASE WHEN c.r <= 5 THEN c.r END AS INTEGER) AS count_rank,
  CAST(CASE WHEN p.r <= 5 THEN p.r END AS INTEGER) AS salary_rank
FROM sectors s JOIN by_count c USING (broad_sector) LEFT JOIN by_salary p USING (broad_sector)"""
)

RATING_ANALYSIS_SQL = RATING_LEADERBOARD_SQL
SALARY_ANALYSIS_SQL = SALARY_DISTRIBUTION_SQL
ADVANCED_FILTERING_SQL = SCREEN_COMPANIES_BROAD_SQL
HIGH_POTENTIAL_ANALYSIS_SQL = HIGH_POTENTIAL_SQL

COMPANY_REPORT_FROM_TABLE_SQL = (
    "WITH "
    + HIGH_POTENTIAL_ROWS
    + """
SELECT 'sector-analysis/sector-counts' AS result_path, count(DISTINCT broad_sector) AS rows FROM labeled
UNION ALL
SELECT 'rating-analysis', least(10, count(*) FILTER (WHERE rating > 0)) FROM labeled
UNION ALL
SELECT 'salary-analysis', count(DISTINCT salary_category) FROM labeled
UNION ALL
SELECT 'advanced-filtering',
  count(*) FILTER (WHERE rating >= 4 AND lower(broad_sector) = 'technology' AND popularity_score >= 50)
FROM labeled
UNION ALL
SELECT 'high-potential-analysis', count(*) FROM high_potential"""
)

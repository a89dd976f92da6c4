"""Physical plan checks: the jobs keep to the shapes that scale.

* No Python evaluation anywhere: every rule is a JVM expression.
* Joins to per-sector figures broadcast the small side.
* Global top-n lists use TakeOrderedAndProject, not a full sort.
* Per-group top-n lists limit each group inside each task before the shuffle.
* Plain filters reach the Parquet reader, and scans read only used columns.
"""

from __future__ import annotations

import inspect

import pytest

from employer_metrics.plans import export_lines, leaderboards, record_labels, report, salary_growth, screening, statistics
from employer_metrics.sources.tables import read_company_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs():
    for module in (statistics, screening, leaderboards, record_labels, salary_growth, export_lines):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params == ["spark", "tables_dir"] and name not in {"conform_company_records", "write_results_csv"}:
                    yield name, fn


@pytest.mark.parametrize("name, job", list(_jobs()))
def test_no_python_evaluation(spark, tables_dir, name, job):
    plan = _plan(job(spark, tables_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, f"{name} runs Python: {node}"


def test_high_potential_broadcasts_sector_means(spark, tables_dir):
    plan = _plan(screening.high_potential(spark, tables_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_lookup_join_broadcasts_small_lookup(spark, tables_dir):
    plan = _plan(screening.with_sector_average(spark, tables_dir))
    assert "BroadcastHashJoin" in plan


def test_top_n_is_take_ordered(spark, tables_dir):
    assert "TakeOrderedAndProject" in _plan(leaderboards.top_by_rating(spark, tables_dir))
    assert "TakeOrderedAndProject" in _plan(leaderboards.top_attractive_companies(spark, tables_dir))


def test_top_per_sector_limits_before_shuffle(spark, tables_dir):
    plan = _plan(leaderboards.top_rated_per_sector(spark, tables_dir))
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan


def test_filter_reaches_parquet_and_scan_is_pruned(spark, tables_dir):
    plan = _plan(screening.filter_min_salary(spark, tables_dir))
    assert "GreaterThanOrEqual(avg_salary,500.0)" in plan
    narrow = _plan(statistics.average_rating(spark, tables_dir))
    assert "ReadSchema: struct<rating:double>" in narrow


def test_aggregates_are_partial_before_shuffle(spark, tables_dir):
    for job in (statistics.sector_counts, statistics.median_rating, statistics.sector_benchmarks):
        plan = _plan(job(spark, tables_dir))
        assert "partial_" in plan


def test_summary_scans_records_twice_at_most(spark, tables_dir):
    plan = _plan(statistics.analytics_summary(spark, tables_dir))
    assert plan.count("FileScan parquet") <= 2
    assert "Expand" in plan


def test_conform_keeps_pruning(spark, tables_dir):
    df = read_company_records(spark, tables_dir).select("rating")
    assert "ReadSchema: struct<rating:double>" in _plan(df)


def test_benchmarks_scan_once_without_joins(spark, tables_dir):
    for job in (statistics.industry_benchmarks, statistics.sector_benchmarks, statistics.median_rating):
        plan = _plan(job(spark, tables_dir))
        assert plan.count("FileScan parquet") == 1, job.__name__
        assert "Join" not in plan and "Subquery" not in plan, job.__name__


def test_header_is_sought_among_line_numbers_alone(spark, tables_dir):
    plan = export_lines.drop_header_lines(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "min(line_no" in plan and "min_by" not in plan


def test_company_sectors_stay_a_hash_aggregation(spark, tables_dir):
    assert "ObjectHashAggregate" not in _plan(salary_growth.growth_with_sector(spark, tables_dir))


@pytest.mark.parametrize("stage, bound", [("advanced_filtering", 3.5), ("high_potential", 4.0)])
def test_report_stages_read_well_rated_records_only(spark, tables_dir, stage, bound):
    assert f"GreaterThanOrEqual(rating,{bound})" in _plan(report.stage_records(spark, tables_dir, stage))

"""Latest listing per company, monthly sector ratings, and sector salary against benchmarks."""

from __future__ import annotations

import datetime

import pytest

from employer_metrics.operators.aggregates import sector_company_counts
from employer_metrics.operators.joins import benchmark_coverage, sector_salary_vs_benchmark
from employer_metrics.operators.profiles import latest_company_profiles, monthly_sector_ratings

UTC = datetime.timezone.utc

SCHEMA = "record_id bigint, company_id bigint, company_name string, description string, rating double, " \
    "avg_salary double, total_reviews double, scraped_at timestamp"


def _listing(record_id, company_id, when, rating=4.0, salary=100.0, description="Banking"):
    return (record_id, company_id, f"c{company_id}", description, rating, salary, 10.0, when)


def test_latest_listing_per_company(spark):
    t1 = datetime.datetime(2025, 1, 5, tzinfo=UTC)
    t2 = datetime.datetime(2025, 3, 1, tzinfo=UTC)
    rows = [
        _listing(1, 7, t2, rating=3.0),
        _listing(2, 7, t1, rating=5.0),          # older, arrives later
        _listing(3, 7, t2, rating=4.5),          # same time as 1, larger record_id wins
        _listing(3, 7, t2, rating=4.5),          # re-delivered copy
        _listing(4, 8, t1, description="Retail"),
    ]
    got = {r.company_id: r for r in latest_company_profiles(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[7].record_id, got[7].rating, got[7].listings) == (3, 4.5, 4)
    assert (got[8].record_id, got[8].broad_sector, got[8].listings) == (4, "Consumer Services", 1)


def test_monthly_sector_ratings(spark):
    rows = [
        _listing(1, 1, datetime.datetime(2025, 1, 31, 23, 59, tzinfo=UTC), rating=4.0),
        _listing(2, 1, datetime.datetime(2025, 1, 1, 0, 0, tzinfo=UTC), rating=0.0),
        _listing(3, 2, datetime.datetime(2025, 2, 1, 0, 0, tzinfo=UTC), rating=3.0),
    ]
    got = sorted(tuple(r) for r in monthly_sector_ratings(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [
        ("Financial Services", datetime.date(2025, 1, 1), 2, 1, 4.0),
        ("Financial Services", datetime.date(2025, 2, 1), 1, 1, 3.0),
    ]


def test_sector_salary_vs_benchmark(spark, five):
    lookup = spark.createDataFrame(
        [("Technology", 700.0), ("Technology", 0.0), ("technology ", 1.0), ("Energy", 5.0)],
        "sector string, average_salary double",
    )
    got = sorted(tuple(r) for r in sector_salary_vs_benchmark(five, lookup).collect())
    assert got == [("Technology", 690.0, 0.0, None), ("Technology", 690.0, 700.0, pytest.approx(690.0 / 700))]


def test_sector_company_counts(spark):
    rows = [(1, 10, "Banking"), (2, 10, "Banking"), (3, 11, "Banking"), (4, 10, "Retail")]
    df = spark.createDataFrame(rows, "record_id bigint, company_id bigint, description string")
    got = {r.broad_sector: (r.listings, r.companies) for r in sector_company_counts(df).collect()}
    assert got == {"Financial Services": (3, 2), "Consumer Services": (1, 1)}


def test_benchmark_coverage(spark, five):
    lookup = spark.createDataFrame(
        [("Technology", 1.0), ("Technology", 2.0), ("technology ", 3.0), ("Energy", 4.0), ("Consumer Services", 5.0)],
        "sector string, average_salary double",
    )
    got = {r.label: (r.in_records, r.benchmark_rows) for r in benchmark_coverage(five, lookup).collect()}
    assert got == {
        "Technology": (True, 2),
        "technology ": (False, 1),
        "Energy": (False, 1),
        "Consumer Services": (True, 1),
        "Financial Services": (True, 0),
        "Healthcare & Life Sciences": (True, 0),
    }

"""Small tables with answers worked out by hand, each with a value on a bound or a tie."""

from __future__ import annotations

import math

import pytest

from employer_metrics.operators import aggregates, filters, joins, rankings
from employer_metrics.schema import conform

from tests.conftest import make_records, record


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_min_salary_includes_the_bound(spark):
    df = make_records(spark, [record(1, salary=500), record(2, salary=499.9), record(3, salary=500.1), record(4)])
    assert sorted(r.record_id for r in filters.filter_min_salary(df, 500.0).collect()) == [1, 3]


def test_top_sectors_break_ties_by_name(spark):
    counts = spark.createDataFrame([("C", 2), ("A", 2), ("B", 5), ("D", 1)], "broad_sector string, companies bigint")
    assert _rows(rankings.top_sectors_by_count(counts, 3)) == [(1, "B", 5), (2, "A", 2), (3, "C", 2)]
    means = spark.createDataFrame([("C", 7.0), ("A", 7.0), ("B", 6.9)], "broad_sector string, avg_salary double")
    assert _rows(rankings.top_sectors_by_salary(means, 2)) == [(1, "A", 7.0), (2, "C", 7.0)]


def test_most_attractive(spark):
    df = make_records(spark, [
        record(3, "Tie", rating=3.9, reviews=20_000),                             # 31.2 + 12
        record(2, "Tie", rating=3.9, reviews=20_000),
        record(1, "Capped", rating=4.0, reviews=50_000, salary=9_000, benefits=9_000),  # 32 + 18 + 10 + 3
        record(4, "Plain", rating=1.0, reviews=999),                              # 8 + 1.5
    ])
    got = _rows(rankings.top_attractive_companies(df, 3))
    assert [(r[0], r[1], r[2]) for r in got] == [(1, 1, "Capped"), (2, 2, "Tie"), (3, 3, "Tie")]
    assert [r[3] for r in got] == pytest.approx([63.0, 43.2, 43.2])


def test_high_potential_preview_orders_ties_by_name(spark):
    # The sector's mean is 950, so 855 is exactly the salary needed.
    df = make_records(spark, [
        record(1, "B", "Banking", 4.0, 20_000, 855), record(2, "A", "Banking", 4.0, 20_000, 1_000),
        record(3, "Low pay", "Banking", 5.0, 50_000, 845), record(4, "Low rating", "Banking", 3.9, 50_000, 1_100),
    ])
    assert _rows(joins.high_potential_preview(joins.high_potential(df))) == [("A", "Banking", 4.0), ("B", "Banking", 4.0)]


def test_counts_by_band(spark):
    df = make_records(spark, [
        record(1, description="Telecom", rating=4.5, reviews=50_000, interviews=2, jobs=4),
        record(2, description="telecom", rating=4.4, reviews=49_999, interviews=2, jobs=2),
        record(3, description="Retail", rating=4.5, reviews=5_000, interviews=2, jobs=1),
        record(4, description="TELECOM", rating=4.6, reviews=4_999, interviews=0, jobs=9),
    ])
    assert dict(_rows(aggregates.popularity_distribution(df))) == {
        "Very Popular": 1, "Popular": 1, "Moderately Popular": 1, "Less Popular": 1,
    }
    assert dict(_rows(aggregates.growth_potential_distribution(df))) == {
        "High Growth": 1, "Moderate Growth": 1, "Steady Growth": 1, "Limited Growth": 1,
    }
    assert sorted(_rows(aggregates.sector_rating_matrix(df))) == [
        ("Communications", "Excellent", 2), ("Communications", "Very Good", 1), ("Consumer Services", "Excellent", 1),
    ]


def test_conform_replaces_missing_values_only(spark):
    missing = (1, None, None, math.nan, None, None, None, math.nan, None, None, math.nan)
    odd = (2, " A\t", "", 41.0, "", "x", -1.0, 0.0, 3.5, -2, 1e9)
    got = sorted(_rows(conform(make_records(spark, [missing, odd]))))
    assert got == [(1, "", "", 0.0, "", "", 0.0, 0.0, 0.0, 0, 0.0), odd]

"""Aggregates, rankings and summaries on small made-up tables with exact answers."""

from __future__ import annotations

import pytest

from employer_metrics.operators import aggregates, rankings, summary
from employer_metrics.operators.scorecard import sector_scorecard

from tests.conftest import make_records, record


def _as_dict(df, key="broad_sector", value="companies"):
    return {r[key]: r[value] for r in df.collect()}


def test_five_company_aggregates(five):
    assert aggregates.company_count(five).first().companies == 5
    assert _as_dict(aggregates.sector_counts(five)) == {
        "Technology": 2,
        "Financial Services": 1,
        "Healthcare & Life Sciences": 1,
        "Consumer Services": 1,
    }
    averages = _as_dict(aggregates.sector_avg_salary(five), value="avg_salary")
    assert averages == pytest.approx(
        {"Technology": 690.0, "Financial Services": 900.0, "Healthcare & Life Sciences": 640.0, "Consumer Services": 450.0}
    )
    assert aggregates.average_rating(five).first().avg_rating == pytest.approx(3.98)
    assert _as_dict(aggregates.rating_distribution(five), "rating_category") == {"Very Good": 3, "Good": 2}
    salary = [(r.salary_category, r.companies) for r in aggregates.salary_distribution(five).collect()]
    assert salary == [("Good Salary", 4), ("Average Salary", 1)]
    bench = aggregates.industry_benchmarks(five).first()
    assert (bench.median_rating, bench.avg_reviews) == (pytest.approx(4.0), pytest.approx(35200.0))
    assert (bench.avg_salary, bench.avg_benefits) == (pytest.approx(674.0), pytest.approx(8.2))


def test_top_by_rating_and_leaderboard(five):
    top = [(r.company_name, r.rating) for r in rankings.top_by_rating(five, 3).collect()]
    assert top == [("Harbour Trust", 4.4), ("Verda Care", 4.2), ("Brightwater", 4.0)]
    board = [tuple(r) for r in rankings.rating_leaderboard(five, 3).collect()]
    assert board == [(1, "Harbour Trust", 4.4), (2, "Verda Care", 4.2), (3, "Brightwater", 4.0)]
    with pytest.raises(ValueError):
        rankings.top_by_rating(five, 0)


def test_ties_at_the_cut_break_by_name(spark):
    rows = [record(i, name=n, rating=r) for i, (n, r) in enumerate(
        [("b", 4.0), ("a", 4.0), ("c", 4.0), ("z", 4.5), ("a", 4.0), ("x", 0.0)]
    )]
    df = make_records(spark, rows)
    board = [tuple(r) for r in rankings.rating_leaderboard(df, 4).collect()]
    assert board == [(1, "z", 4.5), (2, "a", 4.0), (3, "a", 4.0), (4, "b", 4.0)]
    assert rankings.top_by_rating(df, 100).count() == 5


@pytest.mark.parametrize(
    "ratings, median",
    [([3.5, 3.8, 4.1, 4.2], 3.95), ([3.5, 3.8, 4.1], 3.8), ([4.4], 4.4), ([], None)],
)
def test_exact_median(spark, ratings, median):
    rows = [record(i, rating=r, salary=100) for i, r in enumerate(ratings)]
    rows.append(record(99, rating=1.0, salary=0))  # not valid: no salary
    got = aggregates.median_rating(make_records(spark, rows)).first().median_rating
    assert got == (None if median is None else pytest.approx(median))


def test_approx_median_within_rank_band(spark):
    values = [1.0 + (i % 41) / 10 for i in range(2000)]
    df = make_records(spark, [record(i, rating=v, salary=10) for i, v in enumerate(values)])
    got = aggregates.approx_median_rating(df).first().median_rating
    ordered = sorted(values)
    n = len(ordered)
    low, high = max(1, int(0.49 * n)), -(-51 * n // 100)
    assert ordered[low - 1] <= got <= ordered[high - 1]


def test_zero_salary_sector_is_counted_but_has_no_average(spark):
    rows = [record(1, description="Banking", salary=0), record(2, description="Retail", salary=300)]
    df = make_records(spark, rows)
    assert _as_dict(aggregates.sector_counts(df)) == {"Financial Services": 1, "Consumer Services": 1}
    assert _as_dict(aggregates.sector_avg_salary(df), value="avg_salary") == {"Consumer Services": 300.0}
    overview = {r.broad_sector: r for r in summary.sector_overview(df).collect()}
    assert overview["Financial Services"].avg_salary is None
    assert overview["Financial Services"].salary_rank is None
    assert overview["Consumer Services"].salary_rank == 1


def test_summary_matches_its_parts(five):
    rows = summary.analytics_summary(five).collect()
    by_metric = {}
    for r in rows:
        by_metric.setdefault(r.metric, []).append(r)
    assert by_metric["company_count"][0].value == 5.0
    assert by_metric["average_rating"][0].value == pytest.approx(3.98)
    assert {r.label: r.value for r in by_metric["sector_count"]}["Technology"] == 2.0
    assert [(r.position, r.label) for r in sorted(by_metric["top_rated"], key=lambda r: r.position)] == [
        (1, "Harbour Trust"), (2, "Verda Care"), (3, "Brightwater"), (4, "Kornblum"), (5, "Nordlys Data"),
    ]
    assert {r.label: r.value for r in by_metric["sector_avg_salary"]}["Technology"] == pytest.approx(690.0)
    assert all(r.position is None for r in by_metric["rating_band"])


def test_ranked_distributions(five):
    rows = [tuple(r) for r in summary.ranked_distributions(five).collect()]
    assert ("sector", 1, "Technology", 2) in rows
    assert ("sector", 2, "Consumer Services", 1) in rows
    assert ("rating_band", 1, "Very Good", 3) in rows
    assert ("rating_band", 2, "Good", 2) in rows


def test_scorecard_on_five(five):
    card = {r.broad_sector: r for r in sector_scorecard(five).collect()}
    assert card["Technology"].companies == 2
    assert card["Technology"].high_potential == 0
    assert card["Financial Services"].high_potential == 1
    assert card["Technology"].avg_attractiveness == pytest.approx((53.81 + 57.007) / 2)


def test_top_rated_per_sector_keeps_three(spark):
    rows = [record(i, name=f"n{i}", description="Banking", rating=1.0 + i / 10) for i in range(10)]
    rows += [record(100, name="r", description="Retail", rating=3.0), record(101, description="Retail", rating=0.0)]
    got = [tuple(r) for r in rankings.top_rated_per_sector(make_records(spark, rows)).collect()]
    assert sorted(got) == [
        ("Consumer Services", 1, "r", 3.0),
        ("Financial Services", 1, "n9", 1.9),
        ("Financial Services", 2, "n8", 1.8),
        ("Financial Services", 3, "n7", 1.7),
    ]


def test_distinct_record_counts(spark):
    rows = [record(1, description="Banking"), record(1, description="Banking"), record(2, description="Banking"),
            record(3, description="Retail")]
    got = {r.broad_sector: (r.listings, r.distinct_records)
           for r in aggregates.distinct_record_counts(make_records(spark, rows)).collect()}
    assert got == {"Financial Services": (3, 2), "Consumer Services": (1, 1)}


def test_review_weighted_rating(spark):
    rows = [record(1, description="Banking", rating=4.0, reviews=300),
            record(2, description="Banking", rating=2.0, reviews=100),
            record(3, description="Banking", rating=5.0, reviews=0),
            record(4, description="Banking", rating=0.0, reviews=1000),
            record(5, description="Retail", rating=3.0, reviews=0)]
    got = {r.broad_sector: tuple(r)[1:] for r in aggregates.sector_review_weighted_rating(make_records(spark, rows)).collect()}
    assert got["Financial Services"] == (3, pytest.approx(11 / 3), 400.0, pytest.approx(3.5))
    assert got["Consumer Services"] == (1, 3.0, None, None)


def test_benchmarks_without_valid_rows(spark):
    df = make_records(spark, [record(1, rating=0.0, salary=100), record(2, rating=4.0, salary=0)])
    row = aggregates.industry_benchmarks(df).first()
    assert tuple(row) == (None, None, None, None)
    assert aggregates.sector_benchmarks(df).count() == 0


def test_exact_median_per_group_with_repeated_values(spark):
    rows = [(g, v) for g, values in {"a": [1.0, 1.0, 1.0, 5.0], "b": [2.0, 9.0], "c": [7.0]}.items() for v in values]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in aggregates.exact_median(df, "v", by=["g"]).collect()}
    assert got == {"a": 1.0, "b": 5.5, "c": 7.0}


@pytest.mark.parametrize("ranked", [False, True])
def test_summary_of_no_records(spark, ranked):
    rows = summary.analytics_summary(make_records(spark, []), ranked=ranked).collect()
    assert sorted(tuple(r) for r in rows) == [("average_rating", None, None, None), ("company_count", None, None, 0.0)]

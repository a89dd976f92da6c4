"""Per-record labels and scores: the example companies, every bound, and missing values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from employer_metrics.functions import labels, scores
from employer_metrics.operators.enrich import with_labels
from employer_metrics.operators.filters import competitive_benefits

from tests.conftest import make_records, record

EXPECTED_FIVE = {
    # name: fine, broad, rating band, popularity band, salary band, popularity score, attractiveness, growth
    "Nordlys Data": ("IT Services", "Technology", "Good", "Very Popular", "Good Salary", 100, 53.81, "High Growth"),
    "Brightwater": ("IT Services", "Technology", "Very Good", "Popular", "Good Salary", 100, 57.007, "High Growth"),
    "Harbour Trust": ("Banking", "Financial Services", "Very Good", "Popular", "Good Salary", 100, 60.209, "High Growth"),
    "Verda Care": (
        "Healthcare", "Healthcare & Life Sciences", "Very Good", "Moderately Popular", "Good Salary", 80, 55.6095, "High Growth",
    ),
    "Kornblum": ("Retail", "Consumer Services", "Good", "Popular", "Average Salary", 80, 50.6055, "High Growth"),
}


def test_five_companies_labels(five):
    rows = with_labels(five).collect()
    assert len(rows) == 5
    for row in rows:
        fine, broad, band, pop, sal, score, attr, growth = EXPECTED_FIVE[row.company_name]
        assert (row.fine_sector, row.broad_sector, row.rating_category) == (fine, broad, band)
        assert (row.popularity_category, row.salary_category, row.growth_potential) == (pop, sal, growth)
        assert row.popularity_score == score
        assert row.attractiveness_score == pytest.approx(attr, abs=1e-9)
        assert row.highly_rated == (row.rating >= 4.0)


def test_competitive_benefits_at_industry_average(five):
    flags = {r.company_name: r.competitive for r in competitive_benefits(five, 8.2).collect()}
    assert flags == {
        "Nordlys Data": True,
        "Brightwater": False,
        "Harbour Trust": True,
        "Verda Care": True,
        "Kornblum": False,
    }


def test_competitive_benefits_rejects_negative_average(five):
    with pytest.raises(ValueError):
        competitive_benefits(five, -1.0)


@pytest.mark.parametrize(
    "description, fine, broad",
    [
        ("Retail Banking", "Banking", "Financial Services"),
        ("Credit Services", "IT Services", "Technology"),
        ("Telecom retail outlets", "Telecommunications", "Communications"),
        ("  MANAGEMENT consulting ", "IT Services", "Technology"),
        ("Biopharma", "Healthcare", "Healthcare & Life Sciences"),
        ("Healthcare | Public", "Healthcare", "Healthcare & Life Sciences"),
        ("Consumer Retail", "Retail", "Consumer Services"),
        ("Oil & Gas", "Other", "Other Industries"),
        ("", "Other", "Other Industries"),
        (None, "Other", "Other Industries"),
    ],
)
def test_sector_keywords(spark, description, fine, broad):
    df = spark.createDataFrame([(description,)], "description string")
    row = df.select(labels.fine_sector().alias("f"), labels.broad_sector().alias("b")).first()
    assert (row.f, row.b) == (fine, broad)


def _one(spark, expr, **values):
    cols = ", ".join(f"{k} {'bigint' if k == 'total_jobs' else 'double'}" for k in values)
    row = tuple(float(v) if isinstance(v, int) and k != "total_jobs" else v for k, v in values.items())
    df = spark.createDataFrame([row], cols)
    return df.select(expr.alias("v")).first().v


@pytest.mark.parametrize(
    "rating, band",
    [
        (4.5, "Excellent"), (4.49, "Very Good"), (4.0, "Very Good"), (3.99, "Good"), (3.5, "Good"),
        (3.49, "Average"), (3.0, "Average"), (2.99, "Below Average"), (2.0, "Below Average"),
        (1.99, "Poor"), (0.0, "Poor"), (-1.0, "Poor"), (41.0, "Excellent"), (None, "Poor"), (float("nan"), "Poor"),
    ],
)
def test_rating_bands(spark, rating, band):
    assert _one(spark, labels.rating_category(), rating=rating) == band


@pytest.mark.parametrize(
    "reviews, band",
    [
        (50000, "Very Popular"), (49999, "Popular"), (20000, "Popular"), (19999, "Moderately Popular"),
        (5000, "Moderately Popular"), (4999, "Less Popular"), (0, "Less Popular"), (None, "Less Popular"),
        (float("nan"), "Less Popular"),
    ],
)
def test_popularity_bands(spark, reviews, band):
    assert _one(spark, labels.popularity_category(), total_reviews=reviews) == band


@pytest.mark.parametrize(
    "salary, band",
    [
        (1000, "Excellent Salary"), (999.9, "Good Salary"), (500, "Good Salary"), (499.9, "Average Salary"),
        (200, "Average Salary"), (199.9, "Below Average Salary"), (0, "Below Average Salary"),
        (-5, "Below Average Salary"), (float("nan"), "Below Average Salary"),
    ],
)
def test_salary_bands(spark, salary, band):
    assert _one(spark, labels.salary_category(), avg_salary=salary) == band


@pytest.mark.parametrize(
    "reviews, rating, score",
    [
        (50000, 4.0, 120), (50000, 3.99, 100), (49999, 0.0, 80), (20000, 0.0, 80), (19999, 0.0, 60),
        (10000, 0.0, 60), (9999, 0.0, 40), (5000, 0.0, 40), (4999, 0.0, 20), (1000, 0.0, 20),
        (999, 0.0, 10), (0, 4.5, 30), (None, None, 10), (float("nan"), float("nan"), 10),
    ],
)
def test_popularity_score(spark, reviews, rating, score):
    assert _one(spark, scores.popularity_score(), total_reviews=reviews, rating=rating) == score


@pytest.mark.parametrize(
    "jobs, interviews, label",
    [
        (4, 2.0, "High Growth"), (399, 200.0, "Moderate Growth"), (2, 2.0, "Moderate Growth"),
        (1, 2.0, "Steady Growth"), (99, 200.0, "Limited Growth"), (5, 0.0, "Limited Growth"),
        (5, -1.0, "Limited Growth"), (0, 3.0, "Limited Growth"), (None, None, "Limited Growth"),
    ],
)
def test_growth_potential(spark, jobs, interviews, label):
    assert _one(spark, labels.growth_potential(), total_jobs=jobs, interviews_taken=interviews) == label


def test_attractiveness_caps_and_example(spark):
    cases = [
        # rating, reviews, salary, benefits, expected
        (4.0, 20000.0, 600.0, 2000.0, 59.0),
        (5.0, 50000.0, 1e9, 1e9, 40.0 + 18.0 + 10.0 + 3.0),
        (0.0, 0.0, -1000.0, 0.0, 0.0 + 1.5 - 20.0 + 0.0),
        (None, None, None, None, 1.5),
    ]
    df = spark.createDataFrame(
        [c[:4] for c in cases], "rating double, total_reviews double, avg_salary double, total_benefits double"
    )
    got = [r.v for r in df.select(scores.attractiveness_score().alias("v")).collect()]
    for value, case in zip(got, cases):
        assert value == pytest.approx(case[4], abs=1e-9)


def test_highly_rated_is_never_null(spark):
    df = spark.createDataFrame([(4.0,), (3.99,), (41.0,), (None,), (float("nan"),)], "rating double")
    assert [r.v for r in df.select(labels.is_highly_rated().alias("v")).collect()] == [True, False, True, False, False]


def test_labels_depend_on_the_row_only(spark):
    rows = [record(1, description="Banking", rating=4.2, reviews=6000, salary=700), record(2)]
    one = with_labels(make_records(spark, rows[:1])).drop("record_id").collect()
    both = with_labels(make_records(spark, rows)).where(F.col("record_id") == 1).drop("record_id").collect()
    assert one == both
    assert not math.isnan(one[0].attractiveness_score)

"""Filters, screens, combinators and joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from employer_metrics.operators import filters, joins

from tests.conftest import make_records, record


def _names(df):
    return sorted(r.company_name for r in df.collect())


def test_high_potential_on_five(five):
    assert _names(joins.high_potential(five)) == ["Harbour Trust", "Verda Care"]


def test_screen_levels(five):
    assert _names(filters.screen_companies(five, 4.0, "IT Services")) == ["Brightwater"]
    assert _names(filters.screen_companies(five, 4.0, "Technology")) == []
    assert _names(filters.screen_companies(five, 4.0, "technology", level="broad")) == ["Brightwater"]


@pytest.mark.parametrize("rating, sector", [(-0.1, "IT Services"), (5.1, "IT Services"), (4.0, "  "), (4.0, "")])
def test_screen_argument_checks(five, rating, sector):
    with pytest.raises(ValueError):
        filters.screen_companies(five, rating, sector)


def test_combinators(five):
    with pytest.raises(ValueError):
        filters.combine_filters()
    with pytest.raises(ValueError):
        filters.chain_transforms()
    conditions = [filters.min_rating(4.0), filters.min_popularity(50), filters.sector_is("IT Services")]
    one_order = _names(five.where(filters.combine_filters(*conditions)))
    other_order = _names(five.where(filters.combine_filters(*reversed(conditions))))
    assert one_order == other_order == ["Brightwater"]
    fewer = _names(five.where(filters.combine_filters(*conditions[:1])))
    assert set(one_order) <= set(fewer)


def _add_flag(df):
    return df.withColumn("flag", F.col("rating") >= 4.1)


def _keep_flagged(df):
    return df.where("flag")


def test_chain_order_matters(five):
    add_flag, keep_flagged = _add_flag, _keep_flagged
    assert _names(filters.chain_transforms(add_flag, keep_flagged)(five)) == ["Harbour Trust", "Verda Care"]
    with pytest.raises(Exception):
        filters.chain_transforms(keep_flagged, add_flag)(five).collect()


def test_count_sector_rated(five):
    assert filters.count_sector_rated(five, "Banking", 3.5).first().companies == 1
    assert filters.count_sector_rated(five, "Financial Services", 3.5).first().companies == 0
    assert filters.count_sector_rated(five, "Financial Services", 3.5, level="broad").first().companies == 1


def test_salary_exactly_at_the_bound_passes(spark):
    rows = [
        record(1, name="at", description="Banking", rating=4.0, reviews=5000, salary=900),
        record(2, name="other", description="Banking", rating=1.0, reviews=0, salary=1100),
        record(3, name="zero", description="Banking", rating=4.5, reviews=60000, salary=0),
        record(4, name="unpopular", description="Banking", rating=4.5, reviews=999, salary=2000),
    ]
    # Sector mean = (900 + 1100 + 2000) / 3 = 1333.3; 0.9 of it is 1200, so only "unpopular" clears pay but not popularity.
    assert _names(joins.high_potential(make_records(spark, rows))) == []
    rows[3] = record(4, name="popular", description="Banking", rating=4.5, reviews=5000, salary=2000)
    assert _names(joins.high_potential(make_records(spark, rows))) == ["popular"]
    exact = [record(1, name="a", description="Retail", rating=4.0, reviews=5000, salary=90.0),
             record(2, name="b", description="Retail", rating=1.0, salary=110.0)]
    assert _names(joins.high_potential(make_records(spark, exact))) == ["a"]


def test_with_sector_average_repeats_and_case(spark, five):
    lookup = spark.createDataFrame(
        [("Technology", 640.0), ("technology ", 700.0), ("Financial Services", 590.0), ("Financial Services", 615.5)],
        "sector string, average_salary double",
    )
    got = sorted((r.company_name, r.sector_average) for r in joins.with_sector_average(five, lookup).collect())
    assert got == [
        ("Brightwater", 640.0),
        ("Harbour Trust", 590.0),
        ("Harbour Trust", 615.5),
        ("Nordlys Data", 640.0),
    ]
    salted = sorted(
        (r.company_name, r.sector_average)
        for r in joins.with_sector_average(five, lookup, max_broadcast_rows=0, salt_buckets=3).collect()
    )
    assert salted == got


def test_benefits_vs_industry(spark, five):
    got = {r.record_id: (r.industry_avg, r.competitive) for r in joins.benefits_vs_industry(five).collect()}
    assert got[1][0] == pytest.approx(8.2)
    assert [got[i][1] for i in range(1, 6)] == [True, False, True, True, False]
    none_valid = make_records(spark, [record(1, rating=0.0, salary=100, benefits=5.0)])
    row = joins.benefits_vs_industry(none_valid).first()
    assert (row.industry_avg, row.competitive) == (None, False)


def test_salary_gap(spark):
    rows = [record(1, description="Retail", salary=100), record(2, description="Retail", salary=300),
            record(3, description="Banking", salary=0)]
    got = sorted((r.record_id, r.salary_ratio) for r in joins.salary_gap_to_sector(make_records(spark, rows)).collect())
    assert got == [(1, 0.5), (2, 1.5)]

"""Employers that enter or leave the high-potential search."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from employer_metrics.operators import employers
from employer_metrics.operators.joins import high_potential, join_per_key
from employer_metrics.plans.employers import high_potential_changes
from employer_metrics.sources.tables import read_company_records


def test_changes_match_two_separate_searches(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    records = read_company_records(spark, folder)
    part = lambda later: records.where((F.col("scraped_at") >= F.lit("2026-01-01").cast("timestamp")) == later)
    ids = lambda df: {r.company_id for r in df.select("company_id").distinct().collect()}
    (was, listed), (now, listed_now) = ((ids(high_potential(part(later))), ids(part(later))) for later in (False, True))
    status = lambda company, high, listing: company in high if company in listing else None
    expected = {c: (status(c, was, listed), status(c, now, listed_now)) for c in was ^ now}
    got = high_potential_changes(spark, folder).collect()
    assert {r.company_id: (r.was_high, r.is_high) for r in got} == expected and len(got) == len(expected) > 0


def test_employer_of_a_sector_without_known_salaries_was_listed(spark):
    since = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    rows = [
        (7, "Retail", 4.5, 90_000.0, 0.0, since - datetime.timedelta(days=9)),  # no retail salary is known then
        (7, "Retail", 4.5, 90_000.0, 800.0, since),
        (8, "Banking", 4.5, 90_000.0, 800.0, since - datetime.timedelta(days=9)),
    ]
    schema = "company_id bigint, description string, rating double, total_reviews double, avg_salary double, scraped_at timestamp"
    got = employers.high_potential_changes(spark.createDataFrame(rows, schema), since).collect()
    assert sorted(map(tuple, got)) == [(7, False, True), (8, True, None)]


def test_join_per_key_treats_large_and_small_keys_alike(spark):
    rows = spark.range(4_000).selectExpr("id", "CASE WHEN id < 1500 THEN 1 WHEN id < 1600 THEN NULL ELSE id END AS k", "CASE WHEN id % 2 = 0 THEN 2000 END AS other")
    table = spark.range(0, 4_000, 3).selectExpr("id + 1 AS k", "id AS value")
    for how in ("inner", "left"):
        got = join_per_key(rows, table, "k", how)
        assert got.columns == ["k", "id", "other", "value"]
        assert got.exceptAll(rows.join(table, "k", how)).isEmpty() and got.count() == rows.join(table, "k", how).count()
    assert join_per_key(rows.limit(0), table, "k").collect() == []

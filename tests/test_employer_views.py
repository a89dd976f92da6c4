"""Name matching, skyline, segments, month summaries, forecasts and validation on made-up rows."""

from __future__ import annotations

import datetime
import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from employer_metrics.operators import month_summaries, name_matching, profiles, salary_forecast, salary_trend, segments, skyline
from employer_metrics.plans import employer_views
from employer_metrics.sources import record_validation
from employer_metrics.sources.tables import read_raw_company_records
from employer_metrics.workspace import run_folder


def pieces(name):
    return {name[i : i + 3] for i in range(max(1, len(name) - 2))}


def test_alike_names_match_comparing_all_pairs(spark):
    rng = random.Random(1)
    stems = ["".join(rng.choices("abcdeé😀 ", k=rng.randrange(1, 14))).strip() or "x" for _ in range(60)]
    names = sorted({rng.choice((s, s + "s", s[1:], s + " ltd", "the " + s)) or "y" for s in stems for _ in range(6)})
    expected = {}
    for a, b in itertools.combinations(names, 2):
        x, y = pieces(a), pieces(b)
        if len(x & y) / len(x | y) >= 0.7:
            expected[tuple(sorted((a, b)))] = len(x & y) / len(x | y)
    got = name_matching.similar_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()
    assert {(r.name_a, r.name_b): r.similarity for r in got} == pytest.approx(expected) and len(expected) > 20


def test_employers_are_counted_under_either_name(spark):
    rows = [(1, "Nordlys  Data"), (2, " NORDLYS\tdata "), (1, "nordlys data"), (3, "Nordlys Datas"), (1, "Nordlys Datas"), (4, "Verda"), (5, None), (6, "  ")]
    got = name_matching.employer_name_matches(spark.createDataFrame(rows, "company_id bigint, company_name string")).collect()
    assert {(r.name_a, r.name_b): r.employers for r in got} == {
        ("nordlys data", "nordlys data"): 2, ("nordlys datas", "nordlys datas"): 2, ("nordlys data", "nordlys datas"): 3,
    }


@pytest.mark.parametrize("block_rows", [4096, 5])
def test_skyline_matches_comparing_all_pairs(spark, block_rows):
    rng = random.Random(2)
    # The second group's values add up to the same, so that no row beats another.
    rows = [("a", k, float(rng.randrange(6)), float(rng.randrange(6)), float(rng.randrange(6))) for k in range(300)]
    rows += [("b", k, float(k), float(40 - k), 1.0) for k in range(40)]
    beats = lambda x, y: x != y and all(a >= b for a, b in zip(x, y))
    expected = {r[:2] for r in rows if not any(r[0] == o[0] and beats(o[2:], r[2:]) for o in rows)}
    table = spark.createDataFrame(rows, "team string, id bigint, x double, y double, z double").repartition(5)
    got = skyline.skyline(table, "team", "id", ["x", "y", "z"], block_rows).collect()
    assert {(r.team, r.id) for r in got} == expected and len(got) == len(expected)
    assert skyline.skyline(table.limit(0), "team", "id", ["x", "y"]).collect() == []


@pytest.mark.parametrize("block_rows", [4096, 10])
def test_skyline_tasks_compare_few_rows(monkeypatch, block_rows):
    compared = []
    beaten = skyline.beaten
    monkeypatch.setattr(skyline, "beaten", lambda x, others: compared.append(len(x) * len(others)) or beaten(x, others))
    x = np.random.default_rng(4).random((8000, 3))
    table = pa.table({"team": ["a"] * len(x), "x": x[:, 0], "y": x[:, 1], "z": x[:, 2], "id": range(len(x))})
    tasks = skyline._unbeaten_in_task(3, block_rows)(iter(table.to_batches(max_chunksize=2000)))
    left = {k for batch in tasks for k in batch.column(4).to_pylist()}
    expected = set(np.flatnonzero(~beaten(x, x)).tolist())
    assert left == expected if block_rows == 4096 else left > expected
    assert sum(compared) < 500 * len(x)


def test_segments_are_nearest_and_tight(spark, tables_dir):
    rows = employer_views.employer_segments(spark, tables_dir).toPandas()
    x = np.stack([rows.rating, np.log(rows.avg_salary), np.log(rows.total_reviews)], axis=1)
    x = (x - x.mean(0)) / x.std(0)
    centres = np.array([x[rows.segment == k].mean(0) for k in range(5)])
    squares = ((x[:, None] - centres) ** 2).sum(2)
    own = squares[np.arange(len(x)), rows.segment]
    assert (own <= squares.min(1) + 1e-9).mean() > 0.999 and own.sum() <= 0.5 * (x**2).sum()


@pytest.mark.parametrize("different", [0, 1, 5, 6, 8])
def test_segments_of_few_employers(spark, different):
    rows = [(k, k % different, 4.0, 10.0 * (1 + k % different), 5.0) for k in range(3 * different)]
    schema = "record_id bigint, company_id bigint, rating double, avg_salary double, total_reviews double"
    got = segments.employer_segments(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == different and len({r.segment for r in got}) == min(5, different)


def test_range_summaries_stay_within_their_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    listings = read_raw_company_records(spark, folder)
    summaries = run_folder(spark, "summaries-test")
    # Two deliveries, of which the later one also holds listings of earlier months.
    late = F.pmod(F.xxhash64("record_id"), F.lit(10)) == 0
    month_summaries.add_to_summaries(listings.where((F.col("scraped_at") < "2026-01-01") & ~late), summaries)
    month_summaries.add_to_summaries(listings.where((F.col("scraped_at") >= "2026-01-01") | late), summaries)
    got = month_summaries.summarise_ranges(spark.read.parquet(summaries)).toPandas()
    rows = listings.dropDuplicates(["record_id"]).select("company_id", "rating", "avg_salary", month_summaries.utc_month().alias("month")).toPandas()
    months = sorted(set(rows.month))
    assert {(r.first_month, r.last_month) for r in got.itertuples()} == set(itertools.combinations_with_replacement(months, 2))
    for r in got.sample(25, random_state=1).itertuples():
        part = rows[(rows.month >= r.first_month) & (rows.month <= r.last_month)]
        assert r.employers == pytest.approx(part.company_id.nunique(), rel=0.05)
        for values, median, most in ((part.rating, r.median_rating, 5), (part.avg_salary, r.median_salary, math.inf)):
            values = values[(values > 0) & (values <= most)]
            assert (values < median).mean() <= 0.52 and (values > median).mean() <= 0.52


def test_month_without_known_values(spark):
    rows = [(1, 7, 0.0, None, datetime.datetime(2025, 5, 3)), (1, 7, 0.0, None, datetime.datetime(2025, 5, 3)), (2, 7, 41.0, -1.0, datetime.datetime(2025, 5, 9))]
    listings = spark.createDataFrame(rows, "record_id bigint, company_id bigint, rating double, avg_salary double, scraped_at timestamp")
    may = datetime.date(2025, 5, 1)
    assert [tuple(r) for r in month_summaries.summarise_ranges(month_summaries.summarise_months(listings)).collect()] == [(may, may, 1, None, None)]


HISTORY = [(1, 2020, 100.0), (1, 2021, 110.0), (1, 2021, 110.0), (1, 2024, None), (2, 2021, 50.0), (2, 2023, 60.5), (3, 2022, -1.0), (4, 2020, 80.0)]


def forecasts(spark, rows):
    history = spark.createDataFrame(rows, "company_id bigint, period int, salary double")
    return {r.company_id: tuple(r)[1:] for r in salary_forecast.forecast_salaries(history).collect()}


def test_forecasts_follow_the_market(spark):
    got = forecasts(spark, HISTORY)
    assert got.keys() == {1, 2, 4}  # company 3 has no known salary
    assert got[1] == pytest.approx((2021, 110, 121, 100))  # nothing had grown before 2021
    assert got[2] == pytest.approx((2023, 60.5, 66.55, 60.5))
    assert got[4] == (2020, 80, 80, None)


def test_forecasts_rest_on_earlier_years_only(spark):
    later = [*HISTORY, (5, 2022, 10.0), (5, 2023, 900.0)]
    assert forecasts(spark, later)[1] == pytest.approx(forecasts(spark, HISTORY)[1])
    assert forecasts(spark, later)[2][3] == pytest.approx(60.5)
    assert forecasts(spark, []) == {}


def test_forecasts_beat_the_last_salary(spark, data_root):
    got = employer_views.forecast_salaries(spark, f"{data_root}/sf0.1").where("backtest_salary IS NOT NULL").toPandas().set_index("company_id")
    history = spark.read.parquet(f"{data_root}/sf0.1/salary_history.parquet").where("salary > 0 AND NOT isnan(salary)").distinct().toPandas()
    before = history.sort_values("period").groupby("company_id").salary.apply(lambda s: s.iloc[-2] if len(s) > 1 else None)
    plain = (before.reindex(got.index) - got.last_salary).abs().mean()
    assert (got.backtest_salary - got.last_salary).abs().mean() <= 0.95 * plain and len(got) >= 1000


def trends(spark, rows):
    history = spark.createDataFrame(rows, "company_id bigint, period int, salary double")
    return {r.company_id: tuple(r)[1:] for r in salary_trend.robust_salary_trend(history).collect()}


def test_one_wrong_year_hardly_moves_the_trend(spark):
    right = [(1, 2014 + k, 100.0 + 10 * k) for k in range(9)]
    assert trends(spark, right) == {1: (9, 2022, 10.0, 180.0)}
    for wrong in range(9):
        rows = [(c, p, 1e9 if k == wrong else s) for k, (c, p, s) in enumerate(right)]
        assert trends(spark, rows)[1] == pytest.approx((9, 2022, 10, 180))


def test_trend_of_few_or_unknown_years(spark):
    rows = [(1, 2020, 50.0), (1, 2020, 50.0), (2, 2020, 10.0), (2, 2024, 30.0), (2, 2025, math.nan), (3, 2021, 0.0), (3, 2022, None), (4, 2021, math.inf)]
    assert trends(spark, rows) == {1: (1, 2020, None, 50.0), 2: (2, 2024, 5.0, 30.0)}
    assert trends(spark, []) == {}


def test_sessions_end_after_a_longer_gap_only(spark):
    start, gap, tick = datetime.datetime(2025, 3, 1), datetime.timedelta(hours=6), datetime.timedelta(microseconds=1)
    second, third = start + gap, start + 2 * gap + tick
    rows = [(4, 1, third), (2, 1, second), (1, 1, start), (2, 1, second), (3, 1, start + tick), (5, 2, second), (6, 3, datetime.datetime(1969, 12, 31, 20)), (7, 3, datetime.datetime(1970, 1, 1, 3))]
    listings = spark.createDataFrame(rows, "record_id bigint, company_id bigint, scraped_at timestamp")
    got = {tuple(r) for r in profiles.scrape_sessions(listings, gap).collect()}
    assert got == {(1, start, second, 3), (1, third, third, 1), (2, second, second, 1), (3, rows[6][2], rows[6][2], 1), (3, rows[7][2], rows[7][2], 1)}
    assert profiles.scrape_sessions(listings.limit(0)).collect() == []


def test_every_record_lands_in_one_table(spark, data_root):
    records = read_raw_company_records(spark, f"{data_root}/odd")
    folder = run_folder(spark, "validation-test")
    for _ in range(2):  # a second run replaces the first one's tables
        found = record_validation.split_valid(records, f"{folder}/good", f"{folder}/bad").collect()
    good, bad = (spark.read.parquet(f"{folder}/{name}") for name in ("good", "bad"))
    assert good.unionAll(bad).exceptAll(records).isEmpty() and records.exceptAll(good.unionAll(bad)).isEmpty()
    assert record_validation.impossible_values(good).isEmpty() and bad.count() > 0
    assert {r.record_id for r in found} == {r.record_id for r in bad.collect()}


def test_missing_numbers_are_possible(spark):
    rows = [(1, math.nan, None, 0.0, math.inf, None, 1.0), (2, 5.0, 1.0, -0.5, 2.0, -3, -math.inf)]
    schema = "record_id bigint, rating double, total_reviews double, avg_salary double, interviews_taken double, total_jobs bigint, total_benefits double"
    got = {tuple(r) for r in record_validation.impossible_values(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(1, "interviews_taken", math.inf), (2, "avg_salary", -0.5), (2, "total_jobs", -3.0), (2, "total_benefits", -math.inf)}

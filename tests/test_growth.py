"""Compound growth: the rules on short series, and a brute-force check on a real table."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from employer_metrics.operators.growth import company_growth_bands, company_growth_rank, compound_growth, growth_with_sector
from employer_metrics.sources.tables import read_salary_history

SERIES = [
    # values in period order, periods, expected rate
    ([100.0, 110.0, 121.0, 133.1], 3, 0.1),
    ([100.0, 121.0], 2, 0.1),
    ([100.0], 1, 0.0),
    ([0.0, 100.0, 121.0], 2, 0.1),
    ([100.0, 0.0, 50.0], 2, -1.0),
    ([100.0, -50.0], 1, -1.5),
    ([100.0, -50.0, 25.0], 2, float("nan")),
    ([100.0, None, 50.0], 2, -1.0),
    ([100.0, float("nan"), 50.0], 2, -1.0),
]


def _history(spark, rows):
    return spark.createDataFrame(rows, "company_id bigint, period int, salary double")


@pytest.mark.parametrize("values, periods, expected", SERIES)
def test_series_rules(spark, values, periods, expected):
    rows = [(7, 2013 + i, v) for i, v in enumerate(values)]
    got = compound_growth(_history(spark, rows), periods).first().growth_rate
    if math.isnan(expected):
        assert math.isnan(got)
    else:
        assert got == pytest.approx(expected, abs=1e-9)


def test_copies_and_arrival_order_change_nothing(spark):
    rows = [(1, 2015, 121.0), (1, 2013, 100.0), (1, 2014, 110.0), (1, 2014, 110.0), (1, 2013, 100.0), (2, 2020, 5.0)]
    got = {r.company_id: r.growth_rate for r in compound_growth(_history(spark, rows), 2).collect()}
    assert got[1] == pytest.approx(0.1)
    assert got[2] == 0.0


def test_periods_must_be_positive(spark):
    with pytest.raises(ValueError):
        compound_growth(_history(spark, [(1, 2013, 1.0)]), 0)


def _brute_force(rows, periods):
    series = defaultdict(dict)
    for company, period, salary in rows:
        value = 0.0 if salary is None or math.isnan(salary) else salary
        series[company][period] = value
    out = {}
    for company, by_period in series.items():
        values = [by_period[p] for p in sorted(by_period)]
        product = 1.0
        for prev, nxt in zip(values, values[1:]):
            product *= nxt / prev if prev > 0 else 1.0
        out[company] = math.pow(product, 1.0 / periods) - 1.0 if product >= 0 else float("nan")
    return out


def test_matches_brute_force_on_table(spark, tables_dir):
    history = read_salary_history(spark, tables_dir)
    want = _brute_force([tuple(r) for r in history.collect()], 5)
    got = {r.company_id: r.growth_rate for r in compound_growth(history, 5).collect()}
    assert got.keys() == want.keys()
    for company, rate in want.items():
        if math.isnan(rate):
            assert math.isnan(got[company])
        else:
            assert got[company] == pytest.approx(rate, rel=1e-9, abs=1e-12)


def test_rank_skips_nan(spark):
    rows = [(1, 2013, 100.0), (1, 2014, -50.0), (1, 2015, 25.0), (2, 2013, 100.0), (2, 2014, 200.0), (3, 2013, 1.0)]
    ranked = [tuple(r) for r in company_growth_rank(compound_growth(_history(spark, rows), 2)).collect()]
    assert ranked == [(1, 2, pytest.approx(2.0**0.5 - 1)), (2, 3, 0.0)]


def test_growth_with_sector_counts_each_company_once_per_sector(spark):
    growth = spark.createDataFrame([(1, 0.5), (2, float("nan")), (3, 0.1)], "company_id bigint, growth_rate double")
    records = spark.createDataFrame(
        [(1, "Banking"), (1, "Banking"), (1, "Retail"), (2, "Banking"), (4, "Retail")],
        "company_id bigint, description string",
    )
    got = {r.broad_sector: (r.companies, r.avg_growth) for r in growth_with_sector(growth, records).collect()}
    assert got == {"Financial Services": (2, 0.5), "Consumer Services": (1, 0.5)}


def test_growth_bands_at_their_bounds(spark):
    rates = {1: -0.01, 2: 0.0, 3: 0.02 - 1e-12, 4: 0.0199, 5: 0.1, 6: 0.0999, 7: float("nan"), 8: 0.5, 9: -1e-12}
    growth_rates = spark.createDataFrame(list(rates.items()), "company_id bigint, growth_rate double")
    listed = [(k, "Banking") for k in (1, 2, 3, 4, 5, 6, 7, 9)] + [(1, "Banking"), (5, "Retail"), (99, "Retail")]
    records = spark.createDataFrame(listed, "company_id bigint, description string")
    got = sorted(tuple(r) for r in company_growth_bands(growth_rates, records).collect())
    assert got == [
        ("Consumer Services", "high", 1),
        ("Financial Services", "flat", 3),
        ("Financial Services", "high", 1),
        ("Financial Services", "moderate", 2),
        ("Financial Services", "negative", 1),
    ]

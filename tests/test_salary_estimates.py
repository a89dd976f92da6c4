"""Salary estimates: their sources in turn, independence of the own salary, and accuracy."""

from __future__ import annotations

import math

import pytest

from employer_metrics.functions.labels import broad_sector
from employer_metrics.operators.salary_estimates import estimate_salaries, implausible_salaries
from employer_metrics.sources import read_company_records

SCHEMA = "record_id bigint, company_id bigint, description string, avg_salary double"
LISTINGS = [
    (1, 1, "Banking", 400.0), (2, 1, "Banking", 600.0), (3, 1, "Banking", 0.0), (3, 1, "Banking", 0.0),
    (4, 2, "banking", 900.0), (5, 3, "Telecom", 100.0), (6, 4, "Retail", math.nan), (7, 5, "Retail", -5.0),
]


def _estimates(spark, rows):
    return {r.record_id: r.estimated_salary for r in estimate_salaries(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_employer_then_sector_then_all(spark):
    got = _estimates(spark, LISTINGS)
    # 1-3 from their employer; 4 from the other banks; 5-7 from all others.
    assert got == pytest.approx({1: 600, 2: 400, 3: 500, 4: 500, 5: 1900 / 3, 6: 500, 7: 500})


def test_own_salary_does_not_matter(spark):
    before = _estimates(spark, LISTINGS)
    for k, row in enumerate(LISTINGS):
        if row[0] != 3:
            changed = LISTINGS[:k] + [(*row[:3], 12_345.0)] + LISTINGS[k + 1 :]
            assert _estimates(spark, changed)[row[0]] == pytest.approx(before[row[0]])


def test_estimate_beside_a_huge_salary(spark):
    rows = [(1, 1, "", 1e18), (2, 1, "", 3.0), (3, 1, "", 5.0), (4, 1, "", 1e300)]
    got = _estimates(spark, rows[:3])
    assert got == pytest.approx({1: 4, 2: 5e17, 3: 5e17})
    assert all(0 < estimate < math.inf for estimate in _estimates(spark, rows).values())


def test_nothing_known(spark):
    assert _estimates(spark, [(1, 1, "", 7.0), (2, 1, None, None)]) == {1: None, 2: 7.0}
    assert _estimates(spark, []) == {}


def test_estimates_halve_the_error_of_sector_means(spark, tables_dir):
    records = read_company_records(spark, tables_dir)
    known = estimate_salaries(records).where("known_salary IS NOT NULL")
    sectors = records.selectExpr("record_id", "description").dropDuplicates(["record_id"])
    rows = known.join(sectors.select("record_id", broad_sector().alias("sector")), "record_id").toPandas()
    by_sector = rows.groupby("sector")["known_salary"].transform("mean")
    error = (rows["estimated_salary"] - rows["known_salary"]).abs().mean()
    assert error <= 0.5 * (by_sector - rows["known_salary"]).abs().mean()


def test_implausible_salaries_need_enough_others(spark):
    rows = [(k, 1, "", 500.0) for k in range(4)] + [(9, 1, "", 1_500.1), (9, 1, "", 1_500.1), (10, 2, "", 1.0), (11, 2, "", 900.0)]
    got = implausible_salaries(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.record_id, r.company_id, r.avg_salary) for r in got] == [(9, 1, 1_500.1)]
    assert got[0].others_salary == pytest.approx(500)

"""The audited load: which lines are lost, and which numbers."""

from __future__ import annotations

import pytest

from employer_metrics.sources import audited_load, companies_from_lines

# An export made up for the test.
LINES = [
    "n,d,r,h,c,t,s,i,j,b",
    "A,x,4.1,p,q,10,200,3,7,1",
    "n,d,r,h,c,t,s,i,j,b",
    "",
    "short,line,4",
    "B,x,1.2.3,p,q,n/a,0,-,none,2k",
    "C,x,,p,q,1,2,3,99999999999999999999,1",
    "D,x,0,p,q,0,0,0,000,0",
    "E,x,4,p,q,1,2,3,4,",
    "N,d,r,h,c,t,s,i,j,b",
]
SCHEMA = "line_no bigint, value string"


def test_every_line_is_header_record_or_problem(spark, tmp_path):
    lines = spark.createDataFrame([(10 * k, line) for k, line in enumerate(LINES)], SCHEMA)
    records, problems = str(tmp_path / "records"), str(tmp_path / "problems")
    for _ in range(2):  # a second run replaces both tables
        found = audited_load(lines, records, problems)
        assert {r.line_no: (r.problem, r.zeroed_fields) for r in found.collect()} == {
            20: ("header_copy", []),
            30: ("too_few_fields", []),
            40: ("too_few_fields", []),
            50: ("unreadable_number", [2, 5, 7, 8]),
            60: ("unreadable_number", [2, 8]),
            80: ("too_few_fields", []),
            90: ("unreadable_number", [2, 5, 6, 7, 8, 9]),
        }
        loaded = spark.read.parquet(records)
        assert sorted(loaded.collect()) == sorted(companies_from_lines(lines).drop("line_no").collect())
        lost = found.where("problem <> 'unreadable_number'").count()
        assert len(LINES) == 1 + lost + loaded.count()


def test_an_empty_export_fails_and_keeps_earlier_tables(spark, tmp_path):
    records, problems = str(tmp_path / "records"), str(tmp_path / "problems")
    audited_load(spark.createDataFrame([(1, "h"), (2, "x")], SCHEMA), records, problems)
    with pytest.raises(ValueError):
        audited_load(spark.createDataFrame([], SCHEMA), records, problems)
    assert spark.read.parquet(problems).count() == 1

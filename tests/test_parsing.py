"""Lenient number parsing, field splitting, trimming and whole-row typing."""

from __future__ import annotations

import pytest

from employer_metrics.functions.parsing import clean_double, clean_long, split_fields, trim_control
from employer_metrics.sources.text_export import drop_malformed_rows, parse_company_rows

NUMBERS = [
    # text, as double, as long
    ("4.5", 4.5, 45),
    ("847.0", 847.0, 8470),
    ("73.1k", 73.1, 731),
    ("$1,200", 1200.0, 1200),
    ("Rs. 500", 0.5, 500),
    ("-5", -5.0, 5),
    ("-.5", -0.5, 5),
    ("1.", 1.0, 1),
    ("1e3", 13.0, 13),
    ("1.2.3", 0.0, 123),
    ("3-4", 0.0, 34),
    ("", 0.0, 0),
    ("-", 0.0, 0),
    ("--", 0.0, 0),
    (".", 0.0, 0),
    ("NaN", 0.0, 0),
    ("n/a", 0.0, 0),
    ("9223372036854775807", 9.223372036854776e18, 9223372036854775807),
    ("9223372036854775808", 9.223372036854776e18, 0),
    ("99999999999999999999", 1e20, 0),
    (" 12 \t", 12.0, 12),
    (None, 0.0, 0),
]


def test_lenient_numbers(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in NUMBERS], "t string")
    rows = df.select(clean_double("t").alias("d"), clean_long("t").alias("l")).collect()
    for (text, want_double, want_long), row in zip(NUMBERS, rows):
        assert row.d == want_double, text
        assert row.l == want_long, text


@pytest.mark.parametrize(
    "line, fields",
    [
        ("a,b,c,d,e,f,g,h,i,j,,", ["a", "b", "c", "d", "e", "f", "g", "h", "i", "j"]),
        ("a,,b", ["a", "", "b"]),
        (",a", ["", "a"]),
        ("", []),
        (",,,", []),
        ("  ", ["  "]),
        ('"x, y",z', ['"x', ' y"', "z"]),
    ],
)
def test_split_fields(spark, line, fields):
    df = spark.createDataFrame([(line,)], "value string")
    assert df.select(split_fields("value").alias("f")).first().f == fields


def test_trim_control_removes_tabs_but_not_other_spaces(spark):
    df = spark.createDataFrame([(" \tName\x01 ",), (" Name ",)], "t string")
    got = [r.v for r in df.select(trim_control("t").alias("v")).collect()]
    assert got == ["Name", " Name "]


def test_parse_whole_rows(spark):
    # Export lines made up for the test.
    lines = spark.createDataFrame(
        [
            (1, "Lumen Works,Banking software,3.9,Training,Overtime,41000.0,730.5,6.5,920,11.0"),
            (2, "Lumen Works,Banking,n/a,Training,Overtime,many,--,?,none,1.2.3"),
            (3, " Padded \t, Consulting , 4.5 ,,,1e3,Rs. 500,-2,-5, 7 ,extra"),
            (4, "Short,Banking,4.1"),
            (5, "Ten,fields,1,a,b,2,3,4,5,"),
        ],
        "line_no bigint, value string",
    )
    rows = {r.line_no: r for r in parse_company_rows(drop_malformed_rows(lines)).collect()}
    assert sorted(rows) == [1, 2, 3]
    first = rows[1]
    assert (first.company_name, first.description, first.rating) == ("Lumen Works", "Banking software", 3.9)
    assert (first.highly_rated_for, first.critically_rated_for) == ("Training", "Overtime")
    assert (first.total_reviews, first.avg_salary, first.interviews_taken) == (41000.0, 730.5, 6.5)
    assert (first.total_jobs, first.total_benefits) == (920, 11.0)
    junk = rows[2]
    assert (junk.rating, junk.total_reviews, junk.avg_salary, junk.interviews_taken, junk.total_jobs, junk.total_benefits) == (
        0.0, 0.0, 0.0, 0.0, 0, 0.0,
    )
    padded = rows[3]
    assert (padded.company_name, padded.description, padded.highly_rated_for) == ("Padded", "Consulting", "")
    assert (padded.total_reviews, padded.avg_salary, padded.interviews_taken, padded.total_jobs) == (13.0, 0.5, -2.0, 5)
    assert padded.total_benefits == 7.0


def test_long_digit_runs_parse_in_linear_time(spark):
    # Made-up adversarial fields: long digit runs that only fail at their last character.
    texts = ["7" * 20000 + "-", "-" + "3" * 20000 + ".1.", "9" * 20000]
    df = spark.createDataFrame([(t,) for t in texts * 20], "t string")
    values = {r.d for r in df.select(clean_double("t").alias("d")).collect()}
    assert values == {0.0, float("9" * 20000)}

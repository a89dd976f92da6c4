"""Lenient parsing and splitting against a plain-Python statement of the rules, on generated text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from employer_metrics.functions.parsing import clean_double, clean_long, split_fields, trim_control

MAX_LONG = 2**63 - 1


def spec_double(text: str) -> float:
    kept = re.sub(r"[^0-9.\-]", "", text)
    return float(kept) if re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", kept) else 0.0


def spec_long(text: str) -> int:
    digits = re.sub(r"[^0-9]", "", text)
    return int(digits) if digits and int(digits) <= MAX_LONG else 0


def spec_split(line: str) -> list[str]:
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    return fields


def spec_trim(text: str) -> str:
    return text.strip("".join(chr(c) for c in range(0x21)))


# Text built from the characters the rules care about, plus some others.
TOKENS = list("0123456789.-,kK$eE \t+\x01") + ["Rs", "n/a", "é", "٣", "NaN", "99999999999999999999"]
FIELD_TEXT = st.lists(st.sampled_from(TOKENS), max_size=12).map("".join)


@settings(max_examples=15, deadline=None)
@given(st.lists(FIELD_TEXT, min_size=1, max_size=200))
def test_numbers_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", clean_double("t").alias("d"), clean_long("t").alias("l")).collect()
    for row in rows:
        assert row.d == spec_double(row.t), row.t
        assert row.l == spec_long(row.t), row.t


@settings(max_examples=15, deadline=None)
@given(st.lists(FIELD_TEXT, min_size=1, max_size=200))
def test_split_and_trim_follow_the_rules(spark, lines):
    df = spark.createDataFrame([(t,) for t in lines], "t string")
    rows = df.select("t", split_fields("t").alias("f"), trim_control("t").alias("s")).collect()
    for row in rows:
        assert row.f == spec_split(row.t), row.t
        assert row.s == spec_trim(row.t), row.t

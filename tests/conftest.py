"""Shared Spark session and test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from employer_metrics.schema import RECORD_ID_COLUMNS, RECORD_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("employer-metrics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


RECORD_ID_SCHEMA = "record_id bigint, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in RECORD_SCHEMA.fields
)

# The five example companies used throughout (made up for the tests).
FIVE_COMPANIES = [
    (1, "Nordlys Data", "IT Services & Consulting | Public", 3.6, "Training", "Overtime", 61000.0, 820.0, 5.0, 600, 10.0),
    (2, "Brightwater", "Software, IT Services", 4.0, "Colleagues", "Pay", 42000.0, 560.0, 4.0, 8000, 7.0),
    (3, "Harbour Trust", "Banking | 5k-10k Employees", 4.4, "Pay", "Long Hours", 24000.0, 900.0, 3.0, 450, 9.0),
    (4, "Verda Care", "Healthcare", 4.2, "Purpose", "Shifts", 16000.0, 640.0, 2.5, 250, 9.5),
    (5, "Kornblum", "Consumer Retail | Public", 3.7, "Discounts", "Shifts", 33000.0, 450.0, 4.0, 1000, 5.5),
]


def make_records(spark, rows):
    """Records with record_id and the ten record columns from tuples."""
    return spark.createDataFrame(rows, RECORD_ID_SCHEMA)


def record(record_id, name="Co", description="", rating=0.0, reviews=0.0, salary=0.0, interviews=0.0, jobs=0, benefits=0.0):
    """One made-up record tuple with defaults for the fields a test does not care about."""
    def num(v):
        return None if v is None else float(v)

    return (record_id, name, description, num(rating), "a", "b", num(reviews), num(salary), num(interviews), jobs, num(benefits))


@pytest.fixture()
def five(spark):
    return make_records(spark, FIVE_COMPANIES)


__all__ = ["FIVE_COMPANIES", "RECORD_ID_COLUMNS", "make_records", "record"]

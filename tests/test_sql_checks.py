"""Every job against the DuckDB statement that stands beside it.

Each ``NAME_SQL`` constant of a module in :mod:`employer_metrics.plans` states
what the job ``name`` of the same module returns. Both run over the same
Parquet tables (the small scale and the table copy with nulls, repeated rows
and repeated keys), and the results must match as multisets, with doubles
equal to 1e-9 relative. Each check must return rows, since two empty results
always agree.
"""

from __future__ import annotations

import datetime
import inspect
import math
import os

import duckdb
import pytest

from employer_metrics.plans import employer_views, employers, export_lines, leaderboards, record_labels, report, salary_growth, screening
from employer_metrics.plans import statistics, streams

TABLES = ["company_records", "company_lines", "salary_history", "sector_salary_benchmarks"]
MODULES = [employer_views, employers, statistics, screening, leaderboards, record_labels, salary_growth, export_lines, report, streams]
# Jobs whose check may legitimately be empty on some input.
MAY_BE_EMPTY: set[str] = set()


def _pairs():
    for module in MODULES:
        for const, sql in vars(module).items():
            if not const.endswith("_SQL") or not isinstance(sql, str):
                continue
            job = getattr(module, const[: -len("_SQL")].lower(), None)
            if job is not None and inspect.isfunction(job) and list(inspect.signature(job).parameters) == [
                "spark",
                "tables_dir",
            ]:
                yield pytest.param(job, sql, id=f"{job.__name__}")


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", v)
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _same(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if len(a) == 2 and a[0] == "f" and b[0] == "f":
            return a[1] == b[1] or abs(a[1] - b[1]) <= 1e-9 * max(1.0, abs(a[1]), abs(b[1]))
        return all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return repr(tuple((x[0], round(x[1], 6)) if isinstance(x, tuple) and len(x) == 2 and x[0] == "f" else x for x in row))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def check_tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("job, sql", list(_pairs()))
def test_job_matches_sql(spark, check_tables, job, sql):
    folder, con = check_tables
    got = sorted((tuple(_norm(v) for v in r) for r in job(spark, folder).collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)
    assert want or job.__name__ in MAY_BE_EMPTY, "the check returned no rows"
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert _same(g, w), (g, w)

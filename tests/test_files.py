"""File round trips: loading the text export, writing CSV results, and the report."""

from __future__ import annotations

import contextlib
import os

import pytest

from employer_metrics.plans.report import ReportWriteError, company_report, company_report_from_records
from employer_metrics.schema import RECORD_COLUMNS
from employer_metrics.sources.csv_sink import read_results_csv, write_results_csv
from employer_metrics.sources.text_export import load_companies
from employer_metrics.workspace import run_folder

from tests.conftest import FIVE_COMPANIES, RECORD_ID_SCHEMA, make_records

HEADER = (
    "Company Name,Description,Rating,Highly Rated For,Critically Rated For,Total Reviews,"
    "Avg Salary,Interviews Taken,Total Jobs Available,Total Benefits"
)

# Export lines made up for the test: header copies, short and blank lines,
# junk numbers, a quoted comma, padding and extra fields.
EXPORT_LINES = [
    HEADER,
    "Acme,Banking | Public,4.1,a,b,6.2k,900,3,7,12",
    HEADER,
    HEADER.upper(),
    "Short,Banking,4.1",
    "",
    "   ",
    "Empty Last,Retail,3.9,a,b,100,200,3,4,",
    ' Beta \t, Consulting , 4.5 ,"x, y",z,1e3,Rs. 500,-2,-5, 9 ',
    "Gamma,Pharma,n/a,a,b,--,1.2.3,3-4,99999999999999999999,-",
    "Delta,Healthcare,3.0,a,b,5000,200,1,2,3,extra,extra",
    "Acme,Banking | Public,4.1,a,b,6.2k,900,3,7,12",
    "Zeta,Banking,4.2,a,b,52000,1000,2,9,4",
]


def _write_lines(folder, lines, name="export.csv"):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_load_export(spark, tmp_path):
    path = _write_lines(tmp_path / "in", EXPORT_LINES)
    rows = load_companies(spark, path).collect()
    names = sorted(r.company_name for r in rows)
    assert names == sorted(["Acme", "Acme", "COMPANY NAME", "Beta", "Gamma", "Delta", "Zeta"])
    acme = next(r for r in rows if r.company_name == "Acme")
    assert (acme.total_reviews, acme.avg_salary, acme.total_jobs, acme.total_benefits) == (6.2, 900.0, 7, 12.0)
    beta = next(r for r in rows if r.company_name == "Beta")
    assert (beta.description, beta.rating, beta.highly_rated_for, beta.critically_rated_for) == ("Consulting", 4.5, '"x', 'y"')
    # The quoted comma shifts every later field by one.
    assert (beta.total_reviews, beta.avg_salary, beta.interviews_taken) == (0.0, 13.0, 0.5)
    assert (beta.total_jobs, beta.total_benefits) == (2, -5.0)
    gamma = next(r for r in rows if r.company_name == "Gamma")
    assert (gamma.rating, gamma.avg_salary, gamma.interviews_taken, gamma.total_jobs, gamma.total_benefits) == (
        0.0, 0.0, 0.0, 0, 0.0,
    )
    assert all(r[c] is not None for r in rows for c in RECORD_COLUMNS)


def test_load_reads_a_folder_header_from_first_file(spark, tmp_path):
    folder = tmp_path / "parts"
    _write_lines(folder, [HEADER, "A,Banking,4,a,b,1,2,3,4,5"], "part-0")
    _write_lines(folder, [HEADER, "B,Retail,4,a,b,1,2,3,4,5"], "part-1")
    assert sorted(r.company_name for r in load_companies(spark, str(folder)).collect()) == ["A", "B"]


def test_header_only_missing_and_empty(spark, tmp_path):
    assert load_companies(spark, _write_lines(tmp_path / "h", [HEADER])).count() == 0
    with pytest.raises(FileNotFoundError):
        load_companies(spark, str(tmp_path / "nothing-here.csv"))
    empty = tmp_path / "e" / "empty.csv"
    os.makedirs(empty.parent)
    empty.write_text("")
    with pytest.raises(ValueError):
        load_companies(spark, str(empty))
    with pytest.raises(ValueError):
        load_companies(spark, "  ")


def test_csv_round_trip_and_overwrite(spark, tmp_path):
    # Texts made up to exercise quoting: commas, quotes, line breaks, padding and empties.
    rows = [
        (1, "a, b", 'say "hi"', 1.5, "line\nbreak", "", 1e7, 0.0, -1.0, 9223372036854775807, 0.1),
        (2, "  padded  ", "", 0.0, "x", "y", 0.0, 500.0, 2.0, 0, 30.0),
    ]
    df = make_records(spark, rows)
    out = str(tmp_path / "out")
    write_results_csv(df, out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as f:
        assert f.readline().strip() == ",".join(df.columns)
    back = read_results_csv(spark, out, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    write_results_csv(df.limit(0), out)
    assert read_results_csv(spark, out, df.schema).count() == 0
    with pytest.raises(ValueError):
        write_results_csv(df, " ")


def _read(spark, root, relative, schema):
    return read_results_csv(spark, os.path.join(root, relative), schema).collect()


def test_report_from_export(spark, tmp_path):
    path = _write_lines(tmp_path / "in", EXPORT_LINES)
    out = str(tmp_path / "report")
    written = {r.result_path: r.rows for r in company_report(spark, path, out).collect()}
    assert written == {
        "sector-analysis/sector-counts": 4,
        "rating-analysis": 5,
        "salary-analysis": 4,
        "advanced-filtering": 0,
        "high-potential-analysis": 1,
    }
    top = _read(spark, out, "rating-analysis", "company_name string, rating double")
    assert [(r.company_name, r.rating) for r in top] == [
        ("Beta", 4.5), ("Zeta", 4.2), ("Acme", 4.1), ("Acme", 4.1), ("Delta", 3.0),
    ]
    high = _read(spark, out, "high-potential-analysis", ", ".join(f"{c} string" for c in RECORD_COLUMNS))
    assert [r.company_name for r in high] == ["Zeta"]
    screened = _read(spark, out, "advanced-filtering", ", ".join(f"{c} string" for c in RECORD_COLUMNS))
    assert screened == []
    with pytest.raises(ValueError):
        company_report(spark, path, "")


def test_a_text_of_one_control_character_is_not_null(spark, tmp_path):
    df = spark.createDataFrame([(1, "\x01"), (2, None), (3, "")], "id int, t string")
    write_results_csv(df, str(tmp_path / "out"))
    back = read_results_csv(spark, str(tmp_path / "out"), "id int, t string").collect()
    assert {r.id: r.t for r in back} == {1: "\x01", 2: None, 3: ""}


def test_report_rerun_replaces_results(spark, tmp_path):
    out = str(tmp_path / "report")
    company_report_from_records(make_records(spark, FIVE_COMPANIES), out)
    first = _read(spark, out, "high-potential-analysis", RECORD_ID_SCHEMA)
    assert sorted(r.record_id for r in first) == [3, 4]
    company_report_from_records(make_records(spark, FIVE_COMPANIES[:2]), out)
    again = _read(spark, out, "high-potential-analysis", RECORD_ID_SCHEMA)
    assert again == []
    counts = _read(spark, out, "sector-analysis/sector-counts", "broad_sector string, companies bigint")
    assert [tuple(r) for r in counts] == [("Technology", 2)]


def test_reports_leave_no_copy_of_their_input(spark, tmp_path):
    (tmp_path / "blocked").write_text("a file where the output folder should be")
    for out, fails in (("report", False), ("blocked", True)):
        with pytest.raises(ReportWriteError) if fails else contextlib.nullcontext():
            company_report_from_records(make_records(spark, FIVE_COMPANIES), str(tmp_path / out))
    kept = os.path.dirname(run_folder(spark, "any"))
    assert not [name for name in os.listdir(kept) if name.startswith("typed-companies")]


def test_report_attempts_every_write_then_fails(spark, tmp_path):
    blocked = tmp_path / "blocked"
    blocked.write_text("a file where the output folder should be")
    with pytest.raises(ReportWriteError) as info:
        company_report_from_records(make_records(spark, FIVE_COMPANIES), str(blocked))
    message = str(info.value)
    for relative in ["sector-analysis/sector-counts", "rating-analysis", "salary-analysis",
                     "advanced-filtering", "high-potential-analysis"]:
        assert relative in message

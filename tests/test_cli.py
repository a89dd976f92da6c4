"""The command line: listing jobs and writing a job's result."""

from __future__ import annotations

import os

from employer_metrics.__main__ import jobs, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out.splitlines()
    assert len(printed) == len(jobs())
    assert any(line.startswith("high_potential: ") for line in printed)


def test_job_writes_csv_or_parquet(spark, tables_dir, tmp_path):
    csv_out, nested_out = str(tmp_path / "counts"), str(tmp_path / "fields")
    assert main(["job", "sector_counts", tables_dir, csv_out]) == 0
    counts = spark.read.option("header", True).csv(csv_out)
    assert counts.columns == ["broad_sector", "companies"] and counts.count() == 6
    assert main(["job", "drop_malformed_rows", tables_dir, nested_out]) == 0
    assert any(name.endswith(".parquet") for name in os.listdir(nested_out))
    assert spark.read.parquet(nested_out).count() > 0

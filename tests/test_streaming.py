"""Streaming ingest and streaming sector counts: batches, restarts and replays."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from employer_metrics.operators.aggregates import sector_counts
from employer_metrics.schema import RECORD_COLUMNS, conform
from employer_metrics.sources.text_export import companies_from_lines, load_companies
from employer_metrics.streaming import (
    ingest_export_lines,
    ingest_export_text,
    stream_distinct_listings,
    stream_sector_counts,
)

from tests.test_files import EXPORT_LINES


def _write_part(folder, index, table):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{index:03d}.parquet")
    pq.write_table(table, path)
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))


def _lines_part(folder, index, numbered):
    table = pa.table({"line_no": [n for n, _ in numbered], "value": [v for _, v in numbered]},
                     schema=pa.schema([("line_no", pa.int64()), ("value", pa.string())]))
    _write_part(folder, index, table)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_matches_batch_load_across_restarts(spark, tmp_path):
    numbered = list(enumerate(EXPORT_LINES * 3, start=1))
    source, table, checkpoint = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ck")
    _lines_part(source, 0, numbered[:5])
    _lines_part(source, 1, numbered[5:17])
    first = ingest_export_lines(spark, source, table, checkpoint, files_per_batch=1)
    expected_first = companies_from_lines(spark.createDataFrame(numbered[:17], "line_no bigint, value string"))
    assert _rows(first) == _rows(expected_first.drop("line_no"))

    _lines_part(source, 2, numbered[17:30])
    _lines_part(source, 3, numbered[30:])
    resumed = ingest_export_lines(spark, source, table, checkpoint, files_per_batch=1)
    expected = companies_from_lines(spark.createDataFrame(numbered, "line_no bigint, value string"))
    assert _rows(resumed) == _rows(expected.drop("line_no"))


def test_ingest_of_an_empty_table_gives_no_rows_and_goes_on(spark, tmp_path):
    source, table, checkpoint = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ck")
    _lines_part(source, 0, [])
    empty = ingest_export_lines(spark, source, table, checkpoint)
    assert empty.columns == RECORD_COLUMNS and _rows(empty) == []
    numbered = list(enumerate(EXPORT_LINES, start=1))
    _lines_part(source, 1, numbered)
    expected = companies_from_lines(spark.createDataFrame(numbered, "line_no bigint, value string"))
    assert _rows(ingest_export_lines(spark, source, table, checkpoint)) == _rows(expected.drop("line_no"))


def test_a_small_batch_writes_one_file(spark, tmp_path):
    source, table, checkpoint = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ck")
    _lines_part(source, 0, list(enumerate(EXPORT_LINES * 40, start=1)))
    ingest_export_lines(spark, source, table, checkpoint)
    assert len([name for name in os.listdir(f"{table}/batch_id=0") if name.endswith(".parquet")]) == 1


def _forget_last_commit(checkpoint):
    """As after a crash between writing a batch's rows and recording the commit: a restart replays it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_replayed_batch_is_not_counted_twice(spark, tmp_path):
    numbered = list(enumerate(EXPORT_LINES * 2, start=1))
    source, table, checkpoint = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ck")
    _lines_part(source, 0, numbered[:10])
    _lines_part(source, 1, numbered[10:])
    done = _rows(ingest_export_lines(spark, source, table, checkpoint, files_per_batch=1))
    _forget_last_commit(checkpoint)
    assert _rows(ingest_export_lines(spark, source, table, checkpoint, files_per_batch=1)) == done


def test_stream_sector_counts_across_restarts(spark, tmp_path, tables_dir):
    records = pq.read_table(os.path.join(tables_dir, "company_records.parquet"))
    source, table, checkpoint = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ck")
    third = records.num_rows // 3
    _write_part(source, 0, records.slice(0, third))
    stream_sector_counts(spark, source, table, checkpoint, files_per_batch=1)
    _write_part(source, 1, records.slice(third, third))
    _write_part(source, 2, records.slice(2 * third))
    got = stream_sector_counts(spark, source, table, checkpoint, files_per_batch=1)
    want = sector_counts(spark.read.parquet(os.path.join(tables_dir, "company_records.parquet")))
    assert _rows(got) == _rows(want)


def _text_file(folder, index, lines):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"export-{index:03d}.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))


def test_text_ingest_matches_batch_load(spark, tmp_path):
    source, table, checkpoint = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ck")
    # Each landed file is a whole export with its own header line.
    _text_file(source, 0, EXPORT_LINES)
    _text_file(source, 1, EXPORT_LINES[:1] + EXPORT_LINES[5:])
    ingest_export_text(spark, source, table, checkpoint, files_per_batch=1)
    _text_file(source, 2, EXPORT_LINES[:1] + EXPORT_LINES[8:])
    got = ingest_export_text(spark, source, table, checkpoint, files_per_batch=1)
    assert _rows(got) == _rows(load_companies(spark, source))


def test_distinct_listings_across_batches_restarts_and_second_delivery(spark, tmp_path, tables_dir):
    records = pq.read_table(os.path.join(tables_dir, "company_records.parquet"))
    source, table, checkpoint = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ck")
    run = lambda: stream_distinct_listings(spark, source, table, checkpoint, files_per_batch=1)
    third = records.num_rows // 3
    _write_part(source, 0, records.slice(0, third))
    _write_part(source, 1, records.slice(third, third))
    run()
    _write_part(source, 2, records.slice(2 * third))
    want = _rows(conform(spark.read.parquet(os.path.join(tables_dir, "company_records.parquet"))).distinct())
    got = run()
    assert _rows(got) == want
    assert got.select("record_id").distinct().count() == len(want)
    _forget_last_commit(checkpoint)
    _write_part(source, 3, records)
    assert _rows(run()) == want

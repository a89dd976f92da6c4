"""Command line: run the report or any job.

    spark-submit --py-files employer_metrics.zip employer_metrics/__main__.py report EXPORT_FILE OUTPUT_DIR
    spark-submit --py-files employer_metrics.zip employer_metrics/__main__.py report-table TABLES_DIR OUTPUT_DIR
    spark-submit --py-files employer_metrics.zip employer_metrics/__main__.py job NAME TABLES_DIR OUTPUT_DIR
    python -m employer_metrics list

``job`` writes the job's result under OUTPUT_DIR (one part file per task),
replacing what was there: as CSV, or as Parquet with ``--format parquet`` or
when the result has nested columns, which CSV cannot hold. The session comes from the launcher
(``spark-submit`` options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable

from employer_metrics.plans import (
    export_lines,
    leaderboards,
    record_labels,
    report,
    salary_growth,
    screening,
    employer_views,
    employers,
    statistics,
    streams,
)

_JOB_MODULES = [employer_views, employers, statistics, screening, leaderboards, record_labels, salary_growth, export_lines, report, streams]


def jobs() -> dict[str, Callable]:
    """Every job of the plans modules: functions of ``(spark, tables_dir)``."""
    found = {}
    for module in _JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="employer_metrics", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="six-stage report over a text export")
    rep.add_argument("export")
    rep.add_argument("output")
    tab = sub.add_parser("report-table", help="six-stage report over the company_records table")
    tab.add_argument("tables_dir")
    tab.add_argument("output")
    job = sub.add_parser("job", help="run one job and write its result as CSV")
    job.add_argument("name", choices=sorted(jobs()))
    job.add_argument("tables_dir")
    job.add_argument("output")
    job.add_argument("--format", choices=["csv", "parquet"], default=None)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0

    from pyspark.sql import SparkSession
    from pyspark.sql.types import AtomicType

    from employer_metrics.sources.csv_sink import write_results_csv
    from employer_metrics.sources.tables import read_raw_company_records

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"employer_metrics {args.command}").getOrCreate()
    if args.command == "report":
        written = report.company_report(spark, args.export, args.output)
    elif args.command == "report-table":
        written = report.company_report_from_records(read_raw_company_records(spark, args.tables_dir), args.output)
    else:
        result = jobs()[args.name](spark, args.tables_dir)
        flat = all(isinstance(f.dataType, AtomicType) for f in result.schema.fields)
        if (args.format or ("csv" if flat else "parquet")) == "csv":
            write_results_csv(result, args.output, single_file=False)
        else:
            result.write.mode("overwrite").parquet(args.output)
        return 0
    for row in written.collect():
        print(f"{row.result_path}: {row.rows} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())

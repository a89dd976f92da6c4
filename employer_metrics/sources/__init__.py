"""Sources and sinks: Parquet tables, the text export, CSV results."""

from employer_metrics.sources.csv_sink import read_results_csv, write_results_csv
from employer_metrics.sources.load_audit import audited_load, line_problems
from employer_metrics.sources.tables import (
    read_company_lines,
    read_company_records,
    read_raw_company_records,
    read_salary_history,
    read_sector_benchmarks,
    table_path,
)
from employer_metrics.sources.text_export import (
    companies_from_lines,
    drop_header_lines,
    drop_malformed_rows,
    export_header,
    field_values,
    load_companies,
    parse_company_rows,
)

__all__ = [
    "audited_load",
    "companies_from_lines",
    "drop_header_lines",
    "drop_malformed_rows",
    "export_header",
    "field_values",
    "line_problems",
    "load_companies",
    "parse_company_rows",
    "read_company_lines",
    "read_company_records",
    "read_raw_company_records",
    "read_results_csv",
    "read_salary_history",
    "read_sector_benchmarks",
    "table_path",
    "write_results_csv",
]

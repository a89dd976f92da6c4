"""Loading the export with an account of everything lost on the way.

Loading drops copies of the header and short lines, and reads junk numbers as
0, all silently. The audited load writes the same records and beside them a
quarantine table of the lines concerned, so that every line is either the
header, a record or a listed problem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from employer_metrics.functions.parsing import reads_as_double, reads_as_long, split_fields
from employer_metrics.schema import RECORD_COLUMNS, RECORD_FIELDS
from employer_metrics.sources.text_export import MIN_FIELDS, companies_from_lines, first_line_value

HEADER_COPY = "header_copy"
TOO_FEW_FIELDS = "too_few_fields"
UNREADABLE_NUMBER = "unreadable_number"

_READS_AS = {"double": reads_as_double, "long": reads_as_long}


def line_problems(lines: DataFrame) -> DataFrame:
    """The lines of a ``(line_no, value)`` table that are lost or lose a number when loaded.

    Returns ``(line_no, value, problem, zeroed_fields)``. The first problem
    that applies counts: a copy of the first line, fewer than ten fields, or
    numbers that can't be read. ``zeroed_fields`` holds the positions of those
    numbers, from 0; they are loaded as 0.
    """
    header = first_line_value(lines)
    first = lines.agg(F.min("line_no")).scalar()
    fields = F.col("fields")
    unread = [
        F.when(~_READS_AS[dtype.typeName()](F.get(fields, position)), F.lit(position))
        for position, (_, dtype) in enumerate(RECORD_FIELDS)
        if dtype.typeName() in _READS_AS
    ]
    problem = (
        F.when(F.col("value") == header, HEADER_COPY)
        .when(F.size(fields) < MIN_FIELDS, TOO_FEW_FIELDS)
        .when(F.size("unread") > 0, UNREADABLE_NUMBER)
    )
    none = F.array().cast("array<int>")
    return (
        lines.where(F.col("line_no") != first)
        .select("line_no", "value", split_fields("value").alias("fields"))
        .withColumn("unread", F.when(F.size(fields) >= MIN_FIELDS, F.array_compact(F.array(*unread))).otherwise(none))
        .select("line_no", "value", problem.alias("problem"), "unread")
        .where(F.col("problem").isNotNull())
        .withColumn("zeroed_fields", F.when(F.col("problem") == UNREADABLE_NUMBER, F.col("unread")).otherwise(none))
        .drop("unread")
    )


def audited_load(lines: DataFrame, records_path: str, problems_path: str) -> DataFrame:
    """Load ``(line_no, value)`` lines into a table of records and one of problems; return the latter.

    Both are Parquet and replace what an earlier run wrote there. Raises
    ValueError if there is no line at all, before anything is written.
    """
    if lines.isEmpty():
        raise ValueError("the export is empty")
    companies_from_lines(lines).select(*RECORD_COLUMNS).write.mode("overwrite").parquet(records_path)
    problems = line_problems(lines)
    problems.write.mode("overwrite").parquet(problems_path)
    return lines.sparkSession.read.schema(problems.schema).parquet(problems_path)

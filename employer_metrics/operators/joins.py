"""Joins of records to per-sector figures, and the high-potential screen.

Two kinds of right-hand side occur:

* Sector averages computed from the records. They are grouped by the broad
  sector, whose label set has exactly six values, so the table has at most
  six rows and is always broadcast: each task joins its own rows locally and
  the records are never shuffled.
* A caller-supplied lookup table. Its size is not known in advance, so it is
  counted (up to a bound) before planning: within the bound it is broadcast;
  beyond it the join is shuffled with the left side salted, because with only
  six keys a plain shuffle join would send each sector to a single task.

Operators expect conformed records (see :func:`employer_metrics.schema.conform`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from employer_metrics.functions.labels import broad_sector, fine_sector
from employer_metrics.functions.scores import popularity_score
from employer_metrics.operators.aggregates import sector_avg_salary, valid_record
from employer_metrics.operators.filters import competitive_benefits

# Rows of a caller-supplied lookup that may be broadcast to every task.
LOOKUP_BROADCAST_MAX_ROWS = 100_000
# Buckets each key of the left side is spread over when a lookup is too big to broadcast.
LOOKUP_SALT_BUCKETS = 64
# A key is large if it holds more than one in so many rows; fewer keys than that can be large.
LARGE_KEYS = 1_000

# High potential: rating, share of the sector's mean salary, popularity score.
HIGH_POTENTIAL_MIN_RATING = 4.0
HIGH_POTENTIAL_SALARY_SHARE = 0.9
HIGH_POTENTIAL_MIN_POPULARITY = 60
# Rows in the high-potential preview.
PREVIEW_ROWS = 5


def _with_broad_sector(df: DataFrame) -> DataFrame:
    if "broad_sector" in df.columns:
        return df
    return df.withColumn("broad_sector", broad_sector())


def sector_average_table(df: DataFrame) -> DataFrame:
    """``(broad_sector, sector_avg)``: mean positive salary per broad sector (<= 6 rows)."""
    return sector_avg_salary(df).withColumnRenamed("avg_salary", "sector_avg")


def with_sector_salary_average(
    df: DataFrame, sector_averages: DataFrame | None = None, how: str = "inner"
) -> DataFrame:
    """Add ``broad_sector`` and ``sector_avg`` (the sector's mean positive salary).

    ``sector_averages`` defaults to the averages of ``df`` itself. With
    ``how="inner"`` records of a sector without a positive salary drop out;
    with ``how="left"`` they keep a NULL average.
    """
    averages = sector_averages if sector_averages is not None else sector_average_table(df)
    return _with_broad_sector(df).join(F.broadcast(averages), "broad_sector", how)


def high_potential_condition(
    min_rating: float = HIGH_POTENTIAL_MIN_RATING,
    salary_share: float = HIGH_POTENTIAL_SALARY_SHARE,
    min_popularity: int = HIGH_POTENTIAL_MIN_POPULARITY,
) -> Column:
    """Well rated, paid at least ``salary_share`` of ``sector_avg``, popular enough."""
    return (
        (F.col("rating") >= F.lit(min_rating))
        & (F.col("avg_salary") >= F.col("sector_avg") * F.lit(salary_share))
        & (popularity_score() >= F.lit(min_popularity))
    )


def high_potential(df: DataFrame, sector_averages: DataFrame | None = None) -> DataFrame:
    """Records rated 4.0+, paid at least 90% of their sector's mean salary, and popular.

    The sector mean covers every positive salary of the sector, the record's
    own and low-rated ones included, and is taken before any other filter.
    Returns the columns of ``df``.
    """
    return (
        with_sector_salary_average(df, sector_averages)
        .where(high_potential_condition())
        .select(*df.columns)
    )


def high_potential_preview(high_potential_rows: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Five high-potential rows as ``(company_name, fine_sector, rating)``.

    Which five is open; they are taken by rating descending, then name and
    sector, with a per-task top-n merged once (no full sort).
    """
    return (
        high_potential_rows.select("company_name", fine_sector().alias("fine_sector"), "rating")
        .orderBy(F.desc("rating"), "company_name", "fine_sector")
        .limit(n)
    )


def salary_gap_to_sector(df: DataFrame) -> DataFrame:
    """Each record's salary beside its sector's mean positive salary, and their ratio.

    Records of a sector without a positive salary are absent.
    """
    return with_sector_salary_average(df).select(
        "record_id",
        "broad_sector",
        "avg_salary",
        "sector_avg",
        (F.col("avg_salary") / F.col("sector_avg")).alias("salary_ratio"),
    )


def benefits_vs_industry(df: DataFrame) -> DataFrame:
    """Flag records whose benefits reach 90% of the valid rows' mean benefits.

    The mean is a scalar subquery: Spark computes it once in a small
    aggregation job and uses it as a constant, with no join.
    """
    industry_avg = df.where(valid_record()).agg(F.avg("total_benefits")).scalar()
    return competitive_benefits(df.withColumn("industry_avg", industry_avg), F.col("industry_avg"))


def _bounded_row_count(df: DataFrame, bound: int) -> int:
    """Rows of ``df``, counted only up to ``bound + 1``."""
    return df.limit(bound + 1).count()


def join_lookup(
    left: DataFrame,
    lookup: DataFrame,
    left_key: str,
    right_key: str,
    max_broadcast_rows: int = LOOKUP_BROADCAST_MAX_ROWS,
    salt_buckets: int = LOOKUP_SALT_BUCKETS,
) -> DataFrame:
    """Inner equi-join of ``left`` to a lookup table of unknown size.

    The lookup is broadcast when it has at most ``max_broadcast_rows`` rows.
    Otherwise each left row gets a salt from its task number and each lookup
    row is repeated once per salt, so one hot key is spread over
    ``salt_buckets`` reducers. The salt depends only on which input split a
    row came from, so a retried task recomputes the same salts.
    """
    if _bounded_row_count(lookup, max_broadcast_rows) <= max_broadcast_rows:
        return left.join(F.broadcast(lookup), left[left_key] == lookup[right_key], "inner")
    salted_left = left.withColumn("_salt", F.spark_partition_id() % F.lit(salt_buckets))
    salted_lookup = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_left.join(
        salted_lookup,
        (salted_left[left_key] == salted_lookup[right_key])
        & (salted_left["_salt"] == salted_lookup["_salt"]),
        "inner",
    ).drop(salted_left["_salt"]).drop(salted_lookup["_salt"])


def join_per_key(rows: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to a table with at most one row per ``key``, whatever share of the rows a key holds.

    The few keys that hold many rows are joined where those rows are, against
    a broadcast of fewer than ``LARGE_KEYS`` rows; all others are shuffled. Rows without a
    key match nothing. ``how`` is "inner" or "left".
    """
    least = rows.agg(F.count("*") / LARGE_KEYS).scalar()
    large = rows.groupBy(key).agg(F.count("*").alias("_n")).where((F.col("_n") > least) & F.col(key).isNotNull())
    large = large.select(key, F.lit(True).alias("_large"))
    marked = rows.join(F.broadcast(large), key, "left")
    of_large = table.join(F.broadcast(large.select(key)), key, "left_semi")
    local = marked.where("_large").join(F.broadcast(of_large), key, how)
    return local.unionByName(marked.where("_large IS NULL").join(table, key, how)).drop("_large")


def with_sector_average(
    df: DataFrame,
    lookup: DataFrame,
    max_broadcast_rows: int = LOOKUP_BROADCAST_MAX_ROWS,
    salt_buckets: int = LOOKUP_SALT_BUCKETS,
) -> DataFrame:
    """Attach a caller-supplied ``(sector, average_salary)`` to each record by broad sector.

    Exact, case-sensitive inner equi-join: records of an absent sector vanish
    and a sector listed k times yields k rows per record. Returns the columns
    of ``df`` plus ``broad_sector`` and ``sector_average``.
    """
    averages = lookup.select(
        F.col("sector").alias("_lookup_sector"), F.col("average_salary").alias("sector_average")
    )
    labeled = _with_broad_sector(df)
    joined = join_lookup(
        labeled, averages, "broad_sector", "_lookup_sector", max_broadcast_rows, salt_buckets
    )
    return joined.select(*labeled.columns, "sector_average")


def sector_salary_vs_benchmark(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each broad sector's mean positive salary beside the benchmark rows for its exact label.

    Returns ``(broad_sector, avg_salary, benchmark, salary_to_benchmark)``,
    one row per matching benchmark row (a label listed twice gives two rows);
    the ratio is NULL for a zero benchmark. The sector means have at most six
    rows and are broadcast to the lookup, whatever the lookup's size.
    """
    averages = sector_avg_salary(df)
    joined = lookup.join(F.broadcast(averages), lookup["sector"] == averages["broad_sector"], "inner")
    benchmark = F.col("average_salary")
    return joined.select(
        "broad_sector",
        "avg_salary",
        benchmark.alias("benchmark"),
        F.when(benchmark != 0, F.col("avg_salary") / benchmark).alias("salary_to_benchmark"),
    )


def benchmark_coverage(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """How a caller-supplied ``(sector, average_salary)`` lookup covers the records' sectors.

    One row per label that is a broad sector of some record or a lookup
    sector: ``label``, ``in_records`` (some record has this broad sector) and
    ``benchmark_rows`` (lookup rows with exactly this label). A sector with no
    row loses its records in :func:`with_sector_average`; a label listed
    twice doubles them; a label not in the records (such as one differing
    only in case or padding) matches nothing. Both sides are reduced to
    labels and merged in one aggregation, with no join.
    """
    sectors = df.select(
        broad_sector().alias("label"), F.lit(1).alias("from_records"), F.lit(0).alias("lookup_rows")
    )
    listed = lookup.select(F.col("sector").alias("label"), F.lit(0).alias("from_records"), F.lit(1).alias("lookup_rows"))
    return (
        sectors.unionByName(listed)
        .groupBy("label")
        .agg(
            (F.max("from_records") > 0).alias("in_records"),
            F.sum("lookup_rows").cast("bigint").alias("benchmark_rows"),
        )
    )

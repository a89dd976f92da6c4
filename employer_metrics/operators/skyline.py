"""Employers that no other beats in every respect."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from employer_metrics.functions.labels import broad_sector
from employer_metrics.operators.known_values import distinct_listings, known_medians
from employer_metrics.workspace import stored_table

SKYLINE_COLUMNS = ("rating", "avg_salary", "total_benefits")
# Candidates that meet as many others at once.
BLOCK_ROWS = 4_096


def beaten(x: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which rows of ``x`` have a row in ``others`` that is nowhere lower and somewhere higher."""
    out = np.zeros(len(x), bool)
    for at in range(0, len(x), 256):
        part = x[at : at + 256]
        reached = np.ones((len(part), len(others)), bool)
        passed = np.zeros_like(reached)
        for mine, theirs in zip(part.T, others.T):
            reached &= theirs >= mine[:, None]
            passed |= theirs > mine[:, None]
        out[at : at + 256] = (reached & passed).any(axis=1)
    return out


def unbeaten(x: np.ndarray) -> np.ndarray:
    """The places of the rows of ``x`` that no other row beats.

    A row can only be beaten by rows that come before it in descending order,
    so each one meets the unbeaten ones found so far instead of all others.
    """
    order = np.lexsort(-x.T[::-1])
    found = order[:0]
    for at in range(0, len(order), 256):
        part = order[at : at + 256]
        part = part[~beaten(x[part], x[found])]
        found = np.concatenate([found, part[~beaten(x[part], x[part])]])
    return found


def _unbeaten_in_task(columns: int, block_rows: int):
    """Drop rows (group, values..., key) beaten by one of their group in the same task.

    Each group's unbeaten rows stay to meet the next batch. Once there are more than
    ``block_rows`` they are passed on, so that no row ever meets more than those and a batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[object, pa.Table] = {}
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for group in table.column(0).unique():
                rows = table.filter(pc.equal(table.column(0), group) if group.is_valid else pc.is_null(table.column(0)))
                name = group.as_py()
                rows = pa.concat_tables([best.pop(name), rows]) if name in best else rows
                x = np.stack([rows.column(k + 1).to_numpy() for k in range(columns)], axis=1)
                rows = rows.take(unbeaten(x)).combine_chunks()
                if len(rows) > block_rows:
                    yield from rows.to_batches()
                else:
                    best[name] = rows
        for rows in best.values():
            yield from rows.to_batches()

    return run


def _beaten_by_block(width: int):
    """Of rows (group, keys, values, other values), the group and keys of what is beaten."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, keys, mine, others in zip(*batch.columns):
                mine, others = (side.values.to_numpy().reshape(-1, width) for side in (mine, others))
                lost = keys.values.filter(pa.array(beaten(mine, others)))
                yield pa.RecordBatch.from_arrays([pa.array([group.as_py()] * len(lost), group.type), lost], names=["_group", "_key"])

    return run


def skyline(df: DataFrame, group: str, key: str, columns: Sequence[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows of ``df`` (group, key, columns...) that no row of their group beats.

    A row beats another if it is nowhere lower and somewhere higher, so equal
    rows stay together. ``key`` is a bigint, unique within its group. Most rows
    drop out beside the others of their task; what is left of a group is
    compared in blocks.
    """
    columns = list(columns)
    rows = df.select(group, *[F.col(c).cast("double").alias(c) for c in columns], key)
    rows = stored_table(rows.mapInArrow(_unbeaten_in_task(len(columns), block_rows), rows.schema), "skyline")
    parts = rows.groupBy(group).agg(F.ceil(F.count("*") / block_rows).alias("_parts"))
    blocks = (
        rows.join(parts, group)
        .groupBy(group, F.pmod(F.xxhash64(key), "_parts").alias("_part"))
        .agg(F.collect_list(F.struct(key, F.array(*columns).alias("values"))).alias("rows"))
        .select(group, F.col(f"rows.{key}").alias("keys"), F.flatten("rows.values").alias("values"))
    )
    met = blocks.join(blocks.select(group, F.col("values").alias("others")), group)
    lost = met.select(group, "keys", "values", "others").mapInArrow(
        _beaten_by_block(len(columns)), f"_group {dict(df.dtypes)[group]}, _key bigint"
    )
    unbeaten = rows.join(lost, (rows[group] == lost["_group"]) & (rows[key] == lost["_key"]), "left_anti")
    return unbeaten.select(group, key, *columns)


def employer_skyline(df: DataFrame) -> DataFrame:
    """Per broad sector the employers that no other beats in median rating, salary and benefits.

    ``df`` holds records as stored; copies count once, and medians cover known
    values only. An employer lacking one in a sector isn't compared there.
    Returns ``(broad_sector, company_id, rating, avg_salary, total_benefits)``.
    """
    labelled = df.fillna("", ["description"]).withColumn("broad_sector", broad_sector())
    listings = distinct_listings(labelled, ["company_id", "broad_sector", *SKYLINE_COLUMNS])
    return skyline(known_medians(listings, ["broad_sector", "company_id"], SKYLINE_COLUMNS), "broad_sector", "company_id", SKYLINE_COLUMNS)

"""Exact duplicates by naming blocks of text.

Texts are cut into blocks of fixed size. Equal blocks get the same integer
name; then neighbouring names are paired and each distinct pair gets a name,
again and again, until one name is left per document. Two documents have the
same name at the same depth exactly when their texts are equal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from employer_metrics.llm.tables import body, stored

BLOCK_BYTES = 8_192


def block_key(seed: int) -> Column:
    """A 128-bit key of ``block``, so that joins don't carry its text."""
    return F.struct(
        F.xxhash64(F.lit(2 * seed), "block").alias("a"), F.xxhash64(F.lit(2 * seed + 1), "block").alias("b")
    )


def _named(values: DataFrame, order: list[str], keep: list[str]) -> DataFrame:
    """Distinct rows, sorted within tasks, with a unique integer ``name``; stored, so that names stay."""
    names = values.distinct().sortWithinPartitions(*order)
    return stored(names.select(*keep, F.monotonically_increasing_id().alias("name")), "names")


def document_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES, key: Callable[[int], Column] = block_key) -> DataFrame:
    """One row (id, check, depth, name) per document; equal (depth, name) means equal text.

    ``docs`` has ``id``, ``check`` (any function of the text) and binary ``bytes``.
    """
    last = F.greatest(F.ceil(F.length("bytes") / block_bytes), F.lit(1)).cast("int")
    blocks = docs.select("id", "check", "bytes", last.alias("n"), F.explode(F.sequence(F.lit(0), last - 1)).alias("pos")).select(
        "id", "check", "n", "pos", F.expr(f"substring(bytes, pos * {block_bytes} + 1, {block_bytes})").alias("block")
    )
    for seed in range(64):
        keyed = blocks.withColumn("key", key(seed))
        names = _named(keyed.select("key", "block"), ["block"], ["key"])
        # Names were given to distinct blocks; a key on two of them would confuse them.
        if names.groupBy("key").count().filter("count > 1").isEmpty():
            break
    else:
        raise RuntimeError("no key tells all blocks apart")
    items = stored(keyed.join(names, "key").select("id", "check", "n", "pos", "name"), "names")
    finished, depth = [], 0
    while True:
        finished.append(items.filter("n = 1").select("id", "check", F.lit(depth).alias("depth"), "name"))
        rest = items.filter("n > 1")
        if rest.isEmpty():
            break
        side = lambda k: F.coalesce(F.max(F.when(F.col("pos") % 2 == k, F.col("name"))), F.lit(-1))
        pairs = rest.groupBy("id", "check", "n", F.floor(F.col("pos") / 2).cast("int").alias("pos")).agg(
            side(0).alias("left"), side(1).alias("right")
        )
        names = _named(pairs.select("left", "right"), ["left", "right"], ["left", "right"])
        halved = F.ceil(F.col("n") / 2).cast("int").alias("n")
        items = stored(pairs.join(names, ["left", "right"]).select("id", "check", halved, "pos", "name"), "names")
        depth += 1
    out = finished[0]
    for more in finished[1:]:
        out = out.unionAll(more)
    return out


def exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES, key: Callable[[int], Column] = block_key) -> DataFrame:
    """Group documents with identical texts; the row with the largest doc_id stays.

    Returns one row per row of ``docs``: doc_id, keep_id, group_size, kept and
    text_sha256. Texts are compared as they are; a missing text counts as
    empty. Rows repeated with their id are counted in group_size and all carry
    the same verdict. A row without an id gives way to any row with one. Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").alias("id"), body().cast("binary").alias("bytes")).withColumn(
        "check", F.xxhash64("bytes")
    )
    names = document_names(docs, block_bytes, key).distinct()
    rows = docs.select("id", "check", F.sha2("bytes", 256).alias("text_sha256"))
    same = rows["id"].eqNullSafe(names["id"]) & (rows["check"] == names["check"])
    rows = stored(rows.join(names, same).select(rows["id"].alias("doc_id"), "text_sha256", "depth", "name"), "named-documents")
    groups = rows.groupBy("depth", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(groups, ["depth", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )

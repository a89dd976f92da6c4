"""Connected components of links between ids, by repeated relinking to smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from employer_metrics.llm.tables import stored


def _relinked(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller ones and itself) to its smallest one."""
    near = links if only_smaller else links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    pairs = near.join(least, "a")
    if only_smaller:
        moved = pairs.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            least.select("a", F.col("least").alias("b"))
        )
    else:
        moved = pairs.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """One row (id, component) for each id in ``links`` (a, b); the component is its smallest id.

    Links are undirected; repeated ones, links to oneself and links without an
    end change nothing. Every node holds one pointer at a time, so a node with
    very many links is never gathered in one task.
    """
    ids = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = stored(links.filter("a <> b").select(*ids).distinct(), "links")
    state = None
    while True:
        links = stored(_relinked(_relinked(links, only_smaller=False), only_smaller=True), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )

"""Drawing a training mix with target weights from a tree of domains, languages and sources.

A token budget flows down the tree, shared among siblings by weight. A branch
takes no more than it holds, over all allowed epochs; what it can't use goes
to its siblings, and only what they can't use either goes to other branches of
the parent. Each leaf then yields its documents in a seeded random order until
its budget is reached, epoch after epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from employer_metrics.llm.tables import stored

LEVELS = ("domain", "lang", "source")
#: Shares of each branch among its siblings; branches not named weigh 1.
WEIGHTS = {
    ("long-form",): 3.0,
    ("short-form",): 2.0,
    ("long-form", "en"): 2.0,
    ("short-form", "en"): 2.0,
}
LONG_FORM_WORDS = 512
#: Up to so many leaves, their plan is sent to every executor, so that documents stay where they are.
SENT_LEAVES = 100_000
#: Documents of a leaf that share a stretch of its random order.
STRETCH = 1_024


def word_count(text: str = "text") -> Column:
    """Words separated by white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def with_domain(docs: DataFrame) -> DataFrame:
    """doc_id, domain, lang, source and tokens (words) of documents; long texts are a domain of their own."""
    counted = docs.select("doc_id", "lang", "source", word_count().alias("tokens"))
    return counted.withColumn("domain", F.when(F.col("tokens") >= LONG_FORM_WORDS, "long-form").otherwise("short-form"))


def _weight(path: list[str], weights: dict[tuple[str, ...], float]) -> Column:
    """The weight of the branch that the columns ``path`` lead to."""
    out = F.lit(1.0)
    for branch, weight in weights.items():
        if len(branch) == len(path):
            here = F.lit(True)
            for column, value in zip(path, branch):
                here &= F.col(column) == value
            out = F.when(here, F.lit(float(weight))).otherwise(out)
    return out


def leaf_budgets(leaves: DataFrame, levels: list[str], total: float, weights: dict[tuple[str, ...], float]) -> DataFrame:
    """Share ``total`` among leaves with a ``capacity``; adds ``budget``.

    At each node every child is filled up to the same multiple of its weight,
    or to its capacity if that is less.
    """
    for k in range(1, len(levels) + 1):
        leaves = leaves.withColumn(f"_weight{k}", _weight(levels[:k], weights))
        leaves = leaves.withColumn("capacity", F.when(F.col(f"_weight{k}") > 0, F.col("capacity")).otherwise(F.lit(0.0)))
    nodes = None
    for k in range(1, len(levels) + 1):
        path, parent = levels[:k], levels[: k - 1]
        children = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity"), F.max(f"_weight{k}").alias("weight"))
        children = children.filter("capacity > 0")
        children = children.withColumn("given", F.lit(float(total))) if nodes is None else children.join(
            nodes.select(*parent, F.col("budget").alias("given")), parent
        )
        siblings = Window.partitionBy(*parent)
        scarcest = siblings.orderBy(F.col("capacity") / F.col("weight"), path[-1])
        before = scarcest.rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("given") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
        weight_left = F.sum("weight").over(scarcest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        multiple = children.withColumn("multiple", left / weight_left).withColumn("multiple", F.max("multiple").over(siblings))
        nodes = multiple.withColumn("budget", F.least(F.col("capacity"), F.col("multiple") * F.col("weight")))
        nodes = nodes.select(*path, "budget")
    return nodes


def mix_sources(
    docs: DataFrame,
    budget_share: float = 1.0,
    epochs: int = 1,
    weights: dict[tuple[str, ...], float] | None = None,
    levels: tuple[str, ...] = LEVELS,
    seed: int = 7,
) -> DataFrame:
    """Draw documents until the mix holds ``budget_share`` of all their tokens.

    ``docs`` has doc_id, tokens and a column for each level. Returns one row
    per document and epoch in which it is drawn: doc_id, the levels, tokens and
    epoch (from 0). Every leaf's last document may exceed its budget; leaves
    together yield less than asked for only if all are used up. A missing level
    value counts as an empty one, a missing number of tokens as 0. Leaves
    without tokens yield nothing, and so does an empty table. Repeated rows are
    drawn together.
    """
    weights = WEIGHTS if weights is None else weights
    levels = list(levels)
    docs = docs.select(
        "doc_id", F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in levels),
    )
    docs = stored(docs, "mix-documents")
    leaves = stored(docs.groupBy(*levels).agg(F.sum("tokens").alias("held"), F.count("*").alias("documents")), "mix-leaves")
    total = (leaves.agg(F.sum("held")).first()[0] or 0) * budget_share
    capacity = leaves.select(*levels, (F.col("held") * F.lit(float(epochs))).alias("capacity"))
    # Whole epochs, then a part of one more.
    share = F.col("budget") / F.col("held")
    plan = leaves.join(leaf_budgets(capacity, levels, total, weights), levels).withColumn("whole", F.floor(share + 1e-9))
    plan = plan.withColumn("rest", F.greatest(F.col("budget") - F.col("whole") * F.col("held"), F.lit(0.0)))
    plan = stored(plan.select(*levels, "whole", "rest", F.ceil(F.col("documents") / STRETCH).alias("stretches")), "mix-plan")
    sent = F.broadcast if plan.count() <= SENT_LEAVES else lambda leaves: leaves

    # A leaf's random order is cut into stretches, so that no task orders a whole leaf.
    chance = F.pmod(F.xxhash64(F.lit(seed), "whole", "doc_id"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    ordered = docs.join(sent(plan), levels).withColumn("chance", chance)
    ordered = ordered.withColumn("stretch", F.floor(F.col("chance") * F.col("stretches")))
    so_far = Window.partitionBy(*levels).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = ordered.filter("rest > 0").groupBy(*levels, "stretch").agg(F.sum("tokens").alias("sum"), F.first("rest").alias("limit"))
    stretches = stretches.withColumn("before", F.coalesce(F.sum("sum").over(so_far), F.lit(0))).filter("before < limit")
    ends = stretches.groupBy(*levels).agg(F.max(F.struct("stretch", "before")).alias("end"))
    ordered = ordered.join(sent(ends), levels, "left").withColumn("last", F.coalesce(F.col("stretch") == F.col("end.stretch"), F.lit(False)))
    cut = (
        ordered.filter("last")
        .withColumn("through", F.sum("tokens").over(Window.partitionBy(*levels).orderBy("chance")))
        .withColumn("drawn", F.col("end.before") + F.col("through") - F.col("tokens") < F.col("rest"))
    )
    whole = ordered.filter("NOT last").withColumn("drawn", F.coalesce(F.col("stretch") < F.col("end.stretch"), F.lit(False)))
    columns = ["doc_id", *levels, "tokens", "whole", "drawn"]
    copies = F.col("whole") + F.col("drawn").cast("long")
    drawn = whole.select(*columns).unionAll(cut.select(*columns)).filter(copies > 0)
    return drawn.select("doc_id", *levels, "tokens", F.explode(F.sequence(F.lit(0), (copies - 1).cast("int"))).alias("epoch"))

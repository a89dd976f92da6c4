"""Finding spellings of one employer name by the pieces they share.

A name's pieces are its substrings of three characters. Two names are alike if
most of the pieces found in either are found in both. Names are not compared
pair by pair: with all pieces ordered from the rarest, alike names share one
among their first few, early enough for the rest to suffice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE_LENGTH = 3
MIN_SIMILARITY = 0.7
# Keeps rounding from losing a pair that is exactly at a bound.
_SLACK = 1e-9


def plain_name(name: str = "company_name") -> Column:
    """The name in lower case, with single blanks between words."""
    return F.trim(F.regexp_replace(F.lower(name), r"[\x00-\x20]+", " "))


def name_pieces(name: str) -> Column:
    """The distinct substrings of three characters; a shorter name is its own only piece."""
    letters = F.split(name, "")
    starts = F.sequence(F.lit(1), F.greatest(F.size(letters) - (PIECE_LENGTH - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(letters, i, PIECE_LENGTH), "")))


def similar_names(names: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``(name_a, name_b, similarity)`` for all alike pairs of distinct names, name_a being the smaller."""
    named = names.select("name", name_pieces("name").alias("pieces")).withColumn("n", F.size("pieces"))
    rows = named.select("name", "n", F.explode("pieces").alias("piece"))
    rank = F.row_number().over(Window.partitionBy("name").orderBy("count", "piece"))
    common_at_least = F.ceil(F.col("n") * min_similarity - _SLACK)
    first = (
        rows.join(rows.groupBy("piece").count(), "piece")
        .withColumn("rank", rank)
        .where(F.col("rank") <= F.col("n") - common_at_least + 1)
    )
    x, y = first.alias("x"), first.alias("y")
    # From this piece on, so many can be common at most.
    rest = F.least(F.expr("x.n - x.rank"), F.expr("y.n - y.rank")) + 1
    enough = rest * (1 + min_similarity) + _SLACK >= F.expr("x.n + y.n") * min_similarity
    pairs = x.join(y, F.expr("x.piece = y.piece AND x.name < y.name") & enough)
    pairs = pairs.select(F.col("x.name").alias("name_a"), F.col("y.name").alias("name_b")).distinct()
    side = lambda k: named.select(F.col("name").alias(f"name_{k}"), F.col("pieces").alias(f"pieces_{k}"))
    common = F.size(F.array_intersect("pieces_a", "pieces_b"))
    similarity = common / (F.size("pieces_a") + F.size("pieces_b") - common)
    return (
        pairs.join(side("a"), "name_a")
        .join(side("b"), "name_b")
        .select("name_a", "name_b", similarity.alias("similarity"))
        .where(F.col("similarity") >= min_similarity)
    )


def employer_name_matches(df: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Names that stand for several employer ids, alone or with an alike name.

    Returns ``(name_a, name_b, similarity, employers)``: a pair of alike names,
    or one name beside itself, and the distinct company_ids listed under
    either, at least two. Missing and blank names are ignored.
    """
    listed = df.select("company_id", plain_name().alias("name")).where("name <> ''").distinct()
    names = listed.groupBy("name").agg(F.count("*").alias("employers"))
    pairs = similar_names(names, min_similarity)
    under = lambda k: listed.select(F.col("name").alias(f"name_{k}"), "company_id")
    both = pairs.join(under("a"), "name_a").join(under("b"), ["name_b", "company_id"]).groupBy("name_a", "name_b").agg(F.count("*").alias("both"))
    side = lambda k: names.select(F.col("name").alias(f"name_{k}"), F.col("employers").alias(f"employers_{k}"))
    counted = pairs.join(side("a"), "name_a").join(side("b"), "name_b").join(both, ["name_a", "name_b"], "left")
    employers = F.col("employers_a") + F.col("employers_b") - F.coalesce("both", F.lit(0))
    alone = names.select(F.col("name").alias("name_a"), F.col("name").alias("name_b"), F.lit(1.0).alias("similarity"), "employers")
    return counted.select("name_a", "name_b", "similarity", employers.alias("employers")).unionAll(alone).where("employers >= 2")

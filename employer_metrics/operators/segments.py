"""Grouping employers into segments that the data suggest."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from employer_metrics.operators.known_values import distinct_listings, known_medians
from employer_metrics.workspace import stored_table

SEGMENTS = 5
SEGMENT_COLUMNS = ("rating", "avg_salary", "total_reviews")
# Starts that are tried; the tightest segments count.
STARTS = 2
# Rounds at most; the centres usually come to rest much earlier.
MAX_ROUNDS = 300


def employer_segments(df: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Employers in ``segments`` groups alike in rating, pay and popularity.

    ``df`` holds records as stored; copies count once. An employer is
    described by the medians of its known ratings, salaries and review counts,
    the latter two as logarithms, all scaled to the same spread; without one
    of them it is left out. Returns ``(company_id, rating, avg_salary,
    total_reviews, segment)``. If there are no more different employers than
    segments, each is its own.
    """
    medians = known_medians(distinct_listings(df, ["company_id", *SEGMENT_COLUMNS]), ["company_id"], SEGMENT_COLUMNS)
    medians = stored_table(medians, "employer-medians")
    measures = {"rating": F.col("rating"), "avg_salary": F.log("avg_salary"), "total_reviews": F.log("total_reviews")}
    different = medians.select(*SEGMENT_COLUMNS).distinct()
    if different.limit(segments + 1).count() <= segments:
        number = F.row_number().over(Window.orderBy(*SEGMENT_COLUMNS)) - 1
        return medians.join(F.broadcast(different.withColumn("segment", number)), list(SEGMENT_COLUMNS)).select(*medians.columns, "segment")
    spread = medians.agg(
        *[F.avg(m).alias(f"{c}_mean") for c, m in measures.items()], *[F.stddev_pop(m).alias(f"{c}_std") for c, m in measures.items()]
    ).first()
    scaled = [((m - spread[f"{c}_mean"]) / (spread[f"{c}_std"] or 1.0)).alias(f"_{c}") for c, m in measures.items()]
    points = VectorAssembler(inputCols=[f"_{c}" for c in measures], outputCol="_point").transform(medians.select("*", *scaled))
    points = points.select(*medians.columns, "_point")
    models = [
        KMeans(k=segments, featuresCol="_point", predictionCol="segment", seed=seed, initSteps=5, maxIter=MAX_ROUNDS, tol=0.0).fit(points)
        for seed in range(STARTS)
    ]
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(points).drop("_point")

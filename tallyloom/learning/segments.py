"""Segmentation using k-means clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, struct, when

from tallyloom.functions.names import as_columns
from tallyloom.runtime import checkpoint

MOST_ITERATIONS = 100
MOST_STARTS = 10
CONVERGENCE_TOLERANCE = 0.005


def assign_segments(
    df: DataFrame, features: Sequence[str], num_segments: int, *, name: str = "segment"
) -> DataFrame:
    """Add a 1-based segment id to each row. Features must be non-null; `df` is scanned three times.

    Features are standardized, and constant features are ignored. The model is fitted on distinct points weighted
    by their counts, so duplicate rows neither slow down training nor supply several of the initial centroids.
    If k-means doesn't converge, or a cluster is empty despite there being enough points, it restarts with
    different initial centroids. Raises RuntimeError if every attempt fails.
    """
    feature_cols = as_columns(features)
    stats = df.agg(
        *[
            struct(avg(x), when(F.min(x) < F.max(x), stddev_pop(x)))
            for x in feature_cols
        ]
    ).first()
    scaled = [
        (x - mean) / stddev for x, (mean, stddev) in zip(feature_cols, stats) if stddev
    ]
    if not scaled:
        return df.withColumn(name, lit(1))
    vector = array_to_vector(array(*scaled))
    points_df = checkpoint(
        df.groupBy(*feature_cols).agg(count("*").alias("__weight"))
    ).withColumn("__point", vector)
    k = min(num_segments, points_df.count())
    kmeans = KMeans(
        k=k,
        featuresCol="__point",
        weightCol="__weight",
        predictionCol=name,
        maxIter=MOST_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE,
    )
    for seed in range(MOST_STARTS):
        model = (
            kmeans.setSeed(seed)
            .setInitMode("random" if seed else "k-means||")
            .fit(points_df)
        )
        if (
            model.summary.numIter < MOST_ITERATIONS
            and sum(size > 0 for size in model.summary.clusterSizes) == k
        ):
            break
    else:
        raise RuntimeError(
            f"none of {MOST_STARTS} starts settled on {k} filled segments"
        )
    return (
        model.transform(df.withColumn("__point", vector))
        .withColumn(name, col(name) + 1)
        .drop("__point")
    )

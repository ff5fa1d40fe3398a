"""Deterministic k-means clustering of students on standardized features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, col, lit, sqrt, struct

from homeroom.model.scaling import fit_scales, standardize_features
from homeroom.operators.layout import repartition_deterministically
from homeroom.sources.storage import materialize

MAX_ITERATIONS = 300
MAX_SEEDS = 20

# K-means converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 1e-3


def with_cluster(
    df: DataFrame, features: Sequence[str], num_clusters: int
) -> DataFrame:
    """Add the nearest ``cluster`` and the ``distance`` to its centroid to a materialized ``df``."""
    df = df.withColumn("point", standardize_features(fit_scales(df, features)))
    # Deduplicate identical feature vectors into one point, weighted by row count.
    centroids = _fit_centroids(
        materialize(df.groupBy(*features, "point").count()), features, num_clusters
    )
    candidates = [
        struct(
            _euclidean_distance(col("point"), centroid).alias("distance"),
            lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in enumerate(centroids or [[0.0] * len(features)])
    ]
    nearest_df = df.withColumn("nearest", array_min(array(*candidates)))
    return nearest_df.select("*", "nearest.*").drop("point", "nearest")


def _fit_centroids(
    points_df: DataFrame, features: Sequence[str], num_clusters: int
) -> list[list[float]]:
    """Return the centroids of ``num_clusters`` non-empty clusters.

    If there are at most ``num_clusters`` points, return the points themselves.
    """
    num_points = points_df.count()
    if num_points <= num_clusters:
        return sorted(row.point for row in points_df.collect())
    # Sort by the raw values, since floating-point rounding of a mean depends on summation order.
    ordered_df = materialize(
        repartition_deterministically(points_df, num_points, *features)
    )
    vectors_df = ordered_df.select(array_to_vector("point").alias("features"), "count")
    for seed in range(MAX_SEEDS):
        kmeans = KMeans(
            k=num_clusters,
            weightCol="count",
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            seed=seed,
        )
        model = kmeans.fit(vectors_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(
        f"None of {MAX_SEEDS} seeds gave {num_clusters} non-empty clusters"
    )


def _euclidean_distance(point: Column, centroid: Sequence[float]) -> Column:
    return sqrt(sum((point[axis] - value) ** 2 for axis, value in enumerate(centroid)))

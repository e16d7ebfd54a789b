"""Deterministic k-means. Unlike MLlib's, it starts from given assignments, not random centroids."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroid = tuple[float, ...]

# Round centroids so that floating-point summation order cannot change a cluster assignment.
_CENTROID_DECIMALS = 9


def _squared_distances(
    features: Sequence[str], centroids: Sequence[Centroid]
) -> Column:
    def build_distance_sql(centroid: Centroid) -> str:
        return " + ".join(
            f"pow(`{name}` - {coord!r}D, 2)" for name, coord in zip(features, centroid)
        )

    return F.expr(f"array({', '.join(map(build_distance_sql, centroids))})")


def _nearest_centroid(features: Sequence[str], centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(features, centroids)
    return F.array_position(distances, F.array_min(distances)) - 1


def _compute_centroids(
    points: DataFrame, features: Sequence[str], cluster_id: Column
) -> list[Centroid]:
    means = [F.round(F.avg(name), _CENTROID_DECIMALS) for name in features]
    centroids_df = (
        points.withColumn("_cluster", cluster_id).groupBy("_cluster").agg(*means)
    )
    return [row[1:] for row in sorted(centroids_df.collect())]


def _reseed_empty_clusters(
    points: DataFrame,
    features: Sequence[str],
    centroids: list[Centroid],
    num_clusters: int,
) -> list[Centroid]:
    """Reseed empty clusters with the points farthest from the remaining centroids."""
    centroids = list(centroids)
    while len(centroids) < num_clusters:
        distance = F.array_min(_squared_distances(features, centroids))
        farthest = points.agg(F.max(F.struct(distance, *features))).first()[0]
        if math.sqrt(farthest[0]) <= len(features) * 10.0**-_CENTROID_DECIMALS:
            break
        centroids.append(farthest[1:])
    return centroids


def kmeans(
    points: DataFrame,
    features: Sequence[str],
    num_clusters: int,
    start: Column,
    tolerance: float,
) -> Column:
    """Run Lloyd's algorithm from the initial assignment `start` and return each point's cluster ID.

    Each iteration is one aggregation that returns `num_clusters` rows. At convergence, no point is
    more than `tolerance` closer to another cluster's mean than to its own.
    """
    cluster_id = start
    means = _compute_centroids(points, features, start)
    while means:
        centroids = _reseed_empty_clusters(points, features, means, num_clusters)
        cluster_id = _nearest_centroid(features, centroids)
        means = _compute_centroids(points, features, cluster_id)
        if (
            len(means) == len(centroids)
            and max(map(math.dist, means, centroids)) <= tolerance / 2
        ):
            break
    return cluster_id.cast("int")

"""Cluster coins by volatility and trading volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.columns import all_not_null
from tickwatch.functions.numbers import is_finite, is_positive
from tickwatch.operators.groups import WHOLE_TABLE
from tickwatch.operators.kmeans import kmeans
from tickwatch.operators.ordered import with_sequence
from tickwatch.session import checkpoint
from tickwatch.settings import DEFAULT_METRIC

_FEATURES = ("log_volatility", "log_volume")


def build_coin_features(
    events: DataFrame, metric: str = DEFAULT_METRIC, min_rows: int = 12
) -> DataFrame:
    """Compute log volatility and log volume per coin with enough rows and a non-constant metric."""
    return (
        events.filter(
            all_not_null("id") & is_finite(metric) & is_positive("volume_24h")
        )
        .groupBy("id")
        .agg(
            F.log10(F.stddev_pop(metric)).alias("log_volatility"),
            F.log10(F.avg("volume_24h")).alias("log_volume"),
            ((F.count("*") >= min_rows) & (F.min(metric) < F.max(metric))).alias(
                "usable"
            ),
        )
        .filter(F.col("usable") & is_finite("log_volatility") & is_finite("log_volume"))
        .drop("usable")
    )


def with_cluster(
    features: DataFrame, num_clusters: int = 4, tolerance: float = 0.01
) -> DataFrame:
    """Add each coin's k-means `cluster`. Inertia is no worse than for equal-size volatility buckets."""
    ranked = checkpoint(with_sequence(features, WHOLE_TABLE, ["log_volatility", "id"]))
    # If the coins do not divide evenly, the first buckets each get one extra coin.
    bucket_size = f"(group_size DIV {num_clusters})"
    remainder = f"(group_size % {num_clusters})"
    initial_cluster = F.greatest(
        F.expr(f"(seq - 1) DIV ({bucket_size} + 1)"),
        F.expr(f"(seq - 1 - {remainder}) DIV nullifzero({bucket_size})"),
    )
    cluster = kmeans(ranked, _FEATURES, num_clusters, initial_cluster, tolerance)
    return ranked.select(*features.columns, cluster.alias("cluster"))


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Return each cluster's centroid and coin count."""
    means = [F.avg(name).alias(name) for name in _FEATURES]
    return clustered.groupBy("cluster").agg(*means, F.count("*").alias("coins"))

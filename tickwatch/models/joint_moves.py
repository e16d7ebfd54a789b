"""Multivariate outlier detection on each coin's price and volume changes.

Each model consists of a mean vector and a covariance matrix. The matrix is stored as standard
deviations and correlations, so its closed-form inverse is independent of the features' units.
"""

from datetime import datetime
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.columns import all_of, all_not_null
from tickwatch.functions.numbers import is_finite

# Feature columns, keyed by the short aliases used in the model's column names.
FEATURES = {
    "a": "percent_change_1h",
    "b": "percent_change_24h",
    "c": "volume_change_24h",
}

# The 99.9th percentile of a chi-squared distribution with three degrees of freedom.
DEFAULT_MAX_DISTANCE = 16.27

_DETERMINANT = "1 + 2 * r_ab * r_ac * r_bc - r_ab * r_ab - r_ac * r_ac - r_bc * r_bc"
_SQUARED_DISTANCE = """(
    (1 - r_bc * r_bc) * a * a + (1 - r_ac * r_ac) * b * b + (1 - r_ab * r_ab) * c * c
    + 2 * (r_ac * r_bc - r_ab) * a * b
    + 2 * (r_ab * r_bc - r_ac) * a * c
    + 2 * (r_ab * r_ac - r_bc) * b * c
) / determinant"""


def _select_feature_vectors(events: DataFrame) -> DataFrame:
    is_valid = all_not_null("id", "event_ts") & all_of(
        map(is_finite, FEATURES.values())
    )
    features = [F.col(name).alias(alias) for alias, name in FEATURES.items()]
    return events.filter(is_valid).select("id", "event_id", "event_ts", *features)


def fit(
    events: DataFrame,
    split: datetime,
    min_rows: int = 20,
    min_determinant: float = 0.0001,
) -> DataFrame:
    """Fit one model per coin with enough rows and no constant or collinear features."""
    correlations = [
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias(
            f"r_{x}{y}"
        )
        for x, y in combinations(FEATURES, 2)
    ]
    return (
        _select_feature_vectors(events)
        .filter(F.col("event_ts") < split)
        .groupBy("id")
        .agg(
            F.count("*").alias("train_rows"),
            *(F.avg(x).alias(f"mean_{x}") for x in FEATURES),
            *(F.stddev_pop(x).alias(f"std_{x}") for x in FEATURES),
            *correlations,
            all_of(F.min(x) < F.max(x) for x in FEATURES).alias("varies"),
        )
        .withColumn("determinant", F.expr(_DETERMINANT))
        .filter(F.col("varies") & (F.col("train_rows") >= min_rows))
        .filter(is_finite("determinant") & (F.col("determinant") > min_determinant))
        .drop("varies")
    )


def detect_outliers(
    events: DataFrame,
    models: DataFrame,
    split: datetime,
    max_distance: float = DEFAULT_MAX_DISTANCE,
) -> DataFrame:
    """Return rows from `split` onward whose squared Mahalanobis `distance` exceeds `max_distance`."""
    return (
        _select_feature_vectors(events)
        .filter(F.col("event_ts") >= split)
        .join(models, "id")
        .withColumns({x: F.expr(f"({x} - mean_{x}) / std_{x}") for x in FEATURES})
        .selectExpr(
            "id",
            "event_id",
            "event_ts",
            "train_rows",
            f"{_SQUARED_DISTANCE} AS distance",
        )
        .filter(F.col("distance") > max_distance)
    )

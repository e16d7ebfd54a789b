"""Queries that fit, save and evaluate models using a time-based train/test split."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.models import (
    autoregression,
    behaviour,
    early_warning,
    joint_moves,
    return_tails,
    thresholds,
)
from tickwatch.plans.detection import get_eligible_ticks
from tickwatch.queries.workspace import create_empty_warehouse
from tickwatch.session import materialize_scratch_table
from tickwatch.sources.snapshot import Snapshot

SPLIT = datetime(2025, 3, 8, tzinfo=timezone.utc)


def fit_coin_thresholds(
    spark: SparkSession, folder: str, split_ts: datetime = SPLIT
) -> DataFrame:
    """Fit per-coin thresholds for a 1% alert rate and evaluate them on the test period."""
    eligible_ticks = get_eligible_ticks(Snapshot(spark, folder).events)
    scores = materialize_scratch_table(
        eligible_ticks.select("id", "event_ts", "z_score")
    )
    coin_thresholds = create_empty_warehouse(spark).store(
        "coin_thresholds", thresholds.fit(scores, split_ts)
    )
    return thresholds.evaluate(scores, coin_thresholds, split_ts)


def fitted_threshold_alerts(
    spark: SparkSession, folder: str, split_ts: datetime = SPLIT
) -> DataFrame:
    """Return the test-period alerts using each coin's fitted threshold."""
    eligible_ticks = materialize_scratch_table(
        get_eligible_ticks(Snapshot(spark, folder).events)
    )
    coin_thresholds = create_empty_warehouse(spark).store(
        "coin_thresholds", thresholds.fit(eligible_ticks, split_ts)
    )
    test_ticks = eligible_ticks.filter(F.col("event_ts") >= split_ts)
    return thresholds.with_threshold(test_ticks, coin_thresholds).filter(
        "z_score > threshold"
    )


def fit_coin_autoregression(
    spark: SparkSession, folder: str, split_ts: datetime = SPLIT
) -> DataFrame:
    """Fit an AR(1) model to each coin's hourly change and evaluate it against a naive forecast."""
    lag_pairs = materialize_scratch_table(
        autoregression.build_lag_pairs(Snapshot(spark, folder).events)
    )
    models = create_empty_warehouse(spark).store(
        "coin_autoregression", autoregression.fit(lag_pairs, split_ts)
    )
    return autoregression.evaluate(lag_pairs, models, split_ts)


def fit_return_tails(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a heavy-tailed distribution to each coin's log returns."""
    return return_tails.fit(
        return_tails.compute_log_returns(Snapshot(spark, folder).events)
    )


def coin_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign coins to four clusters by volatility and trading volume, and save the centroids."""
    clustered = behaviour.with_cluster(
        behaviour.build_coin_features(Snapshot(spark, folder).events)
    )
    create_empty_warehouse(spark).store(
        "cluster_centres", behaviour.compute_centroids(clustered)
    )
    return clustered


def predict_next_alert(
    spark: SparkSession, folder: str, split_ts: datetime = SPLIT
) -> DataFrame:
    """Return the next-tick alert probability and the actual label for each test-period tick."""
    examples = materialize_scratch_table(
        early_warning.build_labelled_examples(Snapshot(spark, folder).events)
    )
    model = create_empty_warehouse(spark).store(
        "early_warning_model", early_warning.fit(examples, split_ts)
    )
    predictions = early_warning.with_probability(
        examples.filter(F.col("label_ts") >= split_ts), model
    )
    return predictions.select(
        "id", "event_ts", "history_size", "z_score", "label", "probability"
    )


def multivariate_anomaly_model(
    spark: SparkSession, folder: str, split_ts: datetime = SPLIT
) -> DataFrame:
    """Detect multivariate outliers in each coin's price and volume changes in the test period."""
    events = Snapshot(spark, folder).events
    models = create_empty_warehouse(spark).store(
        "joint_move_models", joint_moves.fit(events, split_ts)
    )
    return joint_moves.detect_outliers(events, models, split_ts)

"""Batch queries that run the detector and its variants on stored ticks."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickwatch.functions.history_lists import list_length
from tickwatch.jobs import backfill
from tickwatch.plans import alternative_detectors, backtests, detection
from tickwatch.queries.workspace import create_output_folder, create_empty_warehouse
from tickwatch.schemas import LOADED_ALERT_SCHEMA, conform_to_schema
from tickwatch.settings import DEFAULT_RULE, AnomalyRule
from tickwatch.sources.snapshot import Snapshot
from tickwatch.sources.warehouse import ALERTS_TABLE

RESCORED_DAY = date(2025, 3, 11)


def zscore_alerts(
    spark: SparkSession, folder: str, rule: AnomalyRule = DEFAULT_RULE
) -> DataFrame:
    """Detect hourly changes that are z-score outliers against the coin's trailing hour."""
    return detection.find_alerts(Snapshot(spark, folder).events, rule)


def zscore_tick_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tick's baseline and z-score, with the reason it was evaluated or skipped."""
    return detection.explain_ticks(Snapshot(spark, folder).events)


def write_alert_files(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill an alerts folder from the stored ticks, and read its lines back."""
    output = create_output_folder(spark)
    backfill.backfill_alert_files(Snapshot(spark, folder).events, output)
    lines = output.written_alerts()
    insert_index = lines.columns.index("mean")
    history_size = list_length("past_vals").alias("history_size")
    return lines.select(
        *lines.columns[:insert_index], history_size, *lines.columns[insert_index:]
    )


def rescore_one_day(
    spark: SparkSession, folder: str, day: date = RESCORED_DAY
) -> DataFrame:
    """Recompute one day's alerts in a copy of the alerts table and return the full table."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_empty_warehouse(spark)
    warehouse.store(
        ALERTS_TABLE,
        conform_to_schema(snapshot.alerts, LOADED_ALERT_SCHEMA),
        by="event_dt",
    )
    backfill.rescore_day(snapshot.events, warehouse, day)
    return warehouse.read(ALERTS_TABLE).drop(
        "past_prices", "past_timestamps", "metric_name"
    )


def generic_series_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the same detector on per-user event values with a trailing seven-day window."""
    rule = AnomalyRule(metric="value", window=timedelta(days=7))
    user_events = Snapshot(spark, folder).table("events")
    return detection.detect_series_alerts(
        user_events, "user_id", "ts", "event_id", rule
    )


def detector_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ticks and coins that each window and threshold combination would have flagged."""
    return backtests.compare_settings(Snapshot(spark, folder).events)


def metric_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the detector's alerts across the five quote metrics."""
    return backtests.compare_metrics(Snapshot(spark, folder).events)


def approx_zscore_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate z-score percentiles per day."""
    return backtests.estimate_daily_score_percentiles(Snapshot(spark, folder).events)


def robust_median_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect anomalies using a median baseline, which is robust to a single earlier spike."""
    return alternative_detectors.detect_mad_alerts(Snapshot(spark, folder).events)


def clean_baseline_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect anomalies using a baseline that excludes earlier alerts."""
    return alternative_detectors.detect_clean_baseline_alerts(
        Snapshot(spark, folder).events
    )


def ewma_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect anomalies using an exponentially weighted moving average (EWMA) baseline."""
    return alternative_detectors.detect_ewma_alerts(Snapshot(spark, folder).events)


def market_adjusted_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect anomalies in each coin's hourly change relative to the overall market."""
    return alternative_detectors.market_adjusted_alerts(Snapshot(spark, folder).events)


def sigma_clipped_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each coin's daily baseline and dispersion, sigma-clipping until no outliers remain."""
    return alternative_detectors.compute_clipped_baselines(
        Snapshot(spark, folder).events
    )

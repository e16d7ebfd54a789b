"""Queries for analysing individual alerts and patterns across alerts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickwatch.jobs import reports
from tickwatch.plans import alert_patterns, evidence
from tickwatch.queries.workspace import create_empty_warehouse
from tickwatch.sources.output_root import ArchivedOutput
from tickwatch.sources.snapshot import Snapshot, ensure_min_partitions

REPORT_DAY = date(2025, 3, 16)


def daily_anomaly_report(
    spark: SparkSession, folder: str, day: date = REPORT_DAY
) -> DataFrame:
    """Write chart panels for one day's strongest alerts, limited to the first ten coins."""
    output_root = ArchivedOutput(Snapshot(spark, folder).files)
    tick_cols = ["id", "event_id", "event_ts", "name", "symbol", "price"]
    band_cols = evidence.band_columns(evidence.DEFAULT_BAND_WIDTH)
    panels = reports.report_day(output_root, create_empty_warehouse(spark), day)
    return panels.select(*tick_cols, "curr_price", "mean", "std", "z_score", *band_cols)


def top_alert_per_coin(spark: SparkSession, folder: str) -> DataFrame:
    """Return the strongest alert per coin and day, with the tick that triggered it."""
    snapshot = Snapshot(spark, folder)
    return evidence.get_strongest_alerts(snapshot.alerts, snapshot.events)


def alert_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each alert's tolerance band, chart limits and breach direction."""
    return evidence.compute_alert_bands(Snapshot(spark, folder).alerts)


def alert_history_series(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each alert's history into a chart series ending with the anomalous point."""
    return evidence.explode_history(
        ensure_min_partitions(Snapshot(spark, folder).alerts), "alert_id", "id"
    )


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each coin's alerts into episodes so that each price move is reported once."""
    return alert_patterns.sessionize_alerts(Snapshot(spark, folder).alerts)


def market_wide_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of coins alerting together, to separate market moves from isolated anomalies."""
    return alert_patterns.detect_market_bursts(Snapshot(spark, folder).events)


def alert_follow_through(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the coin's price movement in the hour after each alert."""
    snapshot = Snapshot(spark, folder)
    return alert_patterns.compute_post_alert_prices(snapshot.alerts, snapshot.events)


def alert_rate_by_coin_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rank coins within each day by the fraction of their events that raised an alert."""
    snapshot = Snapshot(spark, folder)
    return alert_patterns.compute_daily_alert_rates(snapshot.events, snapshot.alerts)


def co_alert_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of coins whose alerts tend to co-occur."""
    return alert_patterns.find_co_alert_groups(Snapshot(spark, folder).alerts)

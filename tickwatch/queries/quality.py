"""Data quality checks for stored ticks and alerts."""

from pyspark.sql import DataFrame, SparkSession

from tickwatch.plans import audits, cardinality, feed_health
from tickwatch.queries.workspace import create_empty_warehouse
from tickwatch.sources.snapshot import Snapshot, ensure_min_partitions


def audit_alert_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Find alerts that are inconsistent with their recorded history and statistics."""
    return audits.inconsistent_alerts(
        ensure_min_partitions(Snapshot(spark, folder).alerts)
    )


def orphan_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find alerts whose source tick is missing or has mismatched values."""
    snapshot = Snapshot(spark, folder)
    return audits.orphan_alerts(snapshot.alerts, snapshot.events)


def audit_event_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Find ticks whose stored event id or date differs from the recomputed value."""
    return audits.misidentified_events(
        ensure_min_partitions(Snapshot(spark, folder).events)
    )


def dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write deduplicated events partitioned by date, with counts of dropped reloads and stale quotes."""
    deduplicated = audits.deduplicate_events(Snapshot(spark, folder).events)
    return create_empty_warehouse(spark).store(
        "distinct_events", deduplicated, by="event_dt"
    )


def event_quality_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, duplicates, and missing or invalid values per day."""
    return audits.compute_daily_quality(Snapshot(spark, folder).events)


def approx_distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily sketches and estimate distinct events and coins per day and trailing week."""
    sketches = cardinality.build_daily_sketches(Snapshot(spark, folder).events)
    stored_sketches = create_empty_warehouse(spark).store("daily_sketches", sketches)
    return cardinality.estimate_daily_and_weekly_cardinality(stored_sketches)


def reported_change_check(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each coin's reported hourly change is inconsistent with its stored prices."""
    return audits.validate_reported_changes(Snapshot(spark, folder).events)


def processing_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the lag between quote event time and detector processing time per hour."""
    return feed_health.processing_lag(Snapshot(spark, folder).events)


def feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each coin's series, distinguishing collector outages from coin-specific gaps."""
    return feed_health.feed_gaps(Snapshot(spark, folder).events)


def stuck_feed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs where a coin's hourly change stayed constant long enough to prevent detection."""
    return feed_health.find_flatline_runs(Snapshot(spark, folder).events)

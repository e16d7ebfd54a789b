"""Queries for the alert dashboard."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickwatch.functions.times import utc_date
from tickwatch.jobs import reports
from tickwatch.plans import charts, dashboard, labels
from tickwatch.plans.dashboard import DEFAULT_FILTER, AlertFilter
from tickwatch.queries.workspace import create_empty_warehouse
from tickwatch.sources.snapshot import Snapshot

FEED_FILTER = AlertFilter(first_day=date(2025, 3, 5), last_day=date(2025, 3, 11))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write all dashboard tables using the default filters and return the KPIs."""
    snapshot = Snapshot(spark, folder)
    return reports.refresh_dashboard(
        snapshot.events, snapshot.alerts, create_empty_warehouse(spark)
    )


def symbol_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct combinations of coin id, name and symbol."""
    return labels.build_symbol_map(Snapshot(spark, folder).events)


def symbol_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the SCD Type 2 history of each coin's name and symbol."""
    history = labels.build_label_history(Snapshot(spark, folder).events)
    return create_empty_warehouse(spark).store("symbol_history", history)


def alerts_with_dated_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored alert, with its coin's point-in-time name and symbol."""
    alerts = Snapshot(spark, folder).alerts.select(
        "alert_id", "id", "event_ts", "z_score"
    )
    return labels.with_point_in_time_label(alerts, symbol_history(spark, folder))


def linked_coin_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of coins linked by renames and reused symbols."""
    return labels.find_linked_identities(Snapshot(spark, folder).events)


def alert_filter_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bounds and defaults for the date range, severity slider and coin picker."""
    snapshot = Snapshot(spark, folder)
    return dashboard.filter_bounds(snapshot.alerts, snapshot.events)


def filtered_alert_feed(
    spark: SparkSession, folder: str, alert_filter: AlertFilter = FEED_FILTER
) -> DataFrame:
    """Filter alerts by date range and severity, rank them newest first and add coin labels."""
    snapshot = Snapshot(spark, folder)
    return dashboard.build_alert_feed(
        alert_filter.select(snapshot.alerts), snapshot.events
    )


def alerts_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Count alerts per day using the default filter."""
    return dashboard.alerts_by_date(
        DEFAULT_FILTER.select(Snapshot(spark, folder).alerts)
    )


def recent_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 latest alerts matching the default filter, with coin labels and rounded values."""
    snapshot = Snapshot(spark, folder)
    return dashboard.recent_alerts(
        DEFAULT_FILTER.select(snapshot.alerts), snapshot.events
    )


def severity_slider_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the KPIs for each position of the severity slider."""
    return dashboard.compute_kpis_by_severity(Snapshot(spark, folder).alerts)


def approx_most_alerted(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top ten coins by alert count using bounded memory."""
    return dashboard.find_most_alerted_coins(
        DEFAULT_FILTER.select(Snapshot(spark, folder).alerts)
    )


def selected_coin_chart(
    spark: SparkSession, folder: str, symbol: str | None = None
) -> DataFrame:
    """Build the price series and alert markers for `symbol`, or for the default coin if omitted."""
    snapshot = Snapshot(spark, folder)
    coin = labels.find_coin(snapshot.events, symbol)
    return charts.coin_chart(
        snapshot.events, DEFAULT_FILTER.select(snapshot.alerts), coin
    )


def price_history_with_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each coin's price series, annotated with alerts matching the default filter."""
    snapshot = Snapshot(spark, folder)
    return charts.build_annotated_price_lines(
        snapshot.events, DEFAULT_FILTER.select(snapshot.alerts)
    )


def price_axis_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each coin's price range and padded axis limits."""
    return charts.price_axes(Snapshot(spark, folder).events)


def downsampled_price_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each coin's price series to 200 buckets, preserving spikes."""
    return charts.downsample_price_lines(Snapshot(spark, folder).events)


def hourly_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Write hourly price bars with alert counts, partitioned by date."""
    snapshot = Snapshot(spark, folder)
    bars = charts.build_hourly_bars(
        snapshot.events, DEFAULT_FILTER.select(snapshot.alerts)
    )
    bars_with_date = bars.withColumn("event_dt", utc_date("hour_start"))
    return (
        create_empty_warehouse(spark)
        .store("hourly_bars", bars_with_date, by="event_dt")
        .drop("event_dt")
    )

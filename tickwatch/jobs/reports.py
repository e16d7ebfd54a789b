"""Jobs that write the reporting tables for the dashboard, tuning analysis and daily report."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.columns import all_not_null
from tickwatch.plans import charts, dashboard, evidence, labels, lead_lag, tuning
from tickwatch.plans.dashboard import DEFAULT_FILTER, AlertFilter
from tickwatch.plans.detection import ticks
from tickwatch.session import run_concurrently, materialize_scratch_table
from tickwatch.settings import DEFAULT_METRIC
from tickwatch.sources.data_files import ALERT_FILE_KIND, TICK_FILE_KIND, typed_rows
from tickwatch.sources.output_root import OutputRoot
from tickwatch.sources.warehouse import Warehouse


def refresh_dashboard(
    events: DataFrame,
    alerts: DataFrame,
    target: Warehouse,
    alert_filter: AlertFilter = DEFAULT_FILTER,
    symbol: str | None = None,
) -> DataFrame:
    """Atomically replace all dashboard tables and return the headline KPIs."""
    filtered_alerts = alert_filter.select(alerts)
    with target.transaction() as tables:
        tables.replace("symbol_map", labels.build_symbol_map(events))
        symbols = tables.read("symbol_map")
        chart = charts.coin_chart(
            events, filtered_alerts, labels.find_coin(symbols, symbol)
        )
        run_concurrently(
            target.spark,
            lambda: tables.replace(
                "headline", dashboard.compute_kpis(filtered_alerts, symbols)
            ),
            lambda: tables.replace(
                "alerts_by_date", dashboard.alerts_by_date(filtered_alerts)
            ),
            lambda: tables.replace(
                "recent_alerts", dashboard.recent_alerts(filtered_alerts, symbols)
            ),
            lambda: tables.replace("coin_chart", chart),
            lambda: tables.replace(
                "filter_bounds", dashboard.filter_bounds(alerts, symbols)
            ),
            lambda: tables.replace("price_axes", charts.price_axes(events)),
        )
        return tables.read("headline")


def study_thresholds(
    root: OutputRoot, target: Warehouse, metric: str = DEFAULT_METRIC
) -> DataFrame:
    """Write the tuning analysis for all tick files and return the threshold sweep results."""
    parsed_ticks = typed_rows(root.files(TICK_FILE_KIND.folder), TICK_FILE_KIND)
    events = materialize_scratch_table(
        parsed_ticks.select("id", "event_id", "event_ts", metric)
    )
    statistics = tuning.rolling_statistics(events, metric).unionByName(
        events.filter(~all_not_null("id", "event_ts")), allowMissingColumns=True
    )
    with target.transaction() as tables:
        tables.replace("rolling_statistics", statistics)
        scores = tables.read("rolling_statistics")
        run_concurrently(
            target.spark,
            lambda: tables.replace("score_histogram", tuning.score_histogram(scores)),
            lambda: tables.replace(
                "autocorrelation", tuning.compute_autocorrelation(events, metric)
            ),
            lambda: tables.replace(
                "threshold_findings", tuning.sweep_thresholds(scores)
            ),
        )
        return tables.read("threshold_findings")


def study_symbol(
    events: DataFrame,
    target: Warehouse,
    symbol: str | None = None,
    metric: str = DEFAULT_METRIC,
) -> DataFrame:
    """Write a symbol's autocorrelation and return its coin's cross-correlation with every coin.

    Uses the smallest coin id with a tick for `symbol`, which defaults to the dashboard's symbol.
    """
    all_ticks = ticks(events, metric, "symbol")
    leader_id, symbol = labels.find_coin(all_ticks, symbol) or (None, None)
    cross_correlation = lead_lag.compute_cross_correlation(all_ticks, leader_id).select(
        F.lit(symbol).cast("string").alias("leader_symbol"),
        F.lit(leader_id).cast("bigint").alias("leader_id"),
        "*",
    )
    symbol_ticks = events.filter(F.col("symbol") == F.lit(symbol))
    with target.transaction() as tables:
        tables.replace(
            "symbol_autocorrelation",
            tuning.compute_autocorrelation(symbol_ticks, metric),
        )
        tables.replace("lead_lag", cross_correlation)
        return tables.read("lead_lag")


def report_day(
    root: OutputRoot,
    target: Warehouse,
    day: date,
    band_width: float = evidence.DEFAULT_BAND_WIDTH,
    max_panels: int = 10,
) -> DataFrame:
    """Write one day's chart panels and data points, reading only that day's partitions."""
    events, alerts = (
        typed_rows(root.files(f"{kind.folder}/event_dt={day}"), kind).select(
            *kind.schema.names
        )
        for kind in (TICK_FILE_KIND, ALERT_FILE_KIND)
    )
    with target.transaction() as tables:
        tables.replace(
            "report_panels",
            evidence.build_report_panels(alerts, events, band_width, max_panels),
        )
        report_panels = tables.read("report_panels")
        tables.replace(
            "report_points",
            evidence.explode_history(report_panels, "panel", "id", "event_id"),
        )
        return report_panels


def export_history(events: DataFrame, path: str, preview_rows: int = 72) -> DataFrame:
    """Export all ticks to a new `<path>/history` directory, ordered by `position` across files.

    Also writes the first `preview_rows` rows to `<path>/preview`. Returns the exported history.
    """
    ordered = tuning.build_ordered_history(events)
    ordered.write.parquet(f"{path}/history")
    history = events.sparkSession.read.schema(ordered.schema).parquet(f"{path}/history")
    preview = (
        history.filter(history.position < preview_rows)
        .orderBy("position")
        .limit(preview_rows)
    )
    preview.write.parquet(f"{path}/preview")
    return history

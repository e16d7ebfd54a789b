"""Scheduled cycle for a live warehouse: incremental load, audit and report refresh."""

from functools import partial

from pyspark.sql import DataFrame

from tickwatch.jobs.load import load_new
from tickwatch.jobs.reports import refresh_dashboard
from tickwatch.plans import audits, evidence
from tickwatch.plans.dashboard import DEFAULT_FILTER, DEFAULT_MIN_Z, AlertFilter
from tickwatch.schemas import EVENT_SCHEMA, LOADED_ALERT_SCHEMA
from tickwatch.session import run_concurrently, scratch_scope
from tickwatch.sources.output_root import OutputRoot
from tickwatch.sources.warehouse import ALERTS_TABLE, EVENTS_TABLE, Warehouse


def read_loaded_tables(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Read events and alerts from one warehouse snapshot. Both are empty before the first load."""
    with warehouse.transaction() as txn:
        return txn.read(EVENTS_TABLE, EVENT_SCHEMA), txn.read(
            ALERTS_TABLE, LOADED_ALERT_SCHEMA
        )


def audit(warehouse: Warehouse, target: Warehouse) -> dict[str, int]:
    """Run the audits, atomically overwrite their result tables and return each row count."""
    events, alerts = read_loaded_tables(warehouse)
    with target.transaction() as txn:
        findings = {
            "orphan_alerts": audits.orphan_alerts(alerts, events),
            "inconsistent_alerts": audits.inconsistent_alerts(alerts),
            "misidentified_events": audits.misidentified_events(events),
        }
        run_concurrently(
            target.spark,
            *(partial(txn.replace, *name_and_df) for name_and_df in findings.items())
        )
        return {name: txn.read(name).count() for name in findings}


def run_cycle(
    root: OutputRoot,
    warehouse: Warehouse,
    target: Warehouse,
    alert_filter: AlertFilter = DEFAULT_FILTER,
    symbol: str | None = None,
) -> DataFrame:
    """Load new files, audit the tables, refresh the dashboard and return its summary metrics."""
    with scratch_scope(warehouse.spark):
        load_new(root, warehouse)
        audit(warehouse, target)
        return refresh_dashboard(
            *read_loaded_tables(warehouse), target, alert_filter, symbol
        )


def report_strongest_alerts(warehouse: Warehouse, target: Warehouse) -> DataFrame:
    """Write the strongest alert per coin and day, along with its chart data points."""
    events, alerts = read_loaded_tables(warehouse)
    with target.transaction() as txn:
        txn.replace(
            "strongest_alerts",
            evidence.build_daily_digest(alerts, events, DEFAULT_MIN_Z),
        )
        strongest_alerts = txn.read("strongest_alerts")
        chart_points = evidence.explode_history(
            strongest_alerts, "event_dt", "id", "event_id"
        )
        txn.replace("strongest_alert_points", chart_points)
        return strongest_alerts

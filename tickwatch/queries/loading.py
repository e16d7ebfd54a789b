"""Queries that load the detector's output files into the warehouse."""

from contextlib import suppress
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.jobs import cycle, housekeeping, load, merge
from tickwatch.operators.sieve import Sieve
from tickwatch.plans import dashboard, file_checks
from tickwatch.queries.workspace import (
    create_warehouse_from_snapshot,
    create_empty_warehouse,
)
from tickwatch.schemas import ALERT_SCHEMA, LOADED_ALERT_SCHEMA, conform_to_schema
from tickwatch.sources.data_files import ALERT_FILE_KIND, TICK_FILE_KIND, FileKind
from tickwatch.sources.output_root import ArchivedOutput
from tickwatch.sources.snapshot import Snapshot
from tickwatch.sources.warehouse import (
    ALERTS_TABLE,
    EVENTS_TABLE,
    MANIFEST_TABLE,
    Warehouse,
)

RETENTION_START_DAY = date(2025, 3, 11)


def _full_load(spark: SparkSession, folder: str, kind: FileKind) -> DataFrame:
    warehouse = create_empty_warehouse(spark)
    load.load_all(ArchivedOutput(Snapshot(spark, folder).files), warehouse, [kind])
    return warehouse.read(kind.table)


def full_load_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load all tick files into an empty events table."""
    return _full_load(spark, folder, TICK_FILE_KIND)


def full_load_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Load all alert files, in both the legacy and current schemas, into an empty alerts table."""
    return _full_load(spark, folder, ALERT_FILE_KIND)


class _SimulatedOutage(Exception):
    """Failure injected to exercise load recovery."""


class _FailAfterFirstTable(ArchivedOutput):
    """An output root that becomes unreachable once one table's files have been read."""

    _reachable = True

    def named(self, paths: DataFrame) -> DataFrame:
        if not self._reachable:
            raise _SimulatedOutage
        self._reachable = False
        return super().named(paths)


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Exercise incremental load recovery on copies of the tables and return their growth per day.

    The first run fails between the two tables, the second retries, and the third is a no-op.
    """
    snapshot = Snapshot(spark, folder)
    warehouse = create_warehouse_from_snapshot(snapshot)
    original_tables = {EVENTS_TABLE: snapshot.events, ALERTS_TABLE: snapshot.alerts}
    with suppress(_SimulatedOutage):
        load.load_new(_FailAfterFirstTable(snapshot.files), warehouse)
    load.load_new(ArchivedOutput(snapshot.files), warehouse)
    load.load_new(ArchivedOutput(snapshot.files), warehouse)
    event_growth, alert_growth = (
        file_checks.compute_table_growth(name, df, warehouse.read(name))
        for name, df in original_tables.items()
    )
    return event_growth.union(alert_growth)


def load_audit_and_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load into copies of the tables, audit them, refresh the dashboard and return its coin picker."""
    snapshot = Snapshot(spark, folder)
    target = create_empty_warehouse(spark)
    warehouse = create_warehouse_from_snapshot(snapshot)
    cycle.run_cycle(ArchivedOutput(snapshot.files), warehouse, target)
    events, alerts = cycle.read_loaded_tables(warehouse)
    filtered_alerts = dashboard.DEFAULT_FILTER.select(alerts.dropna(subset="event_dt"))
    dashboard_tables = map(target.read, ("symbol_map", "price_axes", "filter_bounds"))
    return dashboard.build_coin_picker(*dashboard_tables, filtered_alerts, events)


class _CopiedOutput(ArchivedOutput):
    """A table-backed copy of an archived output root that supports deleting files."""

    def __init__(self, files: DataFrame, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        super().__init__(warehouse.store("output_files", files))

    def remove(self, paths: DataFrame) -> None:
        remaining_files = self._table.join(paths, "file_path", "left_anti")
        self._table = self._warehouse.store("output_files", remaining_files)


def warehouse_housekeeping(
    spark: SparkSession, folder: str, first_day: date = RETENTION_START_DAY
) -> DataFrame:
    """Purge loaded files and expired days from copies of the four tables; return removal counts."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_warehouse_from_snapshot(snapshot)
    output_root = _CopiedOutput(snapshot.files, warehouse)
    housekeeping.run_housekeeping(output_root, warehouse, first_day, output_root.remove)
    original_tables = {
        "output_files": snapshot.files,
        MANIFEST_TABLE: snapshot.manifest,
        EVENTS_TABLE: snapshot.events,
        ALERTS_TABLE: snapshot.alerts,
    }
    removal_counts = (
        file_checks.compute_removal_counts(name, df, warehouse.read(name))
        for name, df in original_tables.items()
    )
    return reduce(DataFrame.union, removal_counts)


def _with_actions(table: DataFrame, actions: DataFrame, key: str) -> DataFrame:
    candidates, unmatched = Sieve.of_keys(actions, key).split(table)
    annotated = candidates.join(actions, key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return annotated.withColumn("action", F.ifnull("action", F.lit("kept")))


def upsert_events(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all tick files into a copy of the events table; return each row with its merge action."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_empty_warehouse(spark)
    warehouse.store(EVENTS_TABLE, snapshot.events, by="event_dt")
    actions = merge.merge_events(ArchivedOutput(snapshot.files), warehouse)
    return _with_actions(warehouse.read(EVENTS_TABLE), actions, "event_id")


def upsert_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all alert files into a copy of the alerts table; return each row with its merge action."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_empty_warehouse(spark)
    warehouse.store(
        ALERTS_TABLE,
        conform_to_schema(snapshot.alerts, LOADED_ALERT_SCHEMA),
        by="event_dt",
    )
    actions = merge.merge_alerts(ArchivedOutput(snapshot.files), warehouse)
    return _with_actions(
        warehouse.read(ALERTS_TABLE).select(*ALERT_SCHEMA.names), actions, "alert_id"
    )


def compact_tick_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compact small tick files into a few Parquet files per day and return a daily summary."""
    return load.compact_ticks(
        ArchivedOutput(Snapshot(spark, folder).files), create_empty_warehouse(spark)
    )


def discover_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next load's planned action for each path in the output root or the manifest."""
    snapshot = Snapshot(spark, folder)
    return file_checks.build_load_plan(snapshot.files, snapshot.manifest)


def file_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift by comparing each distinct file header with its table's columns."""
    return file_checks.detect_header_drift(Snapshot(spark, folder).files)


def load_value_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tick file lines and values that do not conform to the events schema."""
    errors = file_checks.find_value_errors(Snapshot(spark, folder).files)
    return create_empty_warehouse(spark).store("load_errors", errors)


def reconcile_loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each data file against the manifest and the loaded tables."""
    snapshot = Snapshot(spark, folder)
    return file_checks.reconcile_files(
        snapshot.files, snapshot.manifest, snapshot.events, snapshot.alerts
    )

"""Data retention: identify loaded files that are safe to delete, and expire old partitions."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.times import utc_date
from tickwatch.schemas import EVENT_SCHEMA, LOADED_ALERT_SCHEMA, LOADED_FILE_SCHEMA
from tickwatch.sources.data_files import FILE_KINDS, is_data_file, typed_rows
from tickwatch.sources.output_root import OutputRoot
from tickwatch.sources.warehouse import (
    ALERTS_TABLE,
    EVENTS_TABLE,
    MANIFEST_TABLE,
    Transaction,
    Warehouse,
    collect_event_dates,
    event_date_in,
)

CLEARED_TABLE = "cleared_files"


def _find_fully_loaded_files(root: OutputRoot, txn: Transaction) -> DataFrame:
    """Return the data files in the manifest whose event IDs all exist in their target table."""
    manifest = txn.read(MANIFEST_TABLE, LOADED_FILE_SCHEMA)
    loaded_files = (
        root.paths().filter(is_data_file()).join(manifest, "file_path", "left_semi")
    )
    for kind in FILE_KINDS:
        file_event_ids = (
            typed_rows(root.files(kind.folder), kind)
            .select("file_path", "event_id")
            .dropna()
        )
        loaded_ids = txn.read(kind.table, kind.schema).select("event_id").distinct()
        missing_ids = file_event_ids.distinct().join(
            loaded_ids, "event_id", "left_anti"
        )
        loaded_files = loaded_files.join(
            missing_ids.select("file_path").distinct(), "file_path", "left_anti"
        )
    return loaded_files


def _expire_partitions(txn: Transaction, cutoff_date: date) -> None:
    """Delete alerts, then unreferenced events, before `cutoff_date`. Skips later partitions."""
    alerts = txn.read(ALERTS_TABLE, LOADED_ALERT_SCHEMA)
    expired_alert_dates = collect_event_dates(
        alerts.filter(F.col("event_dt") < cutoff_date)
    )
    txn.replace_days(ALERTS_TABLE, alerts.limit(0), expired_alert_dates)

    events = txn.read(EVENTS_TABLE, EVENT_SCHEMA)
    is_expired = (
        F.coalesce("event_dt", utc_date("processing_time")) < cutoff_date
    ).eqNullSafe(True)
    affected_dates = collect_event_dates(
        events.filter(F.isnull("event_dt") | (F.col("event_dt") < cutoff_date)).filter(
            is_expired
        )
    )
    affected_events = events.filter(event_date_in(affected_dates))
    referenced_events = affected_events.filter(is_expired).join(
        txn.read(ALERTS_TABLE), "event_id", "left_semi"
    )
    txn.replace_days(
        EVENTS_TABLE,
        affected_events.filter(~is_expired).unionByName(referenced_events),
        affected_dates,
    )


def run_housekeeping(
    root: OutputRoot,
    warehouse: Warehouse,
    cutoff_date: date,
    delete_files: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Expire partitions before `cutoff_date` and return the output files that are safe to delete.

    A file is safe to delete once it is in the manifest and all its event IDs are in the target
    table. This library only deletes files it wrote in the same run, so deletion is up to the
    caller, either immediately via `delete_files` or later. A path is pruned from the manifest only
    after its file is deleted, so a crash or delay cannot cause a duplicate load.

    The manifest and both tables are then updated in one transaction, which also compacts each
    partition's small files.
    """
    with warehouse.transaction() as txn:
        # Keep earlier results: a file cannot be verified as loaded once its rows have expired.
        previously_cleared = txn.read(CLEARED_TABLE, LOADED_FILE_SCHEMA).join(
            root.paths(), "file_path", "left_semi"
        )
        txn.replace(
            CLEARED_TABLE,
            _find_fully_loaded_files(root, txn).union(previously_cleared).distinct(),
        )
        deletable_files = txn.read(CLEARED_TABLE)
    if delete_files is not None:
        delete_files(deletable_files)
    with warehouse.transaction() as txn:
        manifest = txn.read(MANIFEST_TABLE, LOADED_FILE_SCHEMA)
        txn.replace(
            MANIFEST_TABLE, manifest.join(root.paths(), "file_path", "left_semi")
        )
        _expire_partitions(txn, cutoff_date)
        for kind in FILE_KINDS:
            txn.fold(kind.table)
    warehouse.reclaim()
    return deletable_files

"""Upsert the detector's output files into the warehouse by key, so reloads are idempotent."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.columns import all_not_null
from tickwatch.operators.joins import lookup_join
from tickwatch.operators.ordered import first_per_group, nulls_last
from tickwatch.operators.sieve import Sieve
from tickwatch.plans.audits import EVENT_TIE_BREAKS
from tickwatch.schemas import ALERT_SCHEMA
from tickwatch.session import materialize_scratch_table
from tickwatch.sources.data_files import (
    ALERT_FILE_KIND,
    TICK_FILE_KIND,
    FileKind,
    typed_rows,
)
from tickwatch.sources.output_root import OutputRoot
from tickwatch.sources.warehouse import Warehouse, collect_event_dates, event_date_in


def _upsert(
    root: OutputRoot,
    warehouse: Warehouse,
    kind: FileKind,
    key: str,
    order_by: Sequence[Column],
) -> DataFrame:
    """Keep the first row per `key` by `order_by`, rewriting only the affected date partitions.

    `order_by` may use the source metadata columns of `typed_rows`, which are null for existing
    rows. Returns the keys upserted from a file, with `was_stored` true if the key already existed.
    """
    incoming = materialize_scratch_table(
        typed_rows(root.files(kind.folder), kind).filter(all_not_null(key))
    )
    is_incoming = all_not_null("file_path")
    with warehouse.transaction() as tables:
        existing = tables.read(kind.table, kind.schema)
        # Unique keys cannot conflict, so their rows skip the joins and ranking.
        duplicate_filter = Sieve.of_repeated_keys(
            existing.select(key).union(incoming.select(key)), key
        )
        (existing_candidates, existing_unique), (
            incoming_candidates,
            incoming_unique,
        ) = map(duplicate_filter.split, (existing, incoming))
        candidates = materialize_scratch_table(
            existing_candidates.unionByName(
                incoming_candidates, allowMissingColumns=True
            )
        )
        existing_candidates = candidates.filter(~is_incoming).select(*existing.columns)
        keys_to_resolve = materialize_scratch_table(
            candidates.groupBy(key)
            .agg(
                F.count_if(~is_incoming).alias("copies"),
                F.bool_or(is_incoming).alias("incoming"),
            )
            .filter("incoming OR copies > 1")
            .drop("incoming")
        )
        deduplicated = lookup_join(
            first_per_group(candidates, [key], order_by),
            keys_to_resolve,
            [key],
            "inner",
        )
        resolved = materialize_scratch_table(
            deduplicated.filter(is_incoming | (F.col("copies") > 1))
        )
        changes = resolved.unionByName(
            incoming_unique.withColumn("copies", F.lit(0)), allowMissingColumns=True
        )
        superseded = existing_candidates.join(resolved.select(key), key, "left_semi")
        if affected_dates := collect_event_dates(
            changes.select("event_dt").union(superseded.select("event_dt"))
        ):
            unchanged = existing_unique.unionByName(
                existing_candidates.join(resolved.select(key), key, "left_anti")
            )
            merged = changes.select(*existing.columns).unionByName(
                unchanged.filter(event_date_in(affected_dates))
            )
            tables.replace_days(kind.table, merged, affected_dates)
    return changes.filter(is_incoming).select(
        key, (F.col("copies") > 0).alias("was_stored")
    )


def merge_events(root: OutputRoot, warehouse: Warehouse) -> DataFrame:
    """Upsert events, keeping the latest by processing time and preferring the existing row on ties.

    Returns the `action`, 'inserted' or 'updated', for each event upserted from a file.
    """
    latest_first = F.desc_nulls_last("processing_time")
    order_by = [latest_first, all_not_null("file_path"), *nulls_last(*EVENT_TIE_BREAKS)]
    changes = _upsert(root, warehouse, TICK_FILE_KIND, "event_id", order_by)
    return changes.selectExpr(
        "event_id", "if(was_stored, 'updated', 'inserted') AS action"
    )


def merge_alerts(root: OutputRoot, warehouse: Warehouse) -> DataFrame:
    """Upsert alerts, keeping the latest incoming row or, if none, the highest-scoring existing row.

    Returns the `action`, 'inserted' or 'replaced', for each alert upserted from a file.
    """
    latest_first = map(
        F.desc_nulls_last, ["modified_at", "file_path", "line_number", "z_score"]
    )
    changes = _upsert(
        root,
        warehouse,
        ALERT_FILE_KIND,
        "alert_id",
        [*latest_first, *nulls_last(*ALERT_SCHEMA.names)],
    )
    return changes.selectExpr(
        "alert_id", "if(was_stored, 'replaced', 'inserted') AS action"
    )

"""Batch anomaly detection, over stored ticks or end to end from listing responses."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.jobs.ingest import publish_listings
from tickwatch.jobs.load import load_new
from tickwatch.plans.dashboard import DEFAULT_MIN_Z
from tickwatch.plans.detection import build_alert_lines, build_alert_lines_for_day
from tickwatch.schemas import EVENT_SCHEMA, LOADED_ALERT_SCHEMA, conform_to_schema
from tickwatch.session import run_concurrently, materialize_scratch_table
from tickwatch.settings import DEFAULT_RULE, AnomalyRule
from tickwatch.sources.data_files import ALERT_FILE_KIND
from tickwatch.sources.messages import decode_events
from tickwatch.sources.output_root import OutputFolder
from tickwatch.sources.topics import Topic
from tickwatch.sources.warehouse import ALERTS_TABLE, EVENTS_TABLE, Warehouse


def backfill_alert_files(
    events: DataFrame, output: OutputFolder, rule: AnomalyRule = DEFAULT_RULE
) -> None:
    """Compute alerts from stored ticks and append those not yet written for the rule's metric.

    Existing files are left unchanged because they may already have been loaded.
    """
    join_keys = ["alert_id", "column_name_for_val_tracked"]
    existing_keys = output.written_alerts().select(*join_keys).distinct()
    output.add_alerts(
        build_alert_lines(events, rule).join(existing_keys, join_keys, "left_anti")
    )


def rescore_day(
    events: DataFrame, warehouse: Warehouse, day: date, rule: AnomalyRule = DEFAULT_RULE
) -> None:
    """Recompute one day's alerts using `rule` and overwrite that partition of the alerts table."""
    column_mapping = {
        headers[-1]: column for column, headers in ALERT_FILE_KIND.headings.items()
    }
    rescored_alerts = build_alert_lines_for_day(events, day, rule).withColumnsRenamed(
        column_mapping
    )
    with warehouse.transaction() as txn:
        txn.replace_days(
            ALERTS_TABLE, conform_to_schema(rescored_alerts, LOADED_ALERT_SCHEMA), [day]
        )


def process_listings(
    responses: DataFrame,
    topic: Topic,
    output: OutputFolder,
    warehouse: Warehouse,
    rule: AnomalyRule = DEFAULT_RULE,
) -> None:
    """Run the full pipeline: publish, detect, write files and load. `topic` must start empty."""
    publish_listings(responses, topic)
    events = materialize_scratch_table(
        conform_to_schema(decode_events(topic.read()), EVENT_SCHEMA)
    )
    run_concurrently(
        warehouse.spark,
        lambda: output.add_ticks(events),
        lambda: output.add_alerts(build_alert_lines(events, rule)),
    )
    load_new(output, warehouse)


def summarize_coins(
    warehouse: Warehouse, severe_threshold: float = DEFAULT_MIN_Z
) -> DataFrame:
    """Return event counts, total and severe alert counts, and the maximum z-score per coin."""
    event_stats = (
        warehouse.read(EVENTS_TABLE, EVENT_SCHEMA)
        .groupBy("id")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("event_id").alias("distinct_events"),
        )
    )
    alert_stats = (
        warehouse.read(ALERTS_TABLE, LOADED_ALERT_SCHEMA)
        .groupBy("id")
        .agg(
            F.count("*").alias("alerts"),
            F.count_if(F.col("z_score") >= severe_threshold).alias("severe_alerts"),
            F.max("z_score").alias("max_z"),
        )
    )
    return event_stats.join(alert_stats, "id", "left").fillna(
        0, ["alerts", "severe_alerts"]
    )

"""Ingestion queries for listing responses and topic messages."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.jobs import backfill, ingest, load
from tickwatch.plans import feed_health
from tickwatch.queries.workspace import (
    create_output_folder,
    create_topic,
    create_empty_warehouse,
)
from tickwatch.schemas import MESSAGE_SCHEMA, LONG, build_schema
from tickwatch.session import new_scratch_path
from tickwatch.sources.messages import with_quote_fields
from tickwatch.sources.snapshot import Snapshot, ensure_min_partitions

SECOND_DELIVERY = datetime(2025, 3, 27, tzinfo=timezone.utc)


def publish_listing_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one keyed, flattened message per quote and return the messages with parsed fields."""
    topic = create_topic(
        spark, build_schema(MESSAGE_SCHEMA, response_id=LONG, position=LONG)
    )
    ingest.publish_listings(
        ensure_min_partitions(Snapshot(spark, folder).responses), topic
    )
    published = topic.read().selectExpr(
        "response_id", "int(position)", "msg_key", "msg_value"
    )
    return with_quote_fields(published).drop("readable")


def append_listing_csv(
    spark: SparkSession, folder: str, second_batch_start: datetime = SECOND_DELIVERY
) -> DataFrame:
    """Append the listed quotes to a CSV archive in two batches and read the archive back."""
    responses = ensure_min_partitions(Snapshot(spark, folder).responses)
    path = new_scratch_path(spark, "archive")
    is_first_batch = F.col("fetched_at") < second_batch_start
    ingest.archive_listings(responses.filter(is_first_batch), path)
    return ingest.archive_listings(responses.filter(~is_first_batch), path).read()


def listing_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Process the responses end to end, rerun the load and return a per-coin summary."""
    responses = ensure_min_partitions(Snapshot(spark, folder).responses)
    output = create_output_folder(spark)
    warehouse = create_empty_warehouse(spark)
    backfill.process_listings(responses, create_topic(spark), output, warehouse)
    load.load_new(output, warehouse)
    return backfill.summarize_coins(warehouse)


def poll_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the listing service's response outcomes and quote counts per hour."""
    return feed_health.poll_health(
        ensure_min_partitions(Snapshot(spark, folder).responses)
    )


def replay_topic_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the events from the retained topic twice to show that replay is idempotent."""
    messages = ensure_min_partitions(Snapshot(spark, folder).messages)
    warehouse = create_empty_warehouse(spark)
    ingest.rebuild_events(messages, warehouse)
    return ingest.rebuild_events(messages, warehouse)


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Split messages into accepted and quarantined sets and return the quarantine table."""
    warehouse = create_empty_warehouse(spark)
    ingest.quarantine_messages(
        ensure_min_partitions(Snapshot(spark, folder).messages), warehouse
    )
    return warehouse.read(ingest.QUARANTINE_TABLE)


def late_message_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the dropped messages and affected coins for each candidate allowed-lateness setting."""
    return feed_health.profile_lateness(
        ensure_min_partitions(Snapshot(spark, folder).messages)
    )

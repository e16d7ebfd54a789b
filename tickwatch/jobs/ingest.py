"""Ingest listing responses into the topic and the archive, and topic messages into tables."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.times import parse_iso_time
from tickwatch.plans.feed_health import with_reject_reason
from tickwatch.schemas import EVENT_SCHEMA, QUOTE_SCHEMA
from tickwatch.session import materialize_scratch_table
from tickwatch.settings import DEFAULT_LATENESS_POLICY, DEFAULT_METRIC
from tickwatch.sources.csv_folders import CsvFolder
from tickwatch.sources.listings import explode_quotes
from tickwatch.sources.messages import decode_events, with_encoded_message
from tickwatch.sources.topics import Topic
from tickwatch.sources.warehouse import Warehouse

REPLAYED_TABLE = "replayed_events"
ACCEPTED_TABLE = "accepted_messages"
QUARANTINE_TABLE = "rejected_messages"

_MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")
_REPLAYED_EVENT_COLUMNS = (
    *_MESSAGE_ID_COLUMNS,
    *(name for name in EVENT_SCHEMA.names if name != "processing_time"),
)


def publish_listings(responses: DataFrame, topic: Topic) -> None:
    """Publish one keyed message per quote in the listing responses.

    A topic without a broker has a single partition, with offsets derived from `response_id` and
    the quote's `position`. It also retains those two columns if its schema includes them.
    """
    metadata_columns = {
        "received_at": F.col("fetched_at"),
        "msg_partition": F.lit(0),
        "msg_offset": F.expr("shiftleft(response_id, 24) | position"),
    }
    topic.publish(
        with_encoded_message(explode_quotes(responses)).withColumns(metadata_columns)
    )


def archive_listings(responses: DataFrame, path: str) -> CsvFolder:
    """Append the quotes in `responses` to the CSV archive at `path` and return the archive."""
    archive = CsvFolder(responses.sparkSession, path, QUOTE_SCHEMA)
    quotes = explode_quotes(responses)
    archive.append(
        quotes.withColumn("last_updated", parse_iso_time(F.col("last_updated")))
    )
    return archive


def rebuild_events(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the replayed events table with one event per retained message.

    Each event keeps its source partition and offset for lineage.
    """
    events = decode_events(messages).select(*_REPLAYED_EVENT_COLUMNS)
    return warehouse.store(REPLAYED_TABLE, events, by="event_dt")


def quarantine_messages(
    messages: DataFrame,
    warehouse: Warehouse,
    metric: str = DEFAULT_METRIC,
    allowed_lateness: timedelta = DEFAULT_LATENESS_POLICY.lateness,
) -> None:
    """Write valid messages as decoded events, and quarantine the rest raw with a reject reason."""
    validated = materialize_scratch_table(
        with_reject_reason(messages, metric, allowed_lateness).withColumn(
            "msg_value", F.when(F.col("reason").isNotNull(), F.col("msg_value"))
        )
    )
    accepted = validated.filter("reason IS NULL").select(*_REPLAYED_EVENT_COLUMNS)
    rejected = validated.filter("reason IS NOT NULL").select(
        *_MESSAGE_ID_COLUMNS, "received_at", "msg_key", "msg_value", "reason"
    )
    with warehouse.transaction() as txn:
        txn.replace(ACCEPTED_TABLE, accepted, by="event_dt")
        txn.replace(QUARANTINE_TABLE, rejected)

"""Encode and decode quote topic messages, each a flat JSON object keyed by coin symbol."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.columns import evaluate_once, all_not_null
from tickwatch.functions.identity import event_id
from tickwatch.functions.json_fields import json_value, parse_object, wire_schema
from tickwatch.functions.times import parse_iso_time, shift_time, utc_date
from tickwatch.schemas import QUOTE_SCHEMA

ARRIVAL_ORDER = ("received_at", "msg_partition", "msg_offset")


def with_encoded_message(quotes_df: DataFrame) -> DataFrame:
    """Add `msg_key` and `msg_value` to flat quotes. Null fields are included in the JSON."""
    return quotes_df.withColumns(
        {
            "msg_key": F.nullif("symbol", F.lit("")),
            "msg_value": F.to_json(
                F.struct(*QUOTE_SCHEMA.names), {"ignoreNullFields": "false"}
            ),
        }
    )


def with_quote_fields(messages_df: DataFrame) -> DataFrame:
    """Add `readable` and the quote fields from `msg_value`, leaving `last_updated` as a string."""
    quote = F.col("_quote")
    parsed = parse_object(F.col("msg_value"), wire_schema(QUOTE_SCHEMA))
    return messages_df.withColumn("_quote", evaluate_once(parsed)).select(
        *messages_df.columns,
        quote.isNotNull().alias("readable"),
        *(
            json_value(quote[field.name], field.dataType).alias(field.name)
            for field in QUOTE_SCHEMA
        ),
    )


def decode_events(messages_df: DataFrame) -> DataFrame:
    """Add the quote fields, `event_ts`, `event_id` and `event_dt` (null for malformed messages)."""
    return (
        with_quote_fields(messages_df)
        .withColumn("event_ts", evaluate_once(parse_iso_time(F.col("last_updated"))))
        .withColumns({"event_id": event_id(), "event_dt": utc_date("event_ts")})
        .drop("last_updated")
    )


def is_too_late(lateness: timedelta) -> Column:
    """Check whether a decoded message reached the broker over `lateness` after its event time."""
    return shift_time("event_ts", lateness) < F.col("received_at")


def is_valid_event(lateness: timedelta) -> Column:
    """Check whether a decoded message has a coin ID and event time, and is not too late.

    The result depends only on the message, so it is the same in batch, streaming and replay runs.
    """
    return all_not_null("id", "event_ts") & ~is_too_late(lateness)


def decode_valid_events(messages_df: DataFrame, lateness: timedelta) -> DataFrame:
    """Decode the messages and keep only valid events."""
    return decode_events(messages_df).filter(is_valid_event(lateness))

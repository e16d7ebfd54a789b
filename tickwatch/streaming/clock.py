"""Event-time progress tracking, using a watermark that follows the slowest partition.

Spark's built-in watermark follows the maximum event time across all partitions and drops older
rows. A single future-dated quote, or one partition consumed ahead of the others, would then cause
valid quotes to be dropped. The lateness policy gives a safe bound instead: once every partition has
been consumed up to broker time T, no valid quote older than T - lateness can arrive.

This watermark only determines what can be finalized or evicted. It never rejects a message, and it
moves backward if a partition appears that lags further behind.
"""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.times import floor_time, micros
from tickwatch.schemas import QUOTE_METRICS
from tickwatch.settings import LatenessPolicy
from tickwatch.sources.messages import ARRIVAL_ORDER, decode_events, is_valid_event
from tickwatch.sources.topics import END_OF_TIME_MICROS
from tickwatch.sources.warehouse import Transaction


class Watermark(NamedTuple):
    """Event-time progress in epoch microseconds.

    No more events are expected before `horizon`, and everything before `due` should be finalized.
    The two are equal, except that a topic's end marker makes everything due.
    """

    horizon: int
    due: int


def decode_arrivals(
    messages_df: DataFrame, lateness_policy: LatenessPolicy
) -> DataFrame:
    """Decode messages into arrival-order columns, quote fields and an `admitted` flag."""
    is_admitted = is_valid_event(lateness_policy.lateness).alias("admitted")
    return decode_events(messages_df).select(
        *ARRIVAL_ORDER, "id", "event_ts", *QUOTE_METRICS, is_admitted
    )


def advance_watermark(
    batch_df: DataFrame, properties: dict, lateness_policy: LatenessPolicy
) -> Watermark:
    """Record per-partition progress in `properties` and return the stream's watermark.

    `batch_df` is a batch from `decode_arrivals`. A partition is excluded from the watermark once it
    has been idle while the others advanced by more than `lateness_policy.silence`.
    """
    received_micros = F.unix_micros("received_at")
    is_end_marker = received_micros.eqNullSafe(END_OF_TIME_MICROS)
    max_ts_rows = (
        batch_df.groupBy("msg_partition", is_end_marker)
        .agg(F.max(received_micros))
        .collect()
    )
    max_ts_by_partition = {
        str(partition): ts
        for partition, is_marker, ts in max_ts_rows
        if not is_marker and ts is not None
    }

    partition_states = properties.get("partitions", {})
    stream_time = max(
        [
            *max_ts_by_partition.values(),
            *(state["heard"] for state in partition_states.values()),
        ],
        default=0,
    )
    for partition, ts in max_ts_by_partition.items():
        previous_ts = partition_states.get(partition, {"reached": ts})["reached"]
        partition_states[partition] = {
            "reached": max(previous_ts, ts),
            "heard": stream_time,
        }
    properties["partitions"] = active_partitions = {
        partition: state
        for partition, state in partition_states.items()
        if stream_time - state["heard"] <= micros(lateness_policy.silence)
    }
    min_partition_ts = min(
        (state["reached"] for state in active_partitions.values()),
        default=-END_OF_TIME_MICROS,
    )
    horizon = min_partition_ts - micros(
        lateness_policy.lateness + lateness_policy.reorder
    )
    return Watermark(
        horizon, END_OF_TIME_MICROS if any(row[1] for row in max_ts_rows) else horizon
    )


def with_period_end(df: DataFrame, period: timedelta) -> DataFrame:
    """Add `period_end`: the end of the tumbling window of `event_ts`, in epoch microseconds."""
    return df.withColumn(
        "period_end", F.unix_micros(floor_time("event_ts", period)) + micros(period)
    )


def drop_expired_periods(txn: Transaction, table: str, cutoff_micros: int) -> None:
    """Drop the table's `period_end` partitions at or before `cutoff_micros`."""
    txn.drop_partitions(table, lambda period_end: int(period_end) <= cutoff_micros)

"""Streaming tables built from the quote topic: distinct ticks, latest quotes, activity sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwatch.functions.columns import all_not_null
from tickwatch.functions.identity import event_id
from tickwatch.functions.numbers import is_finite
from tickwatch.functions.times import floor_time, shift_time
from tickwatch.schemas import QUOTE_METRICS
from tickwatch.session import materialize_scratch_table
from tickwatch.settings import DEFAULT_LATENESS_POLICY, LatenessPolicy
from tickwatch.sources.messages import ARRIVAL_ORDER, decode_valid_events, decode_events
from tickwatch.sources.warehouse import (
    Transaction,
    Warehouse,
    collect_event_dates,
    event_date_in,
)
from tickwatch.streaming.clock import advance_watermark, decode_arrivals
from tickwatch.streaming.runner import Checkpoint, start_warehouse_sink

DISTINCT_TICKS_TABLE = "distinct_ticks"
LATEST_QUOTES_TABLE = "latest_quotes"
ACTIVITY_SESSIONS_TABLE = "activity_stretches"
OPEN_SESSIONS_TABLE = "open_stretches"

_QUOTE_BUCKETS = 32

# The aggregate function applied to each session column when sessions are merged.
_SESSION_AGGREGATIONS = {"first_ts": "min", "last_ts": "max", "ticks": "sum"}


def start_distinct_ticks(
    messages: DataFrame,
    checkpoint: Checkpoint,
    warehouse: Warehouse,
    policy: LatenessPolicy = DEFAULT_LATENESS_POLICY,
) -> StreamingQuery:
    """Deduplicate events, appending the earliest message for each one immediately.

    There is no separate deduplication state: each batch is checked against the target table,
    reading only the time range that could contain duplicates. If a lagging partition delivers a
    duplicate that arrived earlier than the stored row, it replaces that row.
    """
    arrival = F.struct(*ARRIVAL_ORDER)
    message = F.struct(*ARRIVAL_ORDER, "id", "name", "symbol", *QUOTE_METRICS).alias(
        "message"
    )

    def upsert_earliest(batch: DataFrame, txn: Transaction) -> None:
        deduplicated = (
            batch.groupBy("event_id", "event_ts", "event_dt")
            .agg(F.min("message").alias("first"))
            .select("event_id", "event_ts", "first.*", "event_dt")
        )
        (min_micros,) = batch.agg(F.unix_micros(F.min("event_ts"))).first()
        stored = txn.read(DISTINCT_TICKS_TABLE, deduplicated.schema).filter(
            event_date_in(collect_event_dates(batch))
        )
        recent = stored.filter(
            F.col("event_ts") >= F.timestamp_micros(F.lit(min_micros).cast("long"))
        )
        joined = deduplicated.join(
            recent.select("event_id", arrival.alias("rival")), "event_id", "left"
        )
        upserts = materialize_scratch_table(
            joined.filter(F.isnull("rival") | (arrival < F.col("rival")))
        )
        if dates := collect_event_dates(upserts.filter(all_not_null("rival"))):
            unchanged = stored.filter(event_date_in(dates)).join(
                upserts, "event_id", "left_anti"
            )
            txn.replace_days(DISTINCT_TICKS_TABLE, unchanged, dates)
        txn.append(DISTINCT_TICKS_TABLE, upserts.drop("rival"), by="event_dt")

    events = decode_valid_events(messages, policy.lateness)
    event_messages = events.select("event_id", "event_ts", "event_dt", message)
    return start_warehouse_sink(event_messages, checkpoint, warehouse, upsert_earliest)


def start_latest_quotes(
    messages: DataFrame, checkpoint: Checkpoint, warehouse: Warehouse
) -> StreamingQuery:
    """Maintain one row per coin with all fields of its latest priced quote and its quote count.

    The table is partitioned by a hash bucket of the coin id; a batch rewrites only its own buckets.
    """
    quote_cols = ["event_ts", *ARRIVAL_ORDER, "name", "symbol", *QUOTE_METRICS]
    quotes = (
        decode_events(messages)
        .filter(all_not_null("id", "event_ts") & is_finite("price"))
        .selectExpr(
            "id",
            *quote_cols,
            "1L AS quotes_seen",
            f"pmod(hash(id), {_QUOTE_BUCKETS}) AS bucket",
        )
    )

    def upsert_latest(batch: DataFrame, txn: Transaction) -> None:
        buckets = {row.bucket for row in batch.select("bucket").distinct().collect()}
        stored = txn.read(LATEST_QUOTES_TABLE, batch.schema).filter(
            F.col("bucket").isin(buckets)
        )
        latest = (
            batch.union(stored.select(*batch.columns))
            .groupBy("id", "bucket")
            .agg(
                F.max(F.struct(*quote_cols)).alias("quote"),
                F.sum("quotes_seen").alias("quotes_seen"),
            )
            .select("id", "quote.*", "quotes_seen", "bucket")
        )
        txn.drop_partitions(LATEST_QUOTES_TABLE, lambda bucket: int(bucket) in buckets)
        txn.append(
            LATEST_QUOTES_TABLE, latest.withColumn("event_id", event_id()), by="bucket"
        )

    return start_warehouse_sink(quotes, checkpoint, warehouse, upsert_latest)


def _merge_sessions(sessions: DataFrame, timeout: timedelta) -> DataFrame:
    """Merge each coin's sessions that are separated by a gap of at most `timeout`."""
    agg_exprs = [
        F.expr(f"{func}({name}) AS {name}")
        for name, func in _SESSION_AGGREGATIONS.items()
    ]
    # Sessions starting in the same `timeout` window always merge; pre-aggregate to shrink hot keys.
    pre_aggregated = sessions.groupBy("id", floor_time("first_ts", timeout)).agg(
        *agg_exprs
    )
    gap_micros = F.unix_micros(shift_time("last_ts", timeout)) - F.unix_micros(
        "first_ts"
    )
    window = F.session_window(
        "first_ts", F.make_interval(secs=gap_micros.cast("decimal(18)") / 1_000_000)
    )
    merged = (
        pre_aggregated.groupBy("id", window)
        .agg(*agg_exprs)
        .select("id", *_SESSION_AGGREGATIONS)
    )
    return merged.withColumn("expires_at", shift_time("last_ts", timeout))


def start_activity_sessions(
    messages: DataFrame,
    checkpoint: Checkpoint,
    warehouse: Warehouse,
    timeout: timedelta = timedelta(hours=1),
    policy: LatenessPolicy = DEFAULT_LATENESS_POLICY,
) -> StreamingQuery:
    """Sessionize each coin's ticks on gaps over `timeout`, appending each session once closed."""

    def update_sessions(batch: DataFrame, txn: Transaction) -> None:
        progress = advance_watermark(batch, txn.notes(OPEN_SESSIONS_TABLE), policy)
        new_sessions = batch.filter("admitted").selectExpr(
            "id", "event_ts AS first_ts", "event_ts AS last_ts", "1L AS ticks"
        )
        open_sessions = txn.read(OPEN_SESSIONS_TABLE, new_sessions.schema)
        sessions = materialize_scratch_table(
            _merge_sessions(new_sessions.union(open_sessions), timeout)
        )
        is_closed = F.unix_micros("expires_at") < progress.due
        txn.append(ACTIVITY_SESSIONS_TABLE, sessions.filter(is_closed))
        txn.replace(OPEN_SESSIONS_TABLE, sessions.filter(~is_closed).drop("expires_at"))

    return start_warehouse_sink(
        decode_arrivals(messages, policy), checkpoint, warehouse, update_sessions
    )


def with_timed_out(sessions: DataFrame) -> DataFrame:
    """Add `timed_out`: whether the session expired before the latest tick across all sessions."""
    latest_ts = sessions.agg(F.max("last_ts")).scalar()
    return sessions.withColumn("timed_out", F.col("expires_at") < latest_ts)

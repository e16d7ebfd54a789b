"""Tables derived from the alert stream: daily aggregates, and alerts joined to their ticks."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwatch.functions.times import format_interval, shift_time, utc_date
from tickwatch.plans.dashboard import DEFAULT_FILTER, AlertFilter
from tickwatch.sources.warehouse import (
    Transaction,
    Warehouse,
    collect_event_dates,
    event_date_in,
)
from tickwatch.streaming.runner import Checkpoint, start_warehouse_sink

DAILY_VOLUME_TABLE = "daily_alert_volume"
COIN_VOLUME_TABLE = "daily_alert_volume_by_coin"
ENRICHED_ALERTS_TABLE = "enriched_alerts"

# Columns that the join requires from each stream.
_QUOTE_COLUMNS = ("name", "symbol", "price", "volume_24h")
TICK_COLUMNS = ("event_id", "event_ts", *_QUOTE_COLUMNS)
ALERT_COLUMNS = ("alert_id", "event_id", "id", "event_ts", "z_score")

# Salt the join: an event's duplicates are spread over this many shards, and every alert is
# replicated to all of them.
_JOIN_SHARDS = 8

# Spark's watermark starts at the Unix epoch and drops older rows. Shift the join's event time
# forward so that pre-1970 rows are kept.
_EVENT_TIME_OFFSET = timedelta(days=1_000_000)


def start_alert_volume(
    alerts_df: DataFrame,
    checkpoint: Checkpoint,
    warehouse: Warehouse,
    alert_filter: AlertFilter = DEFAULT_FILTER,
) -> StreamingQuery:
    """Incrementally update the daily alert aggregates, no matter how late an alert arrives.

    Distinct coin counts are not additive, so a second table stores aggregates per date and coin.
    Only the partitions affected by a batch are read from it and overwritten.
    """
    agg_exprs = [
        F.sum("alerts").alias("alerts"),
        F.max("highest_z").alias("highest_z"),
        F.max("latest_ts").alias("latest_ts"),
    ]

    def upsert_batch(batch_df: DataFrame, txn: Transaction) -> None:
        event_dates = collect_event_dates(batch_df)
        is_affected_date = event_date_in(event_dates)
        existing_df = txn.read(COIN_VOLUME_TABLE, batch_df.schema).filter(
            is_affected_date
        )
        coin_volume_df = (
            batch_df.union(existing_df).groupBy("event_dt", "id").agg(*agg_exprs)
        )
        txn.replace_days(COIN_VOLUME_TABLE, coin_volume_df, event_dates)
        updated_df = coin_volume_df.groupBy("event_dt").agg(
            *agg_exprs, F.count("id").alias("coins_flagged")
        )
        unchanged_df = txn.read(DAILY_VOLUME_TABLE, updated_df.schema).filter(
            ~is_affected_date
        )
        txn.replace(DAILY_VOLUME_TABLE, updated_df.union(unchanged_df))

    filtered_df = alert_filter.select(alerts_df.dropna(subset="event_dt")).selectExpr(
        "event_dt",
        "id",
        "1L AS alerts",
        "z_score AS highest_z",
        "event_ts AS latest_ts",
    )
    return start_warehouse_sink(filtered_df, checkpoint, warehouse, upsert_batch)


def _join_by_shard(
    alerts_df: DataFrame, events_df: DataFrame, watermark_delay: timedelta
) -> DataFrame:
    """Left join alerts to each `shard` of the events, with nulls where a shard has no match."""

    def with_watermark(df: DataFrame) -> DataFrame:
        df = df.withColumn("clock", shift_time("event_ts", _EVENT_TIME_OFFSET))
        return df.withWatermark("clock", format_interval(watermark_delay))

    all_shards = F.explode(F.lit(list(range(_JOIN_SHARDS))))
    replicated_alerts_df = with_watermark(alerts_df.select(*ALERT_COLUMNS)).withColumn(
        "shard", all_shards
    )
    salted_events_df = with_watermark(events_df.select(*TICK_COLUMNS)).select(
        # With a null join key, an end marker would be dropped before it advances the watermark.
        F.coalesce("event_id", F.lit("")).alias("event_id"),
        "clock",
        (F.spark_partition_id() % _JOIN_SHARDS).alias("shard"),
        F.lit(True).alias("matched"),
        *_QUOTE_COLUMNS,
    )
    return replicated_alerts_df.join(
        salted_events_df, ["event_id", "clock", "shard"], "left"
    )


def _merge_shard_results(joined_df: DataFrame) -> DataFrame:
    """Return all matched rows, plus the alerts that are unmatched in every shard.

    This relies on all shards emitting an alert's unmatched rows in the same micro-batch.
    """
    unmatched_df = (
        joined_df.filter("matched IS NULL")
        .groupBy(*ALERT_COLUMNS)
        .agg(F.count_distinct("shard").alias("shards"), F.count("*").alias("answers"))
        .filter(F.col("shards") == _JOIN_SHARDS)
        .withColumn("copy", F.expr("explode(sequence(1, answers DIV shards))"))
        .select(*ALERT_COLUMNS, F.lit(False).alias("matched"))
    )
    matched_df = joined_df.filter("matched").select(
        *ALERT_COLUMNS, "matched", *_QUOTE_COLUMNS
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def start_enriched_alerts(
    alerts_df: DataFrame,
    events_df: DataFrame,
    checkpoint: Checkpoint,
    warehouse: Warehouse,
    watermark_delay: timedelta = timedelta(minutes=5),
) -> StreamingQuery:
    """Append each alert joined to its tick, with one row per duplicate of that tick.

    An alert without a tick is appended as unmatched once both watermarks pass it. Either stream may
    run ahead of the other, and each may be out of order by up to `watermark_delay`.
    """

    def append_batch(batch_df: DataFrame, txn: Transaction) -> None:
        enriched_df = _merge_shard_results(batch_df).withColumn(
            "event_dt", utc_date("event_ts")
        )
        txn.append(ENRICHED_ALERTS_TABLE, enriched_df, by="event_dt")

    joined_df = _join_by_shard(alerts_df, events_df, watermark_delay)
    return start_warehouse_sink(joined_df, checkpoint, warehouse, append_batch)

"""The low-latency detector: scores each tick on arrival, against the history received so far."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickwatch.functions.identity import event_id
from tickwatch.functions.times import utc_date
from tickwatch.plans.detection import is_alert
from tickwatch.plans.prompt_detection import score_on_arrival
from tickwatch.settings import (
    DEFAULT_LATENESS_POLICY,
    DEFAULT_RULE,
    LatenessPolicy,
    AnomalyRule,
)
from tickwatch.sources.warehouse import Transaction, Warehouse
from tickwatch.streaming.clock import advance_watermark, decode_arrivals
from tickwatch.streaming.memory import RECENT_POINTS_TABLE, TickHistory
from tickwatch.streaming.runner import Checkpoint, start_warehouse_sink

IMMEDIATE_ALERTS_TABLE = "immediate_alerts"


def ingest_batch(
    batch_df: DataFrame,
    txn: Transaction,
    tick_history: TickHistory,
    lateness_policy: LatenessPolicy,
) -> tuple[DataFrame, DataFrame]:
    """Add a batch of arrivals to the history. Return its admitted events and the prior history."""
    history_df = tick_history.read(txn)
    watermark = advance_watermark(
        batch_df, txn.notes(RECENT_POINTS_TABLE), lateness_policy
    )
    tick_history.update(txn, tick_history.ticks_of(batch_df), watermark.horizon)
    new_events_df = batch_df.filter("admitted").withColumn("event_id", event_id())
    return new_events_df, history_df.withColumn("event_id", event_id())


def start_immediate_alerts(
    messages_df: DataFrame,
    checkpoint: Checkpoint,
    warehouse: Warehouse,
    rule: AnomalyRule = DEFAULT_RULE,
    lateness_policy: LatenessPolicy = DEFAULT_LATENESS_POLICY,
    retained_df: DataFrame | None = None,
) -> StreamingQuery:
    """Append alerts on arrival. Late ticks enter the history but do not revise earlier results.

    The tick history is committed atomically with the alerts. After a restart with a longer window,
    it is backfilled from the topic's retained messages in `retained_df`.
    """
    tick_history = TickHistory(rule.window)
    tick_history.refill(warehouse, retained_df, lateness_policy)

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        alerts_df = score_on_arrival(
            *ingest_batch(batch_df, txn, tick_history, lateness_policy), rule
        ).filter(is_alert(rule))
        dated_alerts_df = alerts_df.withColumn("event_dt", utc_date("event_ts"))
        txn.append(IMMEDIATE_ALERTS_TABLE, dated_alerts_df, by="event_dt")

    return start_warehouse_sink(
        decode_arrivals(messages_df, lateness_policy),
        checkpoint,
        warehouse,
        process_batch,
    )

"""Tick history retained as state by the streaming detectors.

History is stored in a table partitioned by event-time period. Each batch appends to it and drops
whole partitions, so each tick is written once. Unlike keyed state, a table is neither held on the
heap nor processed by a single task, even for a high-volume coin. It stores all metrics and no
scoring results, so it works with any rule.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.times import micros
from tickwatch.schemas import DOUBLE, QUOTE_METRICS, TIME, LONG, build_schema
from tickwatch.settings import LatenessPolicy
from tickwatch.sources.warehouse import Transaction, Warehouse
from tickwatch.streaming.clock import (
    decode_arrivals,
    drop_expired_periods,
    with_period_end,
)

RECENT_POINTS_TABLE = "recent_points"

TICK_STATE_SCHEMA = build_schema(
    id=LONG, event_ts=TIME, **dict.fromkeys(QUOTE_METRICS, DOUBLE), period_end=LONG
)


@dataclass(frozen=True)
class TickHistory:
    """Retains `span` of history before the earliest tick that can still be scored."""

    span: timedelta
    period: timedelta = timedelta(hours=1)

    def ticks_of(self, batch_df: DataFrame) -> DataFrame:
        """Project the admitted rows of a `decode_arrivals` batch to `TICK_STATE_SCHEMA`."""
        return with_period_end(batch_df.filter("admitted"), self.period).select(
            *TICK_STATE_SCHEMA.names
        )

    def read(self, txn: Transaction) -> DataFrame:
        """Read the stored tick history."""
        return txn.read(RECENT_POINTS_TABLE, TICK_STATE_SCHEMA)

    def update(
        self, txn: Transaction, ticks_df: DataFrame, watermark_micros: int
    ) -> None:
        """Append ticks to the history and evict the periods that no future tick can need."""
        cutoff_micros = watermark_micros - micros(self.span)
        drop_expired_periods(txn, RECENT_POINTS_TABLE, cutoff_micros)
        unexpired_df = ticks_df.filter(F.col("period_end") > cutoff_micros)
        txn.append(RECENT_POINTS_TABLE, unexpired_df, by="period_end")
        txn.notes(RECENT_POINTS_TABLE).update(
            forgotten=cutoff_micros, span=micros(self.span)
        )

    def refill(
        self,
        warehouse: Warehouse,
        retained_df: DataFrame | None,
        lateness_policy: LatenessPolicy,
    ) -> None:
        """Backfill evicted ticks from retained messages if an earlier run used a shorter `span`."""
        with warehouse.transaction() as txn:
            properties = txn.notes(RECENT_POINTS_TABLE)
            span_increase = micros(self.span) - properties.get(
                "span", micros(self.span)
            )
            if span_increase <= 0:
                return
            if retained_df is None:
                raise ValueError(
                    "a longer window or timeout needs the topic's retained messages"
                )
            old_cutoff = properties["forgotten"]
            new_cutoff = properties["forgotten"] - span_increase
            max_received_at = F.timestamp_micros(
                F.lit(old_cutoff + micros(lateness_policy.lateness))
            )
            arrivals_df = decode_arrivals(
                retained_df.filter(F.col("received_at") <= max_received_at),
                lateness_policy,
            )
            backfill_df = self.ticks_of(arrivals_df).filter(
                F.col("period_end").between(new_cutoff + 1, old_cutoff)
            )
            txn.append(RECENT_POINTS_TABLE, backfill_df)
            properties.update(forgotten=new_cutoff, span=micros(self.span))

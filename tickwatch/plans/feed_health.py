"""Health metrics for the quote feed: failed polls, rejected messages, latency and gaps."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickwatch.functions.columns import all_not_null
from tickwatch.functions.numbers import is_finite
from tickwatch.functions.times import floor_time, seconds_between, shift_time
from tickwatch.operators.gaps import bucket_with_gaps
from tickwatch.operators.groups import WHOLE_TABLE, Groups
from tickwatch.operators.ordered import (
    exact_percentile,
    with_rolling_columns,
    with_running_aggregates,
    with_sequence,
)
from tickwatch.operators.summaries import highest, total
from tickwatch.plans.detection import ticks
from tickwatch.schemas import QUOTE_SCHEMA, create_combinations_df
from tickwatch.session import checkpoint
from tickwatch.settings import (
    DEFAULT_LATENESS_POLICY,
    DEFAULT_METRIC,
    DEFAULT_RULE,
    POLL_INTERVAL,
    AnomalyRule,
)
from tickwatch.sources.listings import parse_responses, quote_field
from tickwatch.sources.messages import decode_events, is_too_late

_HOUR = timedelta(hours=1)


def poll_health(responses: DataFrame) -> DataFrame:
    """Summarize listing response outcomes and the records in successful responses per UTC hour."""
    outcome = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("error_code") != 0, "failed")
        .when(F.size("data") > 0, "good")
        .otherwise("empty")
    )
    coin_id, price = (
        quote_field(F.col("element"), QUOTE_SCHEMA[name]) for name in ("id", "price")
    )
    records = F.posexplode_outer(F.when(F.col("outcome") == "good", F.col("data")))
    # Count each response once: on its first record, or on its only row if it has no records.
    is_first_row = F.zeroifnull("position") == 0
    return (
        parse_responses(responses)
        .withColumns(
            {"outcome": outcome, "hour_start": floor_time("fetched_at", _HOUR)}
        )
        .select("hour_start", "outcome", records.alias("position", "element"))
        .select("hour_start", "outcome", "position", coin_id, price)
        .groupBy("hour_start")
        .agg(
            F.count_if(is_first_row).alias("responses"),
            *(
                F.count_if(is_first_row & (F.col("outcome") == name)).alias(name)
                for name in ("unreadable", "failed", "empty", "good")
            ),
            F.count("position").alias("records"),
            (F.count("position") - F.count("price")).alias("unpriced_records"),
            F.count_distinct("id").alias("coins"),
        )
    )


def with_reject_reason(
    messages: DataFrame,
    metric: str = DEFAULT_METRIC,
    lateness: timedelta = DEFAULT_LATENESS_POLICY.lateness,
) -> DataFrame:
    """Decode messages and add the first failed validation as `reason`, or null if valid."""
    reason = (
        F.when(~all_not_null("msg_value") | (F.col("msg_value") == ""), "empty")
        .when(~F.col("readable"), "malformed")
        .when(~all_not_null("id"), "no_id")
        .when(~all_not_null("event_ts"), "no_time")
        .when(~is_finite(metric), "no_metric")
        .when(is_too_late(lateness), "too_late")
    )
    return decode_events(messages).withColumn("reason", reason)


def profile_lateness(
    messages: DataFrame, allowed_minutes: Sequence[int] = (5, 15, 60, 180, 360, 1440)
) -> DataFrame:
    """Count the messages that each allowed-lateness setting would drop.

    Lateness is measured against the maximum event time seen before the message arrived.
    """
    events = decode_events(messages).filter(all_not_null("event_ts"))
    # Break arrival-time ties by event time, so simultaneous messages don't make each other late.
    order_cols = ["received_at", "event_ts"]
    arrivals = checkpoint(events.select("id", *order_cols))
    lateness_seconds = seconds_between("event_ts", "front")
    late_counts = F.array(
        *(F.count_if(lateness_seconds > 60 * minutes) for minutes in allowed_minutes)
    )
    counts = (
        with_running_aggregates(
            arrivals, WHOLE_TABLE, order_cols, before={"front": highest("event_ts")}
        )
        .groupBy("id")
        .agg(
            F.count("*").alias("messages"),
            F.map_from_arrays(F.lit(list(allowed_minutes)), late_counts).alias(
                "by_allowance"
            ),
        )
        .select(
            "id", "messages", F.explode("by_allowance").alias("allowed_minutes", "late")
        )
        .groupBy("allowed_minutes")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("late").alias("late_messages"),
            F.count_if(all_not_null("id") & (F.col("late") > 0)).alias(
                "coins_affected"
            ),
        )
    )
    return (
        create_combinations_df(messages.sparkSession, allowed_minutes=allowed_minutes)
        .join(counts, "allowed_minutes", "left")
        .fillna(0)
        .withColumn("late_share", F.try_divide("late_messages", "messages"))
    )


def processing_lag(events: DataFrame) -> DataFrame:
    """Compute exact percentiles of processing lag, in seconds, per UTC hour of processing time."""
    lags = events.filter(all_not_null("event_ts")).select(
        floor_time("processing_time", _HOUR).alias("hour_start"),
        seconds_between("event_ts", "processing_time").alias("lag"),
    )
    # Quotes from the same poll share a few lag values, so sort only the distinct values.
    lag_counts = with_running_aggregates(
        lags.groupBy("hour_start", "lag").count(),
        Groups.measure(lags, "hour_start"),
        order=["lag"],
        after={"slower": total("count")},
        overall={"group_size": total("count")},
    )
    is_slow = F.col("lag") > 3 * _HOUR.total_seconds()
    return (
        lag_counts.withColumn("seq", F.expr("group_size - slower"))
        .groupBy("hour_start")
        .agg(
            F.sum("count").alias("ticks"),
            F.min("lag").alias("min_lag"),
            *(exact_percentile("lag", p).alias(f"p{p}_lag") for p in (50, 95, 99)),
            F.max("lag").alias("max_lag"),
            F.sum(F.col("count") * is_slow.cast("int")).alias("over_three_hours"),
        )
    )


def feed_gaps(
    events: DataFrame,
    poll_interval: timedelta = POLL_INTERVAL,
    window: timedelta = DEFAULT_RULE.window,
) -> DataFrame:
    """Find gaps longer than two poll intervals in each coin's events.

    `history_lost` is true if the gap exceeds the detector's `window`. `outage` is true if no coin
    has events from one poll interval after the gap starts until one interval before it ends.
    """
    valid_events = events.filter(all_not_null("id", "event_ts"))
    gaps = (
        bucket_with_gaps(valid_events, "id", "event_ts", 2 * poll_interval)
        .filter("after_gap")
        .selectExpr("id", "previous_ts AS gap_start", "first_ts AS gap_end")
    )
    event_times = valid_events.selectExpr(
        "event_ts AS at", "event_ts AS heard_at"
    ).distinct()
    timeline = gaps.withColumn("at", shift_time("gap_end", -poll_interval)).unionByName(
        event_times, allowMissingColumns=True
    )
    gap_seconds = seconds_between("gap_start", "gap_end")
    return (
        with_running_aggregates(
            timeline,
            WHOLE_TABLE,
            ["at", "heard_at"],
            {"last_heard": highest("heard_at")},
        )
        .filter(all_not_null("id"))
        .select(
            *gaps.columns,
            gap_seconds.alias("gap_seconds"),
            (gap_seconds > window.total_seconds()).alias("history_lost"),
            (F.col("last_heard") <= shift_time("gap_start", poll_interval)).alias(
                "outage"
            ),
        )
    )


def find_flatline_runs(
    events: DataFrame, rule: AnomalyRule = DEFAULT_RULE
) -> DataFrame:
    """Find each coin's runs of more than `rule.min_points` consecutive quotes with the same value.

    A constant history has zero variance, so the detector misses the change that ends such a run.
    Duplicate quotes are counted once.
    """

    def previous_quote_columns(window_spec: WindowSpec) -> dict[str, Column]:
        return {"previous": F.lag(F.struct(*order_cols)).over(window_spec)}

    points = ticks(events, rule.metric)
    order_cols = ["event_ts", "curr_val"]
    quotes = points.select("id", *order_cols).distinct()
    unchanged = checkpoint(
        with_rolling_columns(
            quotes, Groups.measure(points, "id"), order_cols, 1, previous_quote_columns
        )
        .filter("curr_val = previous.curr_val")
        .withColumnRenamed("seq", "place")
    )
    # Gaps and islands: within a run, row numbers over all and unchanged quotes differ by a constant.
    return (
        with_sequence(unchanged, Groups.measure(unchanged, "id"), ["place"])
        .groupBy("id", F.expr("place - seq AS run"))
        .agg(
            F.min("previous.event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            (F.count("*") + 1).alias("quotes"),
            F.min("curr_val").alias("stuck_value"),
        )
        .filter(F.col("quotes") > rule.min_points)
        .drop("run")
    )

"""Arrival-time detection: score each tick against the part of its window received so far."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.operators.arrival import with_arrival_baseline, with_arrival_history
from tickwatch.plans.detection import (
    TICKS,
    format_alert_lines,
    history_text_columns,
    is_alert,
    score_series,
    ticks,
    with_z_score,
)
from tickwatch.session import materialize_scratch_table
from tickwatch.settings import DEFAULT_RULE, AnomalyRule
from tickwatch.sources.messages import ARRIVAL_ORDER


def score_on_arrival(
    events: DataFrame, prior_events: DataFrame, rule: AnomalyRule = DEFAULT_RULE
) -> DataFrame:
    """Score ticks from decoded messages, assuming `prior_events` arrived before all of them."""
    new_ticks = ticks(events, rule.metric, *ARRIVAL_ORDER)
    prior_ticks = ticks(prior_events, rule.metric)
    baselines = with_arrival_baseline(
        new_ticks, prior_ticks.drop("event_id"), TICKS, ARRIVAL_ORDER, rule.window
    )
    return with_z_score(baselines, "curr_val", rule.min_points)


def build_arrival_alert_lines(
    events: DataFrame, prior_events: DataFrame, rule: AnomalyRule = DEFAULT_RULE
) -> DataFrame:
    """Format the alerts from `score_on_arrival` as alert file lines, including their history."""
    alerts = score_on_arrival(events, prior_events, rule).filter(is_alert(rule))
    all_ticks = ticks(events, rule.metric, *ARRIVAL_ORDER).unionByName(
        ticks(prior_events, rule.metric), allowMissingColumns=True
    )
    alerts_with_history = with_arrival_history(
        alerts, all_ticks, TICKS, ARRIVAL_ORDER, rule.window, history_text_columns()
    )
    return format_alert_lines(alerts_with_history, rule)


def reconcile_alerts(events: DataFrame, rule: AnomalyRule = DEFAULT_RULE) -> DataFrame:
    """Return ticks from decoded messages that alert on arrival or after all late data has arrived.

    `outcome` is 'confirmed' if `prompt_z` and `final_z` both trigger an alert, 'withdrawn' if only
    `prompt_z` does and 'missed' if only `final_z` does.
    """
    events = materialize_scratch_table(
        events.select(*ARRIVAL_ORDER, "id", "event_id", "event_ts", rule.metric)
    )
    tick_cols = ["id", "event_id", "event_ts", "curr_val"]
    score_cols = [
        F.col("z_score").alias("prompt_z"),
        is_alert(rule).alias("was_raised"),
    ]
    arrival_scores = score_on_arrival(events, events.limit(0), rule).select(
        *ARRIVAL_ORDER, *tick_cols, *score_cols
    )
    event_time_series = replace(
        TICKS, tie_breaks=("event_id", "curr_val", *ARRIVAL_ORDER)
    )
    outcome = (
        F.when(F.col("was_raised") & is_alert(rule), "confirmed")
        .when(F.col("was_raised"), "withdrawn")
        .when(is_alert(rule), "missed")
    )
    return (
        score_series(materialize_scratch_table(arrival_scores), event_time_series, rule)
        .withColumns({"final_z": F.col("z_score"), "outcome": outcome})
        .filter("outcome IS NOT NULL")
        .select(
            "msg_partition", "msg_offset", *tick_cols, "prompt_z", "final_z", "outcome"
        )
    )

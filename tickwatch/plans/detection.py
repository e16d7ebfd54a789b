"""Anomaly detection that scores each value against a trailing window of its own series.

Batch and streaming jobs share this module to keep their scoring consistent.
"""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.moments import snap_to_half_step, z_score
from tickwatch.functions.numbers import number_text
from tickwatch.functions.times import time_text, utc_date
from tickwatch.operators.histories import with_history_lists
from tickwatch.operators.series import Series
from tickwatch.operators.trailing import with_baseline, with_indexed_baseline
from tickwatch.settings import DEFAULT_METRIC, DEFAULT_RULE, AnomalyRule

TICKS = Series(
    keys=("id",), time="event_ts", value="curr_val", tie_breaks=("event_id",)
)


def ticks(
    events: DataFrame, metric: str = DEFAULT_METRIC, *extra_cols: Column | str
) -> DataFrame:
    """Return the events that can be scored on `metric`, which is aliased to `curr_val`."""
    metric_values = events.select(
        "id", "event_id", "event_ts", F.col(metric).alias("curr_val"), *extra_cols
    )
    return TICKS.points(metric_values)


def with_z_score(baselines: DataFrame, value_col: str, min_points: int) -> DataFrame:
    """Add `z_score` from `mean` and `std`; null unless `history_size` exceeds `min_points`."""
    has_enough_history = F.col("history_size") > min_points
    score = snap_to_half_step(z_score(value_col, "mean", "std"))
    return baselines.withColumn("z_score", F.when(has_enough_history, score))


def is_alert(rule: AnomalyRule) -> Column:
    """Return a predicate that is true when `z_score` exceeds the rule's threshold."""
    return F.col("z_score") > rule.threshold


def score_series(
    df: DataFrame, series: Series, rule: AnomalyRule = DEFAULT_RULE
) -> DataFrame:
    """Score the points of a keyed series, adding `history_size`, `mean`, `std` and `z_score`."""
    baselines = with_baseline(series.points(df), series, rule.window)
    return with_z_score(baselines, series.value, rule.min_points)


def detect_series_alerts(
    df: DataFrame, key_col: str, time_col: str, tie_break_col: str, rule: AnomalyRule
) -> DataFrame:
    """Detect anomalies in the `rule.metric` column of any DataFrame with a key and a timestamp."""
    series = Series((key_col,), time_col, rule.metric, (tie_break_col,))
    points = df.select(key_col, tie_break_col, time_col, rule.metric)
    return score_series(points, series, rule).filter(is_alert(rule))


def score_ticks(events: DataFrame, rule: AnomalyRule = DEFAULT_RULE) -> DataFrame:
    """Compute the baseline and z-score for every tick."""
    return score_series(ticks(events, rule.metric), TICKS, rule)


def get_eligible_ticks(
    events: DataFrame, rule: AnomalyRule = DEFAULT_RULE
) -> DataFrame:
    """Return the scored ticks that have enough history for a non-null z-score."""
    return score_ticks(events, rule).filter(F.col("z_score").isNotNull())


def explain_ticks(events: DataFrame, rule: AnomalyRule = DEFAULT_RULE) -> DataFrame:
    """Score every tick and add a `status` explaining why it did or did not trigger an alert."""
    status = (
        F.when(F.col("z_score").isNull(), "warming_up")
        .when(F.col("std") == 0, "flat")
        .when(is_alert(rule), "alert")
        .otherwise("normal")
    )
    return score_ticks(events, rule).withColumn("status", status)


def _with_alert_id_and_date(alerts: DataFrame) -> DataFrame:
    return alerts.withColumns(
        {"alert_id": F.col("event_id"), "event_dt": utc_date("event_ts")}
    )


def find_alerts(events: DataFrame, rule: AnomalyRule = DEFAULT_RULE) -> DataFrame:
    """Return the anomalous ticks with their `alert_id` and `event_dt`."""
    return _with_alert_id_and_date(score_ticks(events, rule).filter(is_alert(rule)))


def history_text_columns() -> dict[str, Column]:
    """Return the expressions that serialize a tick for an alert's two history lists."""
    return {
        "past_vals": number_text("curr_val"),
        "past_timestamps": time_text("event_ts"),
    }


def format_alert_lines(alerts: DataFrame, rule: AnomalyRule) -> DataFrame:
    """Add the remaining alert file columns to alerts that already have their history lists."""
    return _with_alert_id_and_date(alerts).withColumn(
        "column_name_for_val_tracked", F.lit(rule.metric)
    )


def build_alert_lines(
    events: DataFrame, rule: AnomalyRule = DEFAULT_RULE, judged: Column | bool = True
) -> DataFrame:
    """Build alert file rows, each with its full history serialized as text.

    Ticks for which `judged` is false contribute to the history but never trigger alerts.
    """
    points = ticks(events, rule.metric, F.lit(judged).alias("judged"))
    baselines = with_indexed_baseline(points, TICKS, rule.window)
    scored = with_z_score(baselines, "curr_val", rule.min_points)
    should_alert = is_alert(rule) & F.col("judged")
    alerts = with_history_lists(
        scored, should_alert, TICKS, rule.window, history_text_columns()
    )
    return format_alert_lines(alerts.drop("judged"), rule)


def build_alert_lines_for_day(
    events: DataFrame, day: date, rule: AnomalyRule = DEFAULT_RULE
) -> DataFrame:
    """Build alert file rows for one UTC day, reading only that day and one lookback window."""
    start = datetime.combine(day, time.min, timezone.utc)
    event_ts = F.col("event_ts")
    events_in_range = events.filter(
        (event_ts >= start - rule.window) & (event_ts < start + timedelta(days=1))
    )
    return build_alert_lines(events_in_range, rule, judged=event_ts >= start)

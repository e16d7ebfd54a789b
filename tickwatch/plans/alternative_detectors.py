"""Detectors whose baselines are more robust to spikes or market moves, or cheaper to maintain."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickwatch.functions.columns import evaluate_once
from tickwatch.functions.moments import (
    EMPTY_MOMENTS,
    ROUNDING_TOLERANCE,
    Moments,
    summarize_moments_local,
    merge_moments_local,
    z_score,
)
from tickwatch.functions.times import floor_time, micros, utc_date
from tickwatch.operators.clipping import sigma_clip
from tickwatch.operators.fading import with_ewma_baseline
from tickwatch.operators.groups import WHOLE_TABLE, Groups
from tickwatch.operators.joins import lookup_join
from tickwatch.operators.ordered import (
    exact_percentile,
    with_rolling_columns,
    with_running_aggregates,
    with_sequence,
)
from tickwatch.operators.recurrence import (
    Baseline,
    Points,
    Recurrence,
    with_recurrent_baseline,
)
from tickwatch.operators.summaries import highest
from tickwatch.plans.detection import TICKS, is_alert, score_series, ticks, with_z_score
from tickwatch.session import materialize_scratch_table
from tickwatch.settings import DEFAULT_METRIC, DEFAULT_RULE, POLL_INTERVAL, AnomalyRule

# Scales median absolute deviation (MAD) to standard deviation for normally distributed data.
_MAD_TO_STD = 1.4826

_TICK_COLUMNS = ("id", "seq", "event_id", "event_ts", "curr_val")


def _median(sorted_values: Column, size: int) -> Column:
    return (sorted_values[(size - 1) // 2] + sorted_values[size // 2]) / 2


def detect_mad_alerts(
    events: DataFrame,
    metric: str = DEFAULT_METRIC,
    size: int = 12,
    threshold: float = 3.5,
) -> DataFrame:
    """Detect anomalies against the median and MAD of the previous `size` ticks."""

    def build_history(window_spec: WindowSpec) -> dict[str, Column]:
        lags = [
            F.lag("curr_val", offset).over(window_spec) for offset in range(1, size + 1)
        ]
        return {"history": F.sort_array(F.array(*lags))}

    points = ticks(events, metric)
    history = F.col("history")
    abs_deviations = F.array(
        *(F.abs(history[i] - F.col("baseline")) for i in range(size))
    )
    return (
        with_rolling_columns(
            points, Groups.measure(points, "id"), TICKS.order, size, build_history
        )
        .filter(F.col("seq") > size)
        .withColumn("baseline", _median(history, size))
        .withColumn("distances", evaluate_once(F.sort_array(abs_deviations)))
        .withColumn("spread", _median(F.col("distances"), size))
        .withColumn(
            "score", z_score("curr_val", "baseline", _MAD_TO_STD * F.col("spread"))
        )
        .filter(F.col("score") > threshold)
        .select(*_TICK_COLUMNS, "baseline", "spread", "score")
    )


def detect_ewma_alerts(
    events: DataFrame, rule: AnomalyRule = DEFAULT_RULE, span: int = 12
) -> DataFrame:
    """Detect anomalies against an exponentially weighted mean and variance with the given `span`.

    A gap longer than the rule's window resets the baseline.
    """
    points = ticks(events, rule.metric)
    baselines = with_ewma_baseline(
        points, TICKS, 2 / (span + 1), rule.window, rule.min_points
    )
    return _alerts(baselines, rule).drop("history_size")


def _make_clean_baseline_recurrence(rule: AnomalyRule) -> Recurrence:
    width = micros(rule.window)
    min_points = rule.min_points
    threshold = rule.threshold + ROUNDING_TOLERANCE

    def compute_baselines(
        points: Points, state: list | None
    ) -> tuple[list[Baseline], list]:
        # The history is a queue of moments per distinct timestamp, so duplicates use no extra
        # memory. It is implemented as two stacks, so eviction never has to subtract a value.
        older, newer, newer_moments = (
            _build_moments_stack(state or []),
            [],
            EMPTY_MOMENTS,
        )
        baselines = []
        for ts_micros, value in points:
            if newer and newer[0][0] < ts_micros - width:
                older, newer, newer_moments = (
                    _build_moments_stack(newer),
                    [],
                    EMPTY_MOMENTS,
                )
            while older and older[-1][0] < ts_micros - width:
                older.pop()
            history = (
                merge_moments_local(older[-1][2], newer_moments)
                if older
                else newer_moments
            )
            size, mean, std = baseline = summarize_moments_local(history)
            baselines.append(baseline)
            if not (
                size > min_points and std > 0 and abs(value - mean) / std > threshold
            ):
                same_ts_moments = (
                    newer.pop()[1]
                    if newer and newer[-1][0] == ts_micros
                    else EMPTY_MOMENTS
                )
                newer.append(
                    (ts_micros, merge_moments_local(same_ts_moments, (1, value, 0.0)))
                )
                newer_moments = merge_moments_local(newer_moments, (1, value, 0.0))
        return baselines, [entry[:2] for entry in reversed(older)] + newer

    return compute_baselines


def _build_moments_stack(
    entries: Sequence[tuple[int, Moments]],
) -> list[tuple[int, Moments, Moments]]:
    """Stack entries oldest on top, each with the cumulative moments of itself and those below."""
    stack, cumulative_moments = [], EMPTY_MOMENTS
    for ts_micros, entry_moments in reversed(entries):
        cumulative_moments = merge_moments_local(entry_moments, cumulative_moments)
        stack.append((ts_micros, entry_moments, cumulative_moments))
    return stack


def detect_clean_baseline_alerts(
    events: DataFrame, rule: AnomalyRule = DEFAULT_RULE
) -> DataFrame:
    """Detect anomalies against a baseline that excludes ticks that previously alerted."""
    points = ticks(events, rule.metric)
    return _alerts(
        with_recurrent_baseline(points, TICKS, _make_clean_baseline_recurrence(rule)),
        rule,
    )


def _alerts(baselines: DataFrame, rule: AnomalyRule) -> DataFrame:
    alerts = with_z_score(baselines, "curr_val", rule.min_points).filter(is_alert(rule))
    return alerts.select(*_TICK_COLUMNS, "history_size", "mean", "std", "z_score")


def market_adjusted_alerts(
    events: DataFrame, rule: AnomalyRule = DEFAULT_RULE, min_coins: int = 3
) -> DataFrame:
    """Detect anomalies in each tick's `excess` over the market, so market-wide moves do not alert.

    The `market_val` of a poll interval is the lower median of its coins' latest values. Intervals
    with fewer than `min_coins` coins forward-fill the last market value, or use 0 if there is none.
    """
    points = ticks(events, rule.metric).withColumn(
        "slot", floor_time("event_ts", POLL_INTERVAL)
    )
    latest_values = points.groupBy("slot", "id").agg(
        F.expr("max(struct(event_ts, curr_val)).curr_val AS latest")
    )
    median = exact_percentile("latest", 50).alias("value")
    medians = (
        with_sequence(latest_values, Groups.measure(points, "slot"), ["latest"])
        .groupBy("slot")
        .agg(F.when(F.count("*") >= min_coins, F.struct("slot", median)).alias("own"))
    )
    preceding_aggs = {"earlier": highest("own")}
    market = with_running_aggregates(
        materialize_scratch_table(medians), WHOLE_TABLE, ["slot"], preceding_aggs
    ).selectExpr("slot", "coalesce(own.value, earlier.value, 0.0D) AS market_val")
    joined = lookup_join(
        points, materialize_scratch_table(market), ["slot"], "inner"
    ).drop("slot")
    adjusted = joined.withColumn("excess", F.expr("curr_val - market_val"))
    return score_series(adjusted, replace(TICKS, value="excess"), rule).filter(
        is_alert(rule)
    )


def compute_clipped_baselines(
    events: DataFrame, metric: str = DEFAULT_METRIC, sigmas: float = 3.0
) -> DataFrame:
    """Compute each coin's mean and standard deviation per UTC day after sigma-clipping outliers."""
    dated_ticks = ticks(events, metric).withColumn("day", utc_date("event_ts"))
    return sigma_clip(dated_ticks, ["id", "day"], "curr_val", sigmas).selectExpr(
        "id", "day", "size AS ticks", "kept", "int(rounds) AS rounds", "mean", "std"
    )

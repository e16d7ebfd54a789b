"""Backtests of the detector on historical data, used to tune its metric, window and threshold."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.times import utc_date
from tickwatch.operators.trailing import with_baselines
from tickwatch.plans.detection import (
    TICKS,
    is_alert,
    get_eligible_ticks,
    score_series,
    ticks,
    with_z_score,
)
from tickwatch.schemas import QUOTE_METRICS, create_combinations_df
from tickwatch.session import checkpoint
from tickwatch.settings import CANDIDATE_THRESHOLDS, DEFAULT_RULE, AnomalyRule

# Limits the relative rank error of percentile_approx to 0.1%.
_SKETCH_ACCURACY = 1_000


def compare_settings(
    events: DataFrame,
    window_minutes: Sequence[int] = (30, 60, 90, 180, 360),
    thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
    rule: AnomalyRule = DEFAULT_RULE,
) -> DataFrame:
    """Count the ticks and coins that each window and threshold combination would have flagged."""
    windows = [timedelta(minutes=minutes) for minutes in window_minutes]
    baselines = with_baselines(ticks(events, rule.metric), TICKS, windows)
    alert_counts = F.array(
        *(F.count_if(F.col("z_score") > threshold) for threshold in thresholds)
    )
    counts = (
        with_z_score(baselines, "curr_val", rule.min_points)
        .groupBy(F.expr("int(window DIV 60000000) AS window_minutes"), "id")
        .agg(
            F.count("z_score").alias("judged"),
            F.map_from_arrays(F.lit(list(thresholds)), alert_counts).alias(
                "by_threshold"
            ),
        )
        .select(
            "window_minutes",
            "judged",
            F.explode("by_threshold").alias("threshold", "flagged"),
        )
        .groupBy("window_minutes", "threshold")
        .agg(
            F.sum("judged").alias("judged"),
            F.sum("flagged").alias("alerts"),
            F.count_if(F.col("flagged") > 0).alias("coins_flagged"),
        )
    )
    param_grid = create_combinations_df(
        events.sparkSession, window_minutes=window_minutes, threshold=thresholds
    )
    return (
        param_grid.join(counts, param_grid.columns, "left")
        .fillna(0)
        .withColumn("alert_rate", F.try_divide("alerts", "judged"))
    )


def compare_metrics(
    events: DataFrame,
    metrics: Sequence[str] = QUOTE_METRICS,
    rule: AnomalyRule = DEFAULT_RULE,
) -> DataFrame:
    """Compute alert statistics per metric, including the events also flagged by `rule.metric`."""
    event_cols = ["id", "event_id", "event_ts"]
    metric_values = events.unpivot(event_cols, list(metrics), "metric_name", "curr_val")
    # One row per metric and coin, plus one for each event that triggered an alert.
    counts = checkpoint(
        score_series(metric_values, replace(TICKS, keys=("metric_name", "id")), rule)
        .groupBy(
            "metric_name",
            "id",
            F.when(is_alert(rule), F.col("event_id")).alias("alerted"),
        )
        .agg(F.count("*").alias("size"), F.count("z_score").alias("verdicts"))
    )
    has_alert = F.col("alerted").isNotNull()
    totals = counts.groupBy("metric_name").agg(
        F.sum("size").alias("ticks"),
        F.sum("verdicts").alias("judged"),
        F.sum(F.when(has_alert, F.col("size"))).alias("alerts"),
        F.count_distinct(F.when(has_alert, F.col("id"))).alias("coins_flagged"),
    )
    overlap_counts = (
        counts.filter(has_alert)
        .groupBy("alerted")
        .agg(F.collect_set("metric_name").alias("metrics"))
        .filter(F.array_contains("metrics", rule.metric))
        .select(F.explode("metrics").alias("metric_name"))
        .groupBy("metric_name")
        .agg(F.count("*").alias("shared_events"))
    )
    return (
        create_combinations_df(events.sparkSession, metric_name=metrics)
        .join(totals, "metric_name", "left")
        .join(overlap_counts, "metric_name", "left")
        .fillna(0)
        .selectExpr(
            *totals.columns, "try_divide(alerts, judged) AS alert_rate", "shared_events"
        )
    )


def estimate_daily_score_percentiles(
    events: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    rule: AnomalyRule = DEFAULT_RULE,
) -> DataFrame:
    """Estimate daily z-score percentiles, which give the threshold for a target alert rate."""
    estimates = F.percentile_approx(
        "z_score", [p / 100 for p in percentiles], _SKETCH_ACCURACY
    )
    return (
        get_eligible_ticks(events, rule)
        .groupBy(utc_date("event_ts").alias("day"))
        .agg(
            F.count("*").alias("judged"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select(
            "day", "judged", F.explode("estimates").alias("percentile", "z_estimate")
        )
        .select("day", "percentile", "judged", "z_estimate")
    )

"""Per-coin alert thresholds that override the global threshold."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.operators.groups import Groups
from tickwatch.operators.joins import lookup_join
from tickwatch.operators.ordered import exact_percentile, with_sequence
from tickwatch.plans.detection import is_alert
from tickwatch.settings import DEFAULT_RULE, AnomalyRule


def fit(
    scored: DataFrame, split: datetime, percentile: int = 99, min_ticks: int = 20
) -> DataFrame:
    """Return the given percentile of training z-scores as `threshold` per coin with enough ticks."""
    training = scored.filter(F.col("event_ts") < split).select("id", "z_score")
    return (
        with_sequence(training, Groups.measure(training, "id"), ["z_score"])
        .filter(F.col("group_size") >= min_ticks)
        .groupBy("id")
        .agg(exact_percentile("z_score", percentile).alias("threshold"))
    )


def with_threshold(
    scored: DataFrame, thresholds: DataFrame, rule: AnomalyRule = DEFAULT_RULE
) -> DataFrame:
    """Add the per-coin `threshold` to each tick, falling back to the rule's threshold."""
    return lookup_join(scored, thresholds, ["id"]).fillna(rule.threshold, ["threshold"])


def evaluate(
    scored: DataFrame,
    thresholds: DataFrame,
    split: datetime,
    rule: AnomalyRule = DEFAULT_RULE,
) -> DataFrame:
    """Count each coin's alerts from `split` onward under its own threshold and under the rule's."""
    is_test = F.col("event_ts") >= split
    return (
        with_threshold(scored, thresholds, rule)
        .groupBy("id")
        .agg(
            F.count_if(~is_test).alias("train_ticks"),
            F.min("threshold").alias("threshold"),
            F.count_if(is_test).alias("test_ticks"),
            F.count_if(is_test & (F.col("z_score") > F.col("threshold"))).alias(
                "test_alerts"
            ),
            F.count_if(is_test & is_alert(rule)).alias("default_alerts"),
        )
    )

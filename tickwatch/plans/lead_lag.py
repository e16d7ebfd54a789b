"""Lead-lag analysis: lagged correlation of one coin with itself and every other coin."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.moments import aggregate_moments
from tickwatch.functions.times import floor_time, micros
from tickwatch.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    lookup_join,
)
from tickwatch.plans.tuning import MAX_LAG
from tickwatch.session import materialize_scratch_table
from tickwatch.settings import POLL_INTERVAL


def _resample_and_standardise(points: DataFrame, interval: timedelta) -> DataFrame:
    """Resample each coin to its last value per `slot`, then centre and scale to unit L2 norm.

    Coins with zero variance are dropped.
    """
    series = materialize_scratch_table(
        points.groupBy(
            "id", F.unix_micros(floor_time("event_ts", interval)).alias("slot")
        ).agg(F.expr("max(struct(event_ts, event_id, curr_val)).curr_val AS value"))
    )
    moments = (
        series.groupBy("id")
        .agg(aggregate_moments("value").alias("whole"))
        .filter("whole.m2 > 0")
    )
    return lookup_join(
        series, broadcast_if_small(materialize_scratch_table(moments)), ["id"], "inner"
    ).selectExpr("id", "slot", "(value - whole.mean) / sqrt(whole.m2) AS value")


def compute_cross_correlation(
    points: DataFrame,
    leader_id: int | None,
    max_lag: int = MAX_LAG,
    interval: timedelta = POLL_INTERVAL,
) -> DataFrame:
    """Compute each coin's `correlation` with the leader's values `lag` time slots earlier.

    `pairs` counts the slots present in both series; gaps are not filled. Each slot is joined once to
    an array of the leader's lagged values, and the products are partially aggregated before the shuffle.
    """
    series = _resample_and_standardise(points, interval)
    leader_lags = materialize_scratch_table(
        series.filter(F.col("id") == F.lit(leader_id))
        .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
        .groupBy(
            (F.col("slot") + F.col("lag").cast("long") * micros(interval)).alias("slot")
        )
        .agg(
            F.collect_list(F.struct("lag", F.col("value").alias("earlier"))).alias(
                "leads"
            )
        )
    )
    return (
        series.join(
            broadcast_if_small(leader_lags, MAX_BROADCAST_ROWS // (max_lag + 1)), "slot"
        )
        .select("id", "value", F.inline("leads"))
        .groupBy("id", "lag")
        .agg(F.count("*").alias("pairs"), F.expr("sum(value * earlier) AS correlation"))
    )

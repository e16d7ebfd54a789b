"""Per-coin AR(1) models that predict each value as a linear function of the previous one."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.times import shift_time
from tickwatch.operators.groups import Groups
from tickwatch.operators.joins import lookup_join
from tickwatch.operators.ordered import with_previous
from tickwatch.plans.detection import TICKS, ticks
from tickwatch.settings import DEFAULT_METRIC, POLL_INTERVAL


def build_lag_pairs(
    events: DataFrame,
    metric: str = DEFAULT_METRIC,
    max_gap: timedelta = 2 * POLL_INTERVAL,
) -> DataFrame:
    """Pair each tick's value `y` with the previous tick's value `x`, if it is within `max_gap`."""
    points = ticks(events, metric)
    return (
        with_previous(
            points, Groups.measure(points, "id"), TICKS.order, "event_ts", "curr_val"
        )
        .filter(F.col("event_ts") <= shift_time("previous_event_ts", max_gap))
        .selectExpr("id", "event_ts", "previous_curr_val AS x", "curr_val AS y")
    )


def fit(pairs: DataFrame, split: datetime, min_pairs: int = 20) -> DataFrame:
    """Fit a least-squares `intercept` and `slope` per coin with enough pairs and non-constant `x`."""
    return (
        pairs.filter(F.col("event_ts") < split)
        .groupBy("id")
        .agg(
            F.count("*").alias("train_pairs"),
            F.regr_intercept("y", "x").alias("intercept"),
            F.regr_slope("y", "x").alias("slope"),
            (F.min("x") < F.max("x")).alias("varies"),
        )
        .filter(F.col("varies") & (F.col("train_pairs") >= min_pairs))
        .drop("varies")
    )


def evaluate(pairs: DataFrame, coefficients: DataFrame, split: datetime) -> DataFrame:
    """Add the test RMSE of each model and of a naive no-change forecast, from `split` onward."""

    def rmse(forecast: str) -> Column:
        return F.sqrt(F.avg((F.col("y") - F.expr(forecast)) ** 2))

    errors = (
        lookup_join(
            pairs.filter(F.col("event_ts") >= split), coefficients, ["id"], "inner"
        )
        .groupBy("id")
        .agg(
            F.count("*").alias("test_pairs"),
            rmse("intercept + slope * x").alias("test_rmse"),
            rmse("x").alias("naive_rmse"),
        )
    )
    return coefficients.join(errors, "id", "left").fillna(0, ["test_pairs"])

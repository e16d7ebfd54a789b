"""Fit a zero-centred Student's t-distribution to each coin's log returns.

The likelihood is a smooth function of the log squared return, so Spark aggregates each coin's
returns into a fine-grained histogram of that value. The histogram has at most a few thousand bins
regardless of input size, and is the only data sent to the task that optimizes the two parameters.
"""

import math
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.numbers import is_positive
from tickwatch.functions.times import shift_time
from tickwatch.operators.groups import Groups
from tickwatch.operators.joins import lookup_join
from tickwatch.operators.ordered import with_previous
from tickwatch.plans.charts import PRICES
from tickwatch.session import materialize_scratch_table
from tickwatch.settings import POLL_INTERVAL

# Replacing a bin's returns by their mean changes the mean log density by less than 0.0004.
_BIN_WIDTH = 0.02

# A grid from 2 to 50 in 5% steps, which gets within 0.0001 of the optimal mean log density.
_DEGREES_OF_FREEDOM = np.geomspace(2, 50, 65)


def compute_log_returns(
    events: DataFrame, max_gap: timedelta = 2 * POLL_INTERVAL
) -> DataFrame:
    """Compute non-zero log returns (`move`) between a coin's consecutive prices within `max_gap`."""
    prices = (
        PRICES.points(events)
        .filter(is_positive("price"))
        .select("id", "event_ts", "price")
    )
    return (
        with_previous(
            prices, Groups.measure(prices, "id"), PRICES.order, "event_ts", "price"
        )
        .filter(F.col("event_ts") <= shift_time("previous_event_ts", max_gap))
        .filter("price != previous_price")
        .selectExpr("id", "ln(price / previous_price) AS move")
    )


def _log_peak_density(dof: float) -> float:
    log_gamma_ratio = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    return log_gamma_ratio - math.log(dof * math.pi) / 2


def _fit_histogram(bins: pa.Table) -> pa.Table:
    """Grid-search the degrees of freedom, optimizing the scale for each, and return the best fit."""
    log_squares = bins["log_square"].to_numpy()
    counts = bins["count"].to_numpy()
    weights = counts / counts.sum()
    dof_grid = _DEGREES_OF_FREEDOM
    squares = np.exp(log_squares)
    # The log-likelihood is concave in the log of the squared scale, so bisection finds its maximum.
    low = np.full_like(dof_grid, log_squares.min())
    high = np.full_like(dof_grid, log_squares.max())
    for _ in range(18):
        mid = (low + high) / 2
        ratios = np.outer(np.exp(-mid) / dof_grid, squares)
        is_increasing = (dof_grid + 1) * ((ratios / (1 + ratios)) @ weights) > 1
        low = np.where(is_increasing, mid, low)
        high = np.where(is_increasing, high, mid)
    log_peaks = np.array([_log_peak_density(dof) for dof in dof_grid]) - mid / 2
    best_idx = np.argmax(log_peaks - (dof_grid + 1) / 2 * (np.log1p(ratios) @ weights))
    return pa.table(
        {
            "id": bins["id"].slice(0, 1),
            "degrees_of_freedom": [dof_grid[best_idx]],
            "scale": [math.exp(mid[best_idx] / 2)],
            "log_peak": [log_peaks[best_idx]],
        }
    )


def fit(returns: DataFrame, min_returns: int = 30) -> DataFrame:
    """Return fitted parameters and their exact `mean_log_density` per coin with enough returns."""
    returns = materialize_scratch_table(returns)
    log_square = 2 * F.log(F.abs("move"))
    fitted_params = materialize_scratch_table(
        returns.groupBy("id", F.floor(log_square / _BIN_WIDTH).alias("bin"))
        .agg(F.avg(log_square).alias("log_square"), F.count("*").alias("count"))
        .groupBy("id")
        .applyInArrow(
            _fit_histogram,
            "id bigint, degrees_of_freedom double, scale double, log_peak double",
        )
    )
    dof = F.col("degrees_of_freedom")
    log_decay = (dof + 1) / 2 * F.log1p((F.col("move") / F.col("scale")) ** 2 / dof)
    return (
        lookup_join(returns, fitted_params, ["id"], "inner")
        .groupBy("id", "degrees_of_freedom", "scale")
        .agg(
            F.count("*").alias("returns"),
            F.avg(F.col("log_peak") - log_decay).alias("mean_log_density"),
        )
        .filter(F.col("returns") >= min_returns)
        .select("id", "returns", "degrees_of_freedom", "scale", "mean_log_density")
    )

"""Exponentially weighted moving average (EWMA) and variance per series.

Both are linear recurrences, which a task solves for a whole series with a few array operations.
A value's weight underflows to zero after a few thousand points, so a hot series can be split into
blocks that overlap by that many points and still be processed in a single pass.
"""

import math
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.times import micros
from tickwatch.operators.groups import Groups
from tickwatch.operators.ordered import split_overlapping_blocks, with_sequence
from tickwatch.operators.series import Series
from tickwatch.schemas import DOUBLE, LONG, build_schema


def _decayed_sums(
    terms: np.ndarray, decay: float, run_offset: np.ndarray
) -> np.ndarray:
    """Solve y[i] = decay * y[i - 1] + terms[i] within each run, using a doubling prefix scan."""
    sums, stride = terms.copy(), 1
    while stride <= run_offset.max() and decay**stride > 0:
        sums[stride:] += np.where(
            run_offset[stride:] >= stride, decay**stride * sums[:-stride], 0
        )
        stride *= 2
    return sums


def _compute_ewma_baselines(
    timestamps: np.ndarray, values: np.ndarray, weight: float, max_gap: int
) -> dict:
    index = np.arange(len(timestamps))
    decay = 1 - weight
    run_offset = index - np.maximum.accumulate(
        index * (np.diff(timestamps, prepend=timestamps[0]) > max_gap)
    )
    # Track deviations from the mean so that a constant series has exactly zero variance.
    deviation = _decayed_sums(
        np.where(run_offset > 0, np.diff(values, prepend=0), 0), decay, run_offset
    )
    variance = _decayed_sums(decay * weight * deviation**2, decay, run_offset)
    return {
        "history_size": run_offset,
        "mean": np.where(
            run_offset > 0, np.roll(values - decay * deviation, 1), values
        ),
        "std": np.where(run_offset > 0, np.roll(np.sqrt(variance), 1), 0.0),
    }


def with_ewma_baseline(
    points: DataFrame,
    series: Series,
    weight: float,
    max_gap: timedelta,
    min_points: int = 0,
) -> DataFrame:
    """Add `seq` and the exponentially weighted `mean` and `std` of the preceding points.

    `weight` is the smoothing factor, i.e. the weight of the most recent point. A gap longer than
    `max_gap` starts a new run. `history_size` counts the earlier points in the run, and is only
    guaranteed to be exact until it exceeds `min_points`.
    """
    if not 0 < weight < 1:
        raise ValueError("the weight must lie between 0 and 1")
    groups = Groups.measure(points, *series.keys)
    lookback = max(min_points + 1, math.ceil(math.log(math.ulp(0), 1 - weight)))
    value_col = series.value
    max_gap_micros = micros(max_gap)

    def append_baselines(table: pa.Table) -> pa.Table:
        table = table.sort_by("seq")
        timestamps = table["_at"].to_numpy()
        values = table[value_col].to_numpy()
        with np.errstate(over="ignore", invalid="ignore"):
            baselines = _compute_ewma_baselines(
                timestamps, values, weight, max_gap_micros
            )
        for name, column in baselines.items():
            table = table.append_column(name, pa.array(column))
        return table

    def apply_ewma(sequenced_df: DataFrame, *extra_keys: str) -> DataFrame:
        df = sequenced_df.withColumn("_at", F.unix_micros(series.time)).drop(
            series.time
        )
        schema = build_schema(df.schema, history_size=LONG, mean=DOUBLE, std=DOUBLE)
        result = df.groupBy(*series.keys, *extra_keys).applyInArrow(
            append_baselines, schema
        )
        return result.withColumn(series.time, F.timestamp_micros("_at")).drop("_at")

    def process_ordinary(subset_df: DataFrame) -> DataFrame:
        return apply_ewma(
            with_sequence(subset_df, Groups(series.keys), series.order).drop(
                "group_size"
            )
        )

    def process_hot(subset_df: DataFrame) -> DataFrame:
        blocks = split_overlapping_blocks(subset_df, groups, series.order, lookback)
        return apply_ewma(blocks, "_block").filter("_own").drop("_block", "_own")

    return groups.route(points, process_ordinary, process_hot)

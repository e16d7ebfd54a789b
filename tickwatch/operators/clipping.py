"""Sigma clipping: iteratively remove each group's outliers until none remain."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.moments import (
    ROUNDING_TOLERANCE,
    summarize_moments,
    aggregate_moments,
)
from tickwatch.operators.groups import Groups
from tickwatch.operators.joins import lookup_join
from tickwatch.schemas import DOUBLE, LONG, build_schema
from tickwatch.session import checkpoint


def _clip_arrays(
    values: np.ndarray, sizes: np.ndarray, sigmas: float
) -> dict[str, np.ndarray]:
    """Run vectorized sigma clipping on groups stored contiguously in `values`."""
    counts, rounds = sizes, np.zeros_like(sizes)
    while True:
        starts = np.cumsum(counts) - counts
        # Shift by each group's first value so that constant groups have exactly zero variance.
        offsets = values - values[starts].repeat(counts)
        mean_offset = np.add.reduceat(offsets, starts) / counts
        squared_deviations = (offsets - mean_offset.repeat(counts)) ** 2
        variance = np.add.reduceat(squared_deviations, starts) / counts
        outliers = squared_deviations > sigmas**2 * variance.repeat(counts)
        if not outliers.any():
            mean = values[starts] + mean_offset
            std = np.sqrt(variance)
            return {
                "size": sizes,
                "kept": counts,
                "rounds": rounds,
                "mean": mean,
                "std": std,
            }
        num_removed = np.add.reduceat(outliers, starts, dtype=sizes.dtype)
        values = values[~outliers]
        counts = counts - num_removed
        rounds = rounds + (num_removed > 0)


def _clip_in_task(
    df: DataFrame, keys: list[str], value_col: str, sigmas: float
) -> DataFrame:
    """Clip ordinary-sized groups in memory, running all rounds after a single shuffle."""

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch[value_col].value_lengths().cast(pa.int64()).to_numpy()
            stats = _clip_arrays(batch[value_col].flatten().to_numpy(), sizes, sigmas)
            yield pa.record_batch({name: batch[name] for name in keys} | stats)

    key_schema = df.select(*keys).schema
    schema = build_schema(
        key_schema, size=LONG, kept=LONG, rounds=LONG, mean=DOUBLE, std=DOUBLE
    )
    return (
        df.groupBy(*keys)
        .agg(F.collect_list(value_col).alias(value_col))
        .mapInArrow(clip_batches, schema)
    )


def _clip_by_aggregation(
    df: DataFrame, keys: list[str], value_col: str, sigmas: float
) -> DataFrame:
    """Clip with one aggregation per round.

    The retained values always form a range, so each round tracks bounds instead of individual rows.
    """

    def compute_stats(retained_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        return (
            retained_df.groupBy(*keys, *passthrough_cols)
            .agg(aggregate_moments(value_col), F.min(value_col), F.max(value_col))
            .toDF(*keys, *passthrough_cols, "_moments", "_low", "_high")
            .select("*", summarize_moments(F.col("_moments"), "kept"))
            .drop("_moments")
        )

    def is_outlier(column: str) -> Column:
        return F.abs(F.col(column) - F.col("mean")) > sigmas * F.col("std")

    df = checkpoint(df)
    has_outliers = is_outlier("_low") | is_outlier("_high")
    state = checkpoint(
        compute_stats(df).withColumns({"size": F.col("kept"), "rounds": F.lit(0)})
    )
    while not state.filter(has_outliers).isEmpty():
        # Safe to broadcast: one row per hot group, and `Groups` bounds the number of hot groups.
        bounds_df = F.broadcast(
            state.filter(has_outliers).withColumn("rounds", F.col("rounds") + 1)
        )
        retained_df = lookup_join(df, bounds_df, keys, "inner").filter(
            F.col(value_col).between(F.col("_low"), F.col("_high"))
            & ~is_outlier(value_col)
        )
        state = checkpoint(
            state.filter(~has_outliers).unionByName(
                compute_stats(retained_df, "size", "rounds")
            )
        )
    return state.drop("_low", "_high")


def sigma_clip(
    df: DataFrame, keys: list[str], value_col: str, sigmas: float
) -> DataFrame:
    """Return each group's `size`, the number of values `kept`, and their `mean` and population `std`.

    Each round removes all values more than `sigmas` standard deviations from the mean of the
    remaining values. `rounds` counts the rounds that removed a value. All values must be finite.
    """
    if sigmas <= 1:
        raise ValueError("sigmas must be above 1, or a round could remove every value")
    df = df.select(*keys, value_col)
    threshold = sigmas + ROUNDING_TOLERANCE
    return Groups.measure(df, *keys).route(
        df,
        ordinary=lambda subset_df: _clip_in_task(subset_df, keys, value_col, threshold),
        hot=lambda subset_df: _clip_by_aggregation(
            subset_df, keys, value_col, threshold
        ),
    )

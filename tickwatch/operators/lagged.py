"""Sums of lagged products for computing autocorrelations.

A window would need one column per lag. Instead, a task correlates a whole series with itself in one
NumPy call. A hot series is split into overlapping blocks whose partial sums are then added.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.moments import aggregate_moments
from tickwatch.operators.groups import Groups
from tickwatch.operators.joins import lookup_join
from tickwatch.operators.ordered import split_overlapping_blocks
from tickwatch.operators.series import Series
from tickwatch.schemas import DOUBLE, LONG, build_schema


def _sum_block_products(
    key_table: pa.Table, centred: np.ndarray, in_block: np.ndarray, max_lag: int
) -> pa.Table:
    """Return one row per lag, summing over the pairs whose later point is flagged by `in_block`."""
    products = np.correlate(np.pad(centred * in_block, (0, max_lag)), centred, "valid")
    lags = np.arange(max_lag + 1)
    key_arrays = key_table.take(np.zeros_like(lags)).columns
    columns = [*key_arrays, lags, np.full_like(lags, in_block.sum()), products]
    return pa.table(columns, [*key_table.column_names, "lag", "size", "products"])


def sum_lagged_products(points: DataFrame, series: Series, max_lag: int) -> DataFrame:
    """Return the series `size` and sum of `products` per series and `lag` from 0 to `max_lag`.

    Each product multiplies two values `lag` points apart, both centred on the whole series' mean.
    """
    keys, value_col = list(series.keys), series.value
    groups = Groups.measure(points, *keys)
    schema = build_schema(
        points.select(*keys).schema, lag=LONG, size=LONG, products=DOUBLE
    )
    order = [(name, "ascending") for name in series.order]

    def aggregate_series(table: pa.Table) -> pa.Table:
        values = table.sort_by(order)[value_col].to_numpy()
        # Shift by the first value so that a constant series is centred to exactly zero.
        offsets = values - values[0]
        return _sum_block_products(
            table.select(keys), offsets - offsets.mean(), np.ones(len(table)), max_lag
        )

    def aggregate_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("seq")
        return _sum_block_products(
            table.select(keys),
            table[value_col].to_numpy(),
            table["_own"].to_numpy(),
            max_lag,
        )

    def process_ordinary(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*keys).applyInArrow(aggregate_series, schema)

    def process_hot(subset_df: DataFrame) -> DataFrame:
        # Safe to broadcast: one row per hot series, and `Groups` bounds the number of hot series.
        means = F.broadcast(
            subset_df.groupBy(*keys).agg(
                aggregate_moments(value_col)["mean"].alias("_mean")
            )
        )
        return (
            lookup_join(
                split_overlapping_blocks(subset_df, groups, series.order, max_lag),
                means,
                keys,
            )
            .select(
                *keys,
                "_block",
                "_own",
                "seq",
                (F.col(value_col) - F.col("_mean")).alias(value_col)
            )
            .groupBy("_block", *keys)
            .applyInArrow(aggregate_block, schema)
            .groupBy(*keys, "lag")
            .agg(F.sum("size").alias("size"), F.sum("products").alias("products"))
        )

    return groups.route(points, process_ordinary, process_hot)

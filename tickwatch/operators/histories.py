"""History lists for selected points, over windows of any size.

Each period's points are packed into fixed-size chunks. A history spans the end of one period and
the start of the next, so the chunks it needs follow from the point's position. The chunks of a hot
period are distributed across tasks, and no row grows beyond one chunk or one output history.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.history_lists import format_list, join_items, slice_items
from tickwatch.functions.times import micros
from tickwatch.operators.series import Series
from tickwatch.operators.trailing import POSITION_COLUMNS
from tickwatch.session import checkpoint


def _build_chunk_ranges(
    chunks: DataFrame, series: Series, window: timedelta, chunk_size: int
) -> DataFrame:
    """Return one row per selected `_point` and required chunk, with offsets `_from` and `_to`."""
    ranges_sql = f"""stack(2,
        _period - {micros(window)},
        _point._previous_size + _point._place - _point.history_size, _point._previous_size,
        _period,
        0L, _point._place
    ) AS (_period, _from, _to)"""
    return (
        chunks.select(*series.keys, "_period", F.explode("_chosen").alias("_point"))
        .select(*series.keys, "_point", F.expr(ranges_sql))
        .withColumn(
            "_chunk",
            F.expr(f"explode(sequence(_from DIV {chunk_size}, _to DIV {chunk_size}))"),
        )
        .withColumn("_from", F.expr(f"greatest(_from - _chunk * {chunk_size}, 0)"))
        .withColumn("_to", F.expr(f"least(_to - _chunk * {chunk_size}, {chunk_size})"))
    )


def with_history_lists(
    indexed_df: DataFrame,
    condition: Column,
    series: Series,
    window: timedelta,
    text_cols: Mapping[str, Column],
    chunk_size: int = 512,
) -> DataFrame:
    """Return the rows matching `condition`, with one history list per entry in `text_cols`.

    `indexed_df` is the output of `with_indexed_baseline`. Each point's text values are computed
    once, regardless of how many histories include it.
    """
    chunk_keys = ["_period", "_chunk", *series.keys]
    item = F.struct("_place", *(text.alias(name) for name, text in text_cols.items()))
    chunks = checkpoint(
        indexed_df.withColumn("_chunk", F.expr(f"_place DIV {chunk_size}"))
        .withColumns(
            {"_item": item, "_point": F.when(condition, F.struct(*indexed_df.columns))}
        )
        .groupBy(*chunk_keys)
        .agg(
            F.sort_array(F.collect_list("_item")).alias("_items"),
            F.collect_list("_point").alias("_chosen"),
        )
        .select(
            *chunk_keys,
            "_chosen",
            *(join_items(f"_items.{name}").alias(name) for name in text_cols),
        )
    )
    start, end = F.col("_from"), F.col("_to")
    sliced_cols = (slice_items(name, start, end).alias(name) for name in text_cols)
    segment = F.when(
        end - start == chunk_size, F.struct("_period", "_chunk", *text_cols)
    ).when(end > start, F.struct("_period", "_chunk", *sliced_cols))
    return (
        _build_chunk_ranges(chunks, series, window, chunk_size)
        .join(chunks.drop("_chosen"), chunk_keys)
        .groupBy("_point._period", "_point._place", *series.keys)
        .agg(
            F.first("_point").alias("_point"),
            F.sort_array(F.collect_list(segment)).alias("_shares"),
        )
        .select(
            "_point.*",
            *(format_list(f"_shares.{name}").alias(name) for name in text_cols),
        )
        .drop(*POSITION_COLUMNS)
    )

"""Exact window operations over ordered groups of any size.

Ordinary groups use a plain window with one shuffle. Hot groups are range-partitioned, each
partition is windowed in its own task, and one summary row per group and partition supplies the
contribution of the other partitions. The number of summary rows is at most the number of shuffle
partitions plus the number of hot groups, so they can be windowed together and broadcast.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwatch.functions.columns import ColumnOrName
from tickwatch.operators.groups import Groups
from tickwatch.operators.joins import lookup_join
from tickwatch.operators.summaries import Summary, total
from tickwatch.session import checkpoint

# Block size as a multiple of the lookback: balances tasks while duplicating under 1% of rows.
_REACHES_PER_BLOCK = 128


def _range_partition(
    df: DataFrame, groups: Groups, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort, adding the partition ID `_piece` and a `_row` counter within it."""
    # The input partition ID is the last range key, so even large runs of ties are distributed.
    # Range bounds are sampled, so checkpoint to give all consumers the same partitioning.
    return checkpoint(
        df.withColumn("_piece", F.spark_partition_id())
        .repartitionByRange(*groups.partitioning(*groups.keys, *order, "_piece"))
        .sortWithinPartitions(*groups.keys, *order)
        .withColumns(
            {"_piece": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def _preceding_window(keys: Sequence[str], order: Sequence[ColumnOrName]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _following_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    # Spark evaluates UNBOUNDED PRECEDING frames incrementally but recomputes UNBOUNDED FOLLOWING
    # frames for every row, so use a preceding frame over the reversed order.
    return _preceding_window(keys, [F.desc(name) for name in order])


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_sequence(
    df: DataFrame, groups: Groups, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add `seq`, the 1-based row number within each group, and `group_size`.

    For `WHOLE_TABLE`, the result is also globally sorted by `order` across partitions.
    """
    keys = groups.keys
    group_window = Window.partitionBy(*keys)

    def process_ordinary(subset_df: DataFrame) -> DataFrame:
        window = group_window.orderBy(*order)
        seq = F.row_number().over(window).cast("bigint")
        return subset_df.withColumns(
            {"seq": seq, "group_size": F.count("*").over(_unbounded_window(window))}
        )

    def process_hot(subset_df: DataFrame) -> DataFrame:
        partitioned_df = _range_partition(subset_df, groups, order)
        partition_sizes = partitioned_df.groupBy(*keys, "_piece").agg(
            F.count("*").alias("_rows"), F.min("_row").alias("_first_row")
        )
        rows_before = total("_rows").of_rows(_preceding_window(keys, ["_piece"]))
        offsets = partition_sizes.select(
            *keys,
            "_piece",
            (rows_before - F.col("_first_row") + 1).alias("_offset"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
        return lookup_join(
            partitioned_df, F.broadcast(offsets), [*keys, "_piece"]
        ).select(
            *subset_df.columns,
            (F.col("_row") + F.col("_offset")).alias("seq"),
            "group_size",
        )

    return groups.route(df, process_ordinary, process_hot)


def with_running_aggregates(
    df: DataFrame,
    groups: Groups,
    order: Sequence[str],
    before: Mapping[str, Summary] | None = None,
    after: Mapping[str, Summary] | None = None,
    overall: Mapping[str, Summary] | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Add aggregates over the group's rows strictly `before` each row, `after` it, and `overall`.

    The `keep` filter runs once `after` and `overall` are computed but ahead of `before`, so the
    rows it drops must not affect the `before` aggregates.
    """
    keys, before, after, overall = groups.keys, before or {}, after or {}, overall or {}
    running_aggs = {**before, **after}

    def apply_windows(subset_df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        def build_columns(
            frame: WindowSpec, summaries: Mapping[str, Summary]
        ) -> dict[str, Column]:
            return {name: summary.of_rows(frame) for name, summary in summaries.items()}

        # Lead with a hash: Spark sorts fastest when the first column distinguishes most groups.
        window_keys = ["_group", *partition_keys]
        following = _following_window(window_keys, order)
        subset_df = subset_df.withColumn("_group", F.xxhash64(*partition_keys))
        subset_df = subset_df.withColumns(
            build_columns(following, after)
            | build_columns(_unbounded_window(following), overall)
        )
        subset_df = subset_df if keep is None else subset_df.filter(keep)
        return subset_df.withColumns(
            build_columns(_preceding_window(window_keys, order), before)
        ).drop("_group")

    def process_ordinary(subset_df: DataFrame) -> DataFrame:
        subset_df = (
            subset_df
            if groups.colocated
            else subset_df.repartition(*groups.partitioning(*keys))
        )
        return apply_windows(subset_df, keys)

    def process_hot(subset_df: DataFrame) -> DataFrame:
        partition_keys = [*keys, "_piece"]
        partitioned_df = _range_partition(subset_df, groups, order)
        partial_aggs = partitioned_df.groupBy(*partition_keys).agg(
            *(
                summary.of_group.alias(name)
                for name, summary in {**running_aggs, **overall}.items()
            )
        )
        preceding = _preceding_window(keys, ["_piece"])
        following = _following_window(keys, ["_piece"])
        carry_cols = [
            summary.of_summaries(F.col(name), frame).alias(name)
            for summaries, frame in (
                (before, preceding),
                (after, following),
                (overall, _unbounded_window(following)),
            )
            for name, summary in summaries.items()
        ]
        carry_df = partial_aggs.select(
            *partition_keys, F.struct(*carry_cols).alias("_carried")
        )
        if groups.tasks is None:
            shuffled_df = partitioned_df.repartition(*partition_keys)
        else:
            # Each range partition fills a task; hash partitioning would send several to one task.
            shuffled_df = partitioned_df.repartitionById(groups.tasks, "_piece")
        return lookup_join(
            apply_windows(shuffled_df, partition_keys),
            F.broadcast(carry_df),
            partition_keys,
        ).select(
            *subset_df.columns,
            *(
                summary.merge(F.col("_carried")[name], F.col(name)).alias(name)
                for name, summary in running_aggs.items()
            ),
            *(f"_carried.{name}" for name in overall),
        )

    return groups.route(df, process_ordinary, process_hot)


def split_overlapping_blocks(
    hot_df: DataFrame, groups: Groups, order: Sequence[ColumnOrName], lookback: int
) -> DataFrame:
    """Split hot groups into consecutive blocks, adding each row's `seq` and `_block`.

    Each block also includes copies of the preceding `lookback` rows, with `_own` set to false.
    """
    block_size = max(min(groups.max_rows, _REACHES_PER_BLOCK * lookback), lookback, 1)
    primary_block = F.expr(f"seq DIV {block_size}")
    last_block = F.expr(f"(seq + {lookback}) DIV {block_size}")
    return (
        with_sequence(hot_df, groups.all_hot(), order)
        .withColumn("_block", F.explode(F.sequence(primary_block, last_block)))
        .withColumn("_own", F.col("_block") == primary_block)
        .drop("group_size")
    )


def with_rolling_columns(
    df: DataFrame,
    groups: Groups,
    order: Sequence[ColumnOrName],
    lookback: int,
    *steps: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add `seq` and window columns that depend on at most `lookback` preceding rows in total.

    Each step receives the ordered window, defines its own frames, and may use earlier steps' columns.
    """

    def apply_steps(subset_df: DataFrame, window: WindowSpec) -> DataFrame:
        for step in steps:
            subset_df = subset_df.withColumns(step(window))
        return subset_df

    def process_ordinary(subset_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*groups.keys).orderBy(*order)
        return apply_steps(subset_df, window).withColumn(
            "seq", F.row_number().over(window).cast("bigint")
        )

    def process_hot(subset_df: DataFrame) -> DataFrame:
        blocks = split_overlapping_blocks(subset_df, groups, order, lookback)
        window = Window.partitionBy("_block", *groups.keys).orderBy("seq")
        return apply_steps(blocks, window).filter("_own").drop("_block", "_own")

    return groups.route(df, process_ordinary, process_hot)


def with_previous(
    df: DataFrame, groups: Groups, order: Sequence[ColumnOrName], *columns: str
) -> DataFrame:
    """Add `previous_<column>`: the value in the group's previous row, or null for the first row."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {f"previous_{name}": F.lag(name).over(window) for name in columns}

    return with_rolling_columns(df, groups, order, 1, build_lag_columns).drop("seq")


def with_rank(
    df: DataFrame, groups: Groups, value: Column, output_col: str
) -> DataFrame:
    """Add `output_col`: 1 plus the number of rows in the group with a smaller non-null `value`."""
    keys = groups.keys

    def rank_within_partitions(
        subset_df: DataFrame, partition_keys: Sequence[str] = keys
    ) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy("_ranked")
        return subset_df.withColumn(output_col, F.rank().over(window).cast("bigint"))

    def rank_across_partitions(subset_df: DataFrame) -> DataFrame:
        partition_keys = [*keys, "_piece"]
        partitioned_df = _range_partition(subset_df, groups, ["_ranked"])
        # Ties span partitions only when a partition's minimum is an earlier partition's maximum.
        partition_stats = (
            partitioned_df.groupBy(*partition_keys, "_ranked")
            .count()
            .groupBy(*partition_keys)
            .agg(
                F.sum("count").alias("_rows"),
                F.max(F.struct("_ranked", "count")).alias("_largest"),
            )
        )
        preceding = _preceding_window(keys, ["_piece"])
        max_value_start = F.expr(
            "struct(_largest._ranked, _largest.count - _rows - _before AS back)"
        )
        offsets = (
            partition_stats.withColumn("_before", total("_rows").of_rows(preceding))
            .withColumn("_open", F.max(max_value_start).over(preceding))
            .select(*partition_keys, "_before", "_open")
        )
        rank = F.expr(
            f"if(_ranked = _open._ranked, 1 - _open.back, _before + {output_col}) AS {output_col}"
        )
        ranked_df = lookup_join(
            rank_within_partitions(partitioned_df, partition_keys),
            F.broadcast(offsets),
            partition_keys,
        )
        return ranked_df.select(*subset_df.columns, rank)

    return groups.route(
        df.withColumn("_ranked", value), rank_within_partitions, rank_across_partitions
    ).drop("_ranked")


def exact_percentile(value_col: str, percent: int) -> Column:
    """Aggregate to the smallest value with at least `percent` percent of the group at or below it.

    Requires the `seq` and `group_size` columns from `with_sequence`, ordered by `value_col`.
    """
    return F.min(
        F.when(F.col("seq") * 100 >= F.col("group_size") * percent, F.col(value_col))
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by `keys`, keeping each group's first row in `order` with all its columns.

    Spark selects the first row per key in each input partition before the shuffle, so a hot key
    shuffles one row per partition and needs no splitting.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def first_rows(df: DataFrame, order: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the first `limit` rows in `order`, with their 1-based `position`."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(position.alias("position"), "*")


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(name) for name in columns]

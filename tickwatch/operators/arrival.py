"""Point-in-time baselines over a trailing event-time window, limited to rows that arrived earlier.

A *run* is a sequence of arrivals with non-decreasing event times. Within a run, arrival order and
event-time order agree, so a standard trailing window is correct. Earlier runs are added in blocks
of 1, 2, 4, ... runs, following the bits of the run index as in a Fenwick tree. An in-order period
takes one pass and the worst case a logarithmic number of passes, with no pairwise join of points.

A non-skewed period is shuffled once, and all of these steps run within a single task.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.history_lists import format_list, join_items
from tickwatch.functions.moments import summarize_moments, merge_moments_array
from tickwatch.functions.times import micros, shift_time
from tickwatch.operators.groups import Groups
from tickwatch.operators.ordered import with_previous, with_running_aggregates
from tickwatch.operators.series import Series
from tickwatch.operators.summaries import total
from tickwatch.operators.trailing import replicate_to_next_period, with_window_moments
from tickwatch.session import checkpoint, materialize_scratch_table

# Rows are replicated once per block level, so the per-task limit is lower than for a plain window.
_TASK_ROWS = 200_000

# Histories are collected per time segment. Segments above the point limit are split into slices.
_WINDOWS_PER_SEGMENT = 4
_MAX_STRETCH_POINTS = 5_000
_SLICES_PER_WINDOW = 12


def _with_runs(
    replicated: DataFrame, periods: Groups, series: Series, arrival_cols: Sequence[str]
) -> DataFrame:
    """Add `_run`, numbered from 0 within each period, and the period's `_last_run`."""
    order_cols = [*arrival_cols, series.time]
    is_out_of_order = F.col(series.time) < F.col(f"previous_{series.time}")
    flagged = with_previous(replicated, periods, order_cols, series.time).withColumn(
        "_break", F.when(is_out_of_order, 1).otherwise(0)
    )
    break_count = total("_break")
    counted = with_running_aggregates(
        flagged, periods, order_cols, {"_earlier": break_count}, {"_later": break_count}
    )
    return counted.selectExpr(
        *replicated.columns,
        "_earlier + _break AS _run",
        "_earlier + _break + _later AS _last_run",
    )


def _explode_block_levels(runs: DataFrame) -> DataFrame:
    """Explode each row into one per `_level`, adding its `_block` and a `_second_half` flag.

    At level 0 a block is one run. At higher levels, a block's first half is history for its second.
    """
    bit_length = F.expr("if(_last_run = 0, 0, length(bin(_last_run)))")
    return (
        runs.withColumn("_level", F.explode(F.sequence(F.lit(0), bit_length)))
        .withColumn("_block", F.expr("shiftright(_run, _level)"))
        .withColumn("_second_half", F.expr("bit_get(2 * _run, _level) = 1"))
        .filter("NOT (_second_half AND _echo)")
    )


def with_arrival_baseline(
    points: DataFrame,
    history: DataFrame,
    series: Series,
    arrival_cols: Sequence[str],
    window: timedelta,
) -> DataFrame:
    """Add `history_size`, `mean` and `std` to each point, computed over earlier arrivals.

    Only rows in the trailing `window` up to the point's event time are included. `arrival_cols`
    order and uniquely identify the points. `history` holds the keys, times and values that arrived
    before any row in `points`.
    """
    period_keys = (*series.keys, "_period")
    block_keys = (*period_keys, "_level", "_block")
    new_points, old_points = (
        replicate_to_next_period(df, series, F.lit(micros(window)))
        for df in (points, history)
    )
    relevant_history = old_points.join(
        new_points.filter("NOT _echo").select(*period_keys).distinct(),
        [*period_keys],
        "left_semi",
    )
    required_cols = (*series.keys, series.time, series.value, *arrival_cols)
    payload_cols = [name for name in points.columns if name not in required_cols]
    new_points = new_points.withColumns(
        {name: F.expr(f"if(_echo, NULL, `{name}`)") for name in payload_cols}
    )
    replicated = new_points.unionByName(relevant_history, allowMissingColumns=True)
    periods = Groups.measure(replicated, *period_keys, task_rows=_TASK_ROWS)

    def compute_baselines(blocks: DataFrame, groups: Groups) -> DataFrame:
        value = F.when(~F.col("_second_half"), F.col(series.value))
        return (
            with_window_moments(blocks, groups, arrival_cols, value)
            .filter(
                F.col(arrival_cols[0]).isNotNull()
                & F.expr("_level = 0 OR _second_half")
            )
            .groupBy(*points.columns, "_period")
            .agg(merge_moments_array(F.collect_list("_history")).alias("_history"))
            .select(
                *points.columns, summarize_moments(F.col("_history"), "history_size")
            )
        )

    def process_regular_periods(df: DataFrame) -> DataFrame:
        partitioned = df.repartition(*periods.partitioning(*period_keys))
        runs = _with_runs(
            partitioned, Groups(period_keys, colocated=True), series, arrival_cols
        )
        return compute_baselines(
            _explode_block_levels(runs), Groups(block_keys, colocated=True)
        )

    def process_skewed_periods(df: DataFrame) -> DataFrame:
        blocks = _explode_block_levels(
            checkpoint(_with_runs(df, periods.all_hot(), series, arrival_cols))
        )
        return compute_baselines(blocks, Groups.measure(blocks, *block_keys))

    return periods.route(replicated, process_regular_periods, process_skewed_periods)


def with_arrival_history(
    targets: DataFrame,
    points: DataFrame,
    series: Series,
    arrival_cols: Sequence[str],
    window: timedelta,
    text_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add one history list per `text_exprs` entry to `targets`, rows from `with_arrival_baseline`.

    `points` holds all points; null arrivals sort first. Points are shuffled once into time segments
    that overlap by one window, and each list is built in its segment's task. Skewed segments are
    joined on narrow time slices instead, which keeps the join output close to the size of the lists
    and spreads a high-volume hour across tasks. Each such task emits only its portion of the text.
    """
    start = shift_time(series.time, -window)
    end = F.col(series.time)
    segment_keys = [*series.keys, "_stretch"]
    item = F.struct(
        *series.order, *(expr.alias(name) for name, expr in text_exprs.items())
    )

    def get_segment_index(time: Column) -> Column:
        return F.floor(F.unix_micros(time) / (micros(window) * _WINDOWS_PER_SEGMENT))

    def get_slice_index(time: Column) -> Column:
        return F.floor(F.unix_micros(time) / (micros(window) / _SLICES_PER_WINDOW))

    def collect_history(
        queries: DataFrame, candidates: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        items = candidates.repartition(*join_keys).select(
            *join_keys, F.struct(*arrival_cols).alias("_arrival"), item.alias("_item")
        )
        return (
            queries.repartition(*join_keys)
            .join(items, join_keys)
            .filter(F.col("_item")[series.time].between(start, end))
            .filter(F.col("_arrival") < F.struct(*arrival_cols))
            .groupBy(*arrival_cols, *join_keys)
            .agg(
                F.first(F.struct(*targets.columns)).alias("_point"),
                F.sort_array(F.collect_list("_item")).alias("_items"),
            )
        )

    def collect_sliced_history(queries: DataFrame, candidates: DataFrame) -> DataFrame:
        queries = queries.withColumn(
            "_slice",
            F.explode(F.sequence(get_slice_index(start), get_slice_index(end))),
        )
        partial_history = F.struct(
            "_slice", *(join_items(f"_items.{name}").alias(name) for name in text_exprs)
        )
        return (
            collect_history(
                queries,
                candidates.withColumn("_slice", get_slice_index(end)),
                [*segment_keys, "_slice"],
            )
            .groupBy(*arrival_cols, *segment_keys)
            .agg(
                F.first("_point").alias("_point"),
                F.sort_array(F.collect_list(partial_history)).alias("_items"),
            )
        )

    overlapping_segments = F.sequence(
        get_segment_index(end), get_segment_index(shift_time(series.time, window))
    )
    queries = materialize_scratch_table(targets).withColumn(
        "_stretch", get_segment_index(end)
    )
    candidates = points.withColumn("_stretch", F.explode(overlapping_segments))
    segments = Groups.measure(candidates, *segment_keys, task_rows=_MAX_STRETCH_POINTS)
    output_cols = [
        "_point.*",
        *(format_list(f"_items.{name}").alias(name) for name in text_exprs),
    ]
    if segments.hot_keys is None:
        return collect_history(queries, candidates, segment_keys).select(*output_cols)
    regular, skewed = zip(segments.split(queries), segments.split(candidates))
    return (
        collect_history(*regular, segment_keys)
        .select(*output_cols)
        .unionByName(collect_sliced_history(*skewed).select(*output_cols))
    )

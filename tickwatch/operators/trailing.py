"""Statistics of each point's history: the preceding points of its series within a trailing window.

A sliding range frame would re-aggregate the whole window for every point, which is quadratic for a
high-frequency feed, and would send a whole series to one task. Instead, time is bucketed into
periods as long as the window. A point's history is the part of its own period before it, plus the
part of the previous period from the same phase (offset within the period) onward:

    previous period   |..........p#########|
    current period    |##########p.........|

Every point is replicated into the next period. Sorted by phase, both parts are running aggregates,
so the cost per point is constant and every period of a series is an independent group.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions.moments import summarize_moments, merge_moments
from tickwatch.functions.times import micros
from tickwatch.operators.groups import Groups
from tickwatch.operators.ordered import with_running_aggregates
from tickwatch.operators.series import Series
from tickwatch.operators.summaries import moments, total

# Columns that locate a point's history: its period, its zero-based index in that period, and the
# number of points in the previous period.
POSITION_COLUMNS = ("_period", "_place", "_previous_size")

_WINDOWS_PER_BLOCK = 32

# Session config: approximate maximum rows, including replicas, sorted per `with_baselines` task.
BASELINE_TASK_ROWS = "spark.tickwatch.baselineTaskRows"
_DEFAULT_TASK_ROWS = 500_000


def replicate_to_next_period(
    points: DataFrame, series: Series, width: Column
) -> DataFrame:
    """Emit each row at its `_phase` in its own `_period` and, flagged as `_echo`, in the next."""
    ts_micros = series.micros(points)
    phase = F.pmod(ts_micros, width)
    replicated = points.withColumn("_echo", F.expr("explode(array(false, true))"))
    period = ts_micros - phase + F.expr("int(_echo)") * width
    return replicated.withColumns({"_period": period, "_phase": phase})


def with_window_moments(
    replicated: DataFrame, groups: Groups, ties: Sequence[str], value: Column
) -> DataFrame:
    """Add `_history` (the window's moments of `value`) and `POSITION_COLUMNS`; drop replicas."""
    is_replica = F.col("_echo")
    aggregated = with_running_aggregates(
        replicated,
        groups,
        order=["_phase", "_echo", *ties],
        before={"_recent": moments(F.when(~is_replica, value))},
        after={"_older": moments(F.when(is_replica, value))},
        overall={"_previous_size": total(is_replica.cast("int"))},
        keep=~is_replica,
    )
    history = merge_moments(F.col("_older"), F.col("_recent")).alias("_history")
    return aggregated.select(
        *replicated.columns, history, F.expr("_recent.n AS _place"), "_previous_size"
    )


def with_indexed_baseline(
    points: DataFrame,
    series: Series,
    window: timedelta | Column,
    groups: Groups | None = None,
) -> DataFrame:
    """Add the same columns as `with_baseline`, plus `POSITION_COLUMNS`."""
    width = F.lit(micros(window)) if isinstance(window, timedelta) else window
    replicated = replicate_to_next_period(points, series, width)
    payload_cols = [
        name for name in points.columns if name not in (*series.keys, series.value)
    ]
    return with_window_moments(
        replicated.withColumns(
            {name: F.expr(f"if(_echo, NULL, `{name}`)") for name in payload_cols}
        ),
        groups or Groups.measure(replicated, *series.keys, "_period"),
        ties=[*series.tie_breaks, series.value],
        value=F.col(series.value),
    ).select(
        *points.columns,
        *POSITION_COLUMNS,
        summarize_moments(F.col("_history"), "history_size"),
    )


def with_baseline(
    points: DataFrame, series: Series, window: timedelta | Column
) -> DataFrame:
    """Add `history_size`, and the `mean` and population `std` of each point's history.

    `window` may be a column of microseconds that is determined by the series keys.
    """
    return with_indexed_baseline(points, series, window).drop(*POSITION_COLUMNS)


def with_baselines(
    points: DataFrame, series: Series, windows: Sequence[timedelta]
) -> DataFrame:
    """Return each point's keys, value and baseline, one row per `window` (in microseconds).

    Points are shuffled once into long time blocks that overlap by the longest window. A point is
    replicated per window only within its block, with a row number replacing its tie-breakers.

    Spark would size tasks by shuffle bytes, before replication. The task count is therefore derived
    from `BASELINE_TASK_ROWS`, and a block too large for one task is partitioned by period.
    """
    task_rows = int(
        points.sparkSession.conf.get(BASELINE_TASK_ROWS, str(_DEFAULT_TASK_ROWS))
    )
    widths = list(map(micros, windows))
    ts_micros = series.micros(points)
    source_block, last_block = (
        F.floor(time / (_WINDOWS_PER_BLOCK * max(widths)))
        for time in (ts_micros, ts_micros + max(widths))
    )
    blocks = points.withColumn(
        "_block", F.explode(F.sequence(source_block, last_block))
    )
    block_keys = (*series.keys, "_block")
    window_series = replace(series, keys=(*block_keys, "window"))
    block_groups = Groups.measure(
        blocks, *block_keys, task_rows=max(task_rows // (2 * len(widths)), 1)
    )

    def explode_windows(df: DataFrame) -> DataFrame:
        return df.withColumn("window", F.explode(F.lit(widths).cast("array<long>")))

    def compute_baselines(
        exploded: DataFrame, series_spec: Series, period_groups: Groups
    ) -> DataFrame:
        baselines = with_indexed_baseline(
            exploded, series_spec, F.col("window"), period_groups
        )
        output_cols = [
            *series.keys,
            "window",
            series.value,
            "history_size",
            "mean",
            "std",
        ]
        return baselines.filter(F.col("_block") == source_block).select(*output_cols)

    def process_regular_blocks(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*block_keys).orderBy(*series.order)
        )
        numbered = df.repartition(*block_groups.partitioning(*block_keys)).withColumn(
            "_number", row_number
        )
        exploded = explode_windows(numbered.drop(*series.tie_breaks))
        period_groups = Groups((*window_series.keys, "_period"), colocated=True)
        return compute_baselines(
            exploded, replace(window_series, tie_breaks=("_number",)), period_groups
        )

    def process_hot_blocks(df: DataFrame) -> DataFrame:
        exploded = explode_windows(df)
        replicated = replicate_to_next_period(exploded, window_series, F.col("window"))
        period_groups = Groups.measure(
            replicated, *window_series.keys, "_period", task_rows=task_rows
        )
        return compute_baselines(exploded, window_series, period_groups)

    return block_groups.route(blocks, process_regular_blocks, process_hot_blocks)

"""Baselines that depend on their own earlier results, and so cannot be window aggregates.

A regular series is scanned once within a single task. A hot series is split into blocks that are
scanned in parallel from an empty state. Each block's final state is then propagated to the next,
and blocks whose initial state changed are recomputed until convergence. The result is identical to
a sequential scan. The initial state's effect decays, so few iterations are needed; at worst one per
block.
"""

import json
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwatch.operators.groups import Groups
from tickwatch.operators.joins import cogroup_balanced
from tickwatch.operators.ordered import with_sequence
from tickwatch.operators.series import Series
from tickwatch.schemas import DOUBLE, STRING, LONG, build_schema
from tickwatch.session import materialize_scratch_table

# A point's history size, mean and standard deviation.
Baseline = tuple[int, float, float]

# Ordered (timestamp in microseconds, value) pairs.
Points = Iterable[tuple[int, float]]

# Takes points and the state from the preceding points, or None. Returns each point's baseline
# and the new state, which must be JSON-serializable.
Recurrence = Callable[[Points, list | None], tuple[list[Baseline], list]]

_POINTS_PER_STEP = 50_000


def _run_recurrence(
    sorted_table: pa.Table, value_col: str, recurrence: Recurrence, state: list | None
) -> tuple[np.ndarray, list]:
    """Return all baselines and the final state, converting only one batch at a time to Python."""
    baselines = []
    for batch in sorted_table.to_batches(_POINTS_PER_STEP):
        points = zip(
            batch["_at"].to_numpy().tolist(), batch[value_col].to_numpy().tolist()
        )
        batch_baselines, state = recurrence(points, state)
        baselines.append(np.array(batch_baselines))
    return np.concatenate(baselines), state


def _append_baseline_columns(
    table: pa.Table, value_col: str, recurrence: Recurrence, state: list | None
) -> pa.Table:
    table = table.sort_by("seq")
    sizes, means, stds = _run_recurrence(table, value_col, recurrence, state)[0].T
    table = table.append_column("history_size", pa.array(sizes.astype(np.int64)))
    return table.append_column("mean", pa.array(means)).append_column(
        "std", pa.array(stds)
    )


def _baseline_schema(df: DataFrame) -> StructType:
    return build_schema(df.schema, history_size=LONG, mean=DOUBLE, std=DOUBLE)


def _deserialize_state(state_table: pa.Table) -> list | None:
    return json.loads(state_table["_state"][0].as_py())


def _compute_initial_states(
    blocks: DataFrame, block_keys: list[str], value_col: str, recurrence: Recurrence
) -> DataFrame:
    """Compute the `_state` that a sequential scan would have at the start of each block."""

    def compute_final_state(table: pa.Table, state_table: pa.Table) -> pa.Table:
        _, state = _run_recurrence(
            table.sort_by("seq"), value_col, recurrence, _deserialize_state(state_table)
        )
        return state_table.select(block_keys).append_column(
            "_handed", pa.array([json.dumps(state)])
        )

    block_ids = blocks.select(*block_keys).distinct()
    states = materialize_scratch_table(
        block_ids.selectExpr("*", "'null' AS _state", "true AS _changed")
    )
    while not (changed := states.filter("_changed")).isEmpty():
        propagated_states = (
            cogroup_balanced(
                blocks.join(changed.select(*block_keys), block_keys, "left_semi"),
                changed,
                block_keys,
            )
            .applyInArrow(
                compute_final_state, build_schema(block_ids.schema, _handed=STRING)
            )
            .withColumn("_block", F.col("_block") + 1)
        )
        states = materialize_scratch_table(
            states.join(propagated_states, block_keys, "left").selectExpr(
                *block_keys,
                "coalesce(_handed, _state) AS _state",
                "_handed != _state AS _changed",
            )
        )
    return states


def with_recurrent_baseline(
    points: DataFrame, series: Series, recurrence: Recurrence
) -> DataFrame:
    """Add `seq` and each point's `history_size`, `mean` and `std` as computed by `recurrence`."""
    groups = Groups.measure(points, *series.keys)
    value_col = series.value

    def prepare_points(df: DataFrame, grouping: Groups) -> DataFrame:
        sequenced = with_sequence(df, grouping, series.order)
        return sequenced.withColumn("_at", F.unix_micros(series.time)).drop(
            series.time, "group_size"
        )

    def process_regular_series(df: DataFrame) -> DataFrame:
        sequenced = prepare_points(df, Groups(series.keys))
        return sequenced.groupBy(*series.keys).applyInArrow(
            lambda table: _append_baseline_columns(table, value_col, recurrence, None),
            _baseline_schema(sequenced),
        )

    def process_hot_series(df: DataFrame) -> DataFrame:
        block_keys = [*series.keys, "_block"]
        sequenced = prepare_points(df, groups.all_hot())
        blocks = sequenced.withColumn("_block", F.expr(f"seq DIV {groups.max_rows}"))
        initial_states = _compute_initial_states(
            blocks.select(*block_keys, "seq", "_at", value_col),
            block_keys,
            value_col,
            recurrence,
        )
        return (
            cogroup_balanced(blocks, initial_states, block_keys)
            .applyInArrow(
                lambda table, state_table: _append_baseline_columns(
                    table, value_col, recurrence, _deserialize_state(state_table)
                ),
                _baseline_schema(blocks),
            )
            .drop("_block")
        )

    baselines = groups.route(points, process_regular_series, process_hot_series)
    return baselines.withColumn(series.time, F.timestamp_micros("_at")).drop("_at")

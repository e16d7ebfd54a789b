"""Hot key detection for handling data skew.

A window or grouped function processes a whole group in one task. That is the cheapest plan when all
groups are small, but a bottleneck when one coin accounts for a third of the table. The operators in
this package therefore count rows per key first, use the simple plan for ordinary groups and
distribute hot groups across tasks.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.columns import ColumnOrName
from tickwatch.operators.joins import lookup_join
from tickwatch.session import SHUFFLE_PARTITIONS

# Session config: groups with at most this many rows are never worth splitting.
MIN_HOT_ROWS = "spark.tickwatch.minHotRows"
_DEFAULT_MIN_HOT_ROWS = 50_000

# Some plans load an ordinary group into task memory, so larger groups are treated as hot.
MAX_ORDINARY_ROWS = 1_000_000

Plan = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Groups:
    """The grouping of a table by `keys`; `hot_keys` lists the groups above `max_rows`, if any.

    An operator's ordinary and hot plans return the same rows, so a measurement only affects
    performance. It can be taken on a cheap input and reused for any derived DataFrame that has no
    more rows per key.

    `colocated` means each group is already in a single partition and needs no shuffle.
    `tasks`, if set, overrides the session's number of shuffle partitions in
    `ordered.with_running_aggregates`.
    """

    keys: tuple[str, ...]
    max_rows: int = _DEFAULT_MIN_HOT_ROWS
    hot_keys: DataFrame | None = None
    only_hot: bool = False
    colocated: bool = False
    tasks: int | None = None

    @classmethod
    def measure(
        cls, rows: DataFrame, *keys: str, task_rows: int | None = None
    ) -> "Groups":
        """Detect hot groups by counting rows per key, reading only the key columns.

        A group is hot if it would fill more than half of an average shuffle partition or exceeds
        `MAX_ORDINARY_ROWS`. This bounds the number of hot groups by twice the number of partitions,
        or by one per million rows.

        If `task_rows` is set, any larger group is also hot, and `tasks` is sized so that each task
        gets at most roughly that many rows, regardless of the session configuration.
        """
        spark = rows.sparkSession
        hot_key_limit = 2 * int(spark.conf.get(SHUFFLE_PARTITIONS))
        max_rows = int(spark.conf.get(MIN_HOT_ROWS, str(_DEFAULT_MIN_HOT_ROWS)))
        row_cap, num_tasks = MAX_ORDINARY_ROWS, None
        if task_rows is not None:
            max_rows = min(max_rows, task_rows)
            row_cap = min(row_cap, task_rows)
            num_tasks = max(
                math.ceil(rows.count() / task_rows),
                spark.sparkContext.defaultParallelism,
            )
        group_sizes = (
            rows.groupBy(*keys)
            .agg(F.count("*").alias("_rows"))
            .filter(f"_rows > {max_rows}")
        )
        largest_groups = (
            group_sizes.orderBy(F.desc("_rows")).limit(hot_key_limit).toArrow()
        )
        if len(largest_groups):
            max_rows = max(max_rows, min(rows.count() // hot_key_limit, row_cap))
        if len(largest_groups) == hot_key_limit:
            largest_groups = group_sizes.filter(f"_rows > {max_rows}").toArrow()
        hot_keys = largest_groups.filter(
            pc.greater(largest_groups["_rows"], max_rows)
        ).select(keys)
        if not len(hot_keys):
            return cls(keys, max_rows, tasks=num_tasks)
        _log.info(
            "splitting %d groups of %s that have over %d rows",
            len(hot_keys),
            keys,
            max_rows,
        )
        return cls(keys, max_rows, spark.createDataFrame(hot_keys), tasks=num_tasks)

    def partitioning(self, *columns: ColumnOrName) -> list[int | ColumnOrName]:
        """Return the arguments for repartitioning by `columns`, including `tasks` if set."""
        return [*columns] if self.tasks is None else [self.tasks, *columns]

    def all_hot(self) -> "Groups":
        """Return a copy of this grouping for rows already known to belong to hot groups."""
        return replace(self, only_hot=True)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into ordinary and hot groups. Requires `hot_keys` to be set."""
        hot_keys = F.broadcast(self.hot_keys)
        ordinary_df = lookup_join(rows, hot_keys, self.keys, "left_anti")
        hot_df = lookup_join(rows, hot_keys, self.keys, "left_semi")
        return ordinary_df, hot_df

    def route(self, rows: DataFrame, ordinary: Plan, hot: Plan) -> DataFrame:
        """Apply the `ordinary` and `hot` plans to their respective groups and union the results."""
        if self.only_hot:
            return hot(rows)
        if self.hot_keys is None:
            return ordinary(rows)
        ordinary_df, hot_df = self.split(rows)
        return ordinary(ordinary_df).unionByName(hot(hot_df))


# Treats all rows as a single group.
WHOLE_TABLE = Groups(keys=(), only_hot=True)

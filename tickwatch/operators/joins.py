"""Skew-resistant joins that distribute work evenly despite hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from tickwatch.functions.columns import all_of
from tickwatch.session import SHUFFLE_PARTITIONS, checkpoint, materialize_scratch_table

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it has at most `max_rows`.

    A larger table is returned unchanged and falls back to a shuffle join.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with at most one row per key, using null-safe equality.

    Spark only splits a skewed join if both sides come directly from a shuffle, which is not true
    of a side just aggregated by the join key. Null-safe keys hash differently, so they also force
    a (small) shuffle of that side, which lets Spark split the hot keys of `df`.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return df.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def left_join_large(
    small_df: DataFrame, large_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a small DataFrame to a large one, adding a boolean `matched` column.

    A left join can neither broadcast its left side nor split a hot key on its right side. An inner
    join can do both, so this runs an inner join and then appends the unmatched rows.
    """
    keys = list(keys)
    small_df = materialize_scratch_table(small_df)
    matched_df = checkpoint(small_df.join(large_df, keys))
    unmatched_df = small_df.join(matched_df.select(*keys).distinct(), keys, "left_anti")
    return matched_df.withColumn("matched", F.lit(True)).unionByName(
        unmatched_df.withColumn("matched", F.lit(False)), allowMissingColumns=True
    )


def cogroup_balanced(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup by `keys` with a fixed partition count, for compute-heavy functions on small data.

    Otherwise Spark would coalesce partitions by byte size and assign many keys to one task.
    """
    num_partitions = int(left.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return (
        left.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .cogroup(right.groupBy(*keys))
    )

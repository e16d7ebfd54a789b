"""Replay stored rows as a stream in timestamp order, for reprocessing and testing."""

import math
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.session import new_scratch_path
from tickwatch.sources.topics import FolderTopic

# Spark session config key: the approximate maximum number of rows per replay batch.
REPLAY_BATCH_ROWS = "spark.tickwatch.replayBatchRows"
_DEFAULT_BATCH_ROWS_PER_CORE = 500_000


def count_replay_batches(df: DataFrame) -> int:
    """Return the number of batches needed to replay `df` within the configured batch size."""
    spark = df.sparkSession
    default_size = _DEFAULT_BATCH_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return math.ceil(
        df.count() / int(spark.conf.get(REPLAY_BATCH_ROWS, str(default_size)))
    )


def split_into_batches(
    df: DataFrame, time_col: str = "received_at", min_batches: int = 1
) -> list[DataFrame]:
    """Split `df` into similarly sized batches by consecutive ranges of the non-null `time_col`."""
    num_batches = max(1, min_batches, count_replay_batches(df))
    if num_batches == 1:
        return [df]
    micros = F.unix_micros(time_col)
    bounds = df.agg(
        F.percentile_approx(micros, [k / num_batches for k in range(1, num_batches)])
    ).first()[0]
    bound_filters = [
        F.col(time_col) > F.timestamp_micros(F.lit(bound))
        for bound in bounds or [0] * (num_batches - 1)
    ]
    filter_pairs = pairwise([F.lit(True), *bound_filters, F.lit(False)])
    return [
        df.filter(after_start & ~after_end) for after_start, after_end in filter_pairs
    ]


def replay_in_batches(
    df: DataFrame, time_col: str = "received_at", min_batches: int = 1
) -> Iterator[DataFrame]:
    """Publish `df` to a new topic in at least `min_batches` batches, marking the last as final.

    Yields the topic's stream after each batch. The caller runs its job on that stream until it has
    caught up, resuming from the same checkpoint every time.
    """
    spark = df.sparkSession
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"), df.schema, time_col)
    batches = split_into_batches(df, time_col, min_batches)
    for batch in batches:
        topic.publish(batch, last=batch is batches[-1])
        yield topic.stream()

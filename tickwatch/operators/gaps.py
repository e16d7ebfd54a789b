"""Gap detection in a time series without sorting its rows."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions.times import floor_time, shift_time


def bucket_with_gaps(
    df: DataFrame, key: str, time_col: str, max_gap: timedelta
) -> DataFrame:
    """Return one row per key and non-empty time bucket (`slice`) of length `max_gap`.

    Each row has the bucket's `first_ts`, the key's preceding timestamp as `previous_ts`, and
    `after_gap`, which is true if they are more than `max_gap` apart. Such a gap cannot occur within
    a bucket. The number of buckets per key is bounded by the time range regardless of row count,
    so the window is safe for hot keys.
    """
    buckets = df.groupBy(key, floor_time(time_col, max_gap).alias("slice")).agg(
        F.min(time_col).alias("first_ts"), F.max(time_col).alias("last_ts")
    )
    previous_ts = F.lag("last_ts").over(Window.partitionBy(key).orderBy("slice"))
    after_gap = F.col("first_ts") > shift_time("previous_ts", max_gap)
    return buckets.withColumn("previous_ts", previous_ts).withColumn(
        "after_gap", after_gap
    )

"""Approximate distinct counts over any date range, using daily HyperLogLog sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.columns import all_not_null

# 2^14 registers: about 8 KB per sketch, with a standard error below 1%.
_REGISTER_BITS = 14


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Compute each day's exact row count and HyperLogLog sketches of its `events` and `coins`."""
    return (
        events.filter(all_not_null("event_dt"))
        .groupBy("event_dt")
        .agg(
            F.count("*").alias("total_rows"),
            F.hll_sketch_agg(F.xxhash64("event_id"), _REGISTER_BITS).alias("events"),
            F.hll_sketch_agg("id", _REGISTER_BITS).alias("coins"),
        )
    )


def _estimate_distinct(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def estimate_range_cardinality(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row with estimated distinct `events` and `coins` in an inclusive date range."""
    sketches_in_range = sketches.filter(F.col("event_dt").between(first_day, last_day))
    return sketches_in_range.agg(
        *(_estimate_distinct(F.col(name)).alias(name) for name in ("events", "coins"))
    )


def estimate_daily_and_weekly_cardinality(sketches: DataFrame) -> DataFrame:
    """Estimate distinct events and coins for each day and the seven-day window ending on it."""
    is_current_day = F.col("age") == 0
    sketch_cols = ("events", "coins")
    return (
        sketches.withColumn("age", F.expr("explode(sequence(0, 6))"))
        .groupBy(F.date_add("event_dt", "age").alias("event_dt"))
        .agg(
            F.max(F.when(is_current_day, F.col("total_rows"))).alias("total_rows"),
            *(
                _estimate_distinct(F.when(is_current_day, F.col(name))).alias(
                    f"{name}_day"
                )
                for name in sketch_cols
            ),
            *(
                _estimate_distinct(F.col(name)).alias(f"{name}_week")
                for name in sketch_cols
            ),
        )
        .filter(all_not_null("total_rows"))
    )

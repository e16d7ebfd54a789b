"""Data quality and consistency checks within and across warehouse tables."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.columns import evaluate_once, all_not_null
from tickwatch.functions.identity import event_id
from tickwatch.functions.moments import z_score
from tickwatch.functions.numbers import is_finite, is_positive
from tickwatch.functions.times import shift_time, utc_date
from tickwatch.operators.joins import lookup_join
from tickwatch.operators.nearby import with_nearest_value
from tickwatch.operators.ordered import first_per_group, nulls_last
from tickwatch.plans.charts import PRICES
from tickwatch.plans.evidence import with_parsed_history
from tickwatch.session import checkpoint
from tickwatch.settings import DEFAULT_METRIC, DEFAULT_RULE

# Tie-breaker columns for duplicates of an event that otherwise rank equally.
EVENT_TIE_BREAKS = (
    "id",
    "price",
    "event_ts",
    "percent_change_1h",
    "percent_change_24h",
    "volume_24h",
    "volume_change_24h",
    "name",
    "symbol",
    "event_dt",
)


def inconsistent_alerts(
    alerts: DataFrame,
    min_points: int = DEFAULT_RULE.min_points,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return alerts whose statistics do not match their history, with the first `problem` found."""

    def is_mismatch(stored_col: str, actual: Column, scale: Column) -> Column:
        within_tolerance = F.abs(F.col(stored_col) - actual) <= tolerance * scale
        return ~(is_finite(stored_col) & is_finite(actual) & within_tolerance)

    values, size = F.col("values"), F.size("values")
    mean = F.col("actual_mean")
    std = F.col("actual_std")
    total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
    sum_of_squares = F.aggregate(
        values, F.lit(0.0), lambda acc, value: acc + (value - mean) ** 2
    )
    has_variance = F.array_min(values) < F.array_max(values)
    score = z_score("curr_price", mean, std)
    problem = (
        F.when(
            ~all_not_null("curr_price", "past_prices", "past_timestamps"),
            "missing_values",
        )
        .when(~F.col("readable"), "unreadable_history")
        .when(size != F.size("times"), "length_mismatch")
        .when(size <= min_points, "short_history")
        .when(is_mismatch("mean", mean, std), "wrong_mean")
        .when(is_mismatch("std", std, std), "wrong_std")
        .when(is_mismatch("z_score", score, score), "wrong_z")
    )
    return (
        with_parsed_history(alerts)
        .withColumn(
            "actual_mean",
            F.when(has_variance, total / size).otherwise(F.array_min(values)),
        )
        .withColumn("actual_std", F.sqrt(F.try_divide(sum_of_squares, size)))
        .select(
            "alert_id",
            "id",
            "event_ts",
            "z_score",
            evaluate_once(problem).alias("problem"),
        )
        .filter(all_not_null("problem"))
    )


def orphan_alerts(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Return alerts whose event is missing or is stored with a different coin, time or price."""
    tick_keys = ["event_id", "id", "event_ts"]
    stored_counts = checkpoint(
        lookup_join(
            events, alerts.select("event_id").distinct(), ["event_id"], "left_semi"
        )
        .groupBy(*tick_keys, F.col("price").alias("curr_price"))
        .count()
    )
    # Each lookup table has one row per join key, so duplicate events cannot cause join fan-out.
    by_event = stored_counts.groupBy("event_id").agg(F.sum("count").alias("candidates"))
    by_tick = stored_counts.groupBy(*tick_keys).agg(F.sum("count").alias("same_tick"))
    by_price = stored_counts.withColumnRenamed("count", "same_price")
    joined = lookup_join(alerts, by_event, ["event_id"])
    joined = lookup_join(
        lookup_join(joined, by_tick, tick_keys), by_price, [*tick_keys, "curr_price"]
    )
    problem = (
        F.when(~all_not_null("candidates"), "no_event")
        .when(~all_not_null("same_tick"), "other_coin_or_time")
        .when(all_not_null("curr_price") & ~all_not_null("same_price"), "other_price")
    )
    return (
        joined.withColumns(
            {"problem": problem, "candidates": F.zeroifnull("candidates")}
        )
        .filter(all_not_null("problem"))
        .select("alert_id", *tick_keys, "event_dt", "problem", "candidates")
    )


def misidentified_events(events: DataFrame) -> DataFrame:
    """Return events whose stored ID or date differs from the one recomputed from their values."""
    return (
        events.withColumn("expected_event_id", evaluate_once(event_id()))
        .select("event_id", "id", "event_ts", "event_dt", "expected_event_id")
        .withColumn("expected_dt", utc_date("event_ts"))
        .withColumn("wrong_id", F.expr("event_id IS DISTINCT FROM expected_event_id"))
        .withColumn("wrong_date", F.expr("event_dt IS DISTINCT FROM expected_dt"))
        .filter("wrong_id OR wrong_date")
    )


def compute_daily_quality(events: DataFrame, metric: str = DEFAULT_METRIC) -> DataFrame:
    """Compute total, distinct, and missing or invalid value counts for each stored `event_dt`."""
    conditions = {
        "no_id": ~all_not_null("id"),
        "no_time": ~all_not_null("event_ts"),
        "no_symbol": ~all_not_null("symbol") | (F.col("symbol") == ""),
        "bad_price": ~is_positive("price"),
        "no_metric": ~is_finite(metric),
        "usable": all_not_null("id", "event_ts") & is_finite(metric),
    }
    row_count = F.col("count")
    return (
        events.groupBy(*events.columns)
        .count()
        .groupBy("event_dt")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.count("*").alias("distinct_rows"),
            F.count_distinct("event_id").alias("distinct_events"),
            F.count_distinct("id").alias("coins"),
            *(
                F.sum(row_count * condition.cast("int")).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the earliest-processed row for each event.

    `copies` is the event's row count and `sightings` is its number of distinct processing times.
    """
    first_rows = first_per_group(
        events, ["event_id"], nulls_last("processing_time", *EVENT_TIE_BREAKS)
    )
    counts = events.groupBy("event_id").agg(
        F.count("*").alias("copies"),
        F.count_distinct("processing_time").alias("sightings"),
    )
    return first_rows.join(counts, "event_id")


def validate_reported_changes(
    events: DataFrame,
    max_time_diff: timedelta = timedelta(minutes=2),
    tolerance: float = 0.1,
) -> DataFrame:
    """Count per coin how often reported and recomputed hourly changes differ by over `tolerance`.

    The price an hour earlier is taken from the nearest quote within `max_time_diff` of that time.
    """
    prices = PRICES.points(events).filter(is_positive("price"))
    reported_changes = prices.filter(is_finite("percent_change_1h"))
    with_prior_price = with_nearest_value(
        reported_changes.select("id", "event_ts", "price", "percent_change_1h"),
        shift_time("event_ts", -timedelta(hours=1)),
        prices,
        PRICES,
        max_time_diff,
    )
    error = F.abs(F.expr("percent_change_1h - 100 * (price / nearest_value - 1)"))
    return (
        with_prior_price.groupBy("id")
        .agg(
            F.count("*").alias("ticks"),
            F.count("nearest_value").alias("compared"),
            F.count_if(error > tolerance).alias("disagreeing"),
        )
        .withColumn("disagree_share", F.try_divide("disagreeing", "compared"))
    )

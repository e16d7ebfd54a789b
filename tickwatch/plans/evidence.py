"""Report data for stored alerts: source ticks, tolerance bands and baseline history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.columns import evaluate_once, all_not_null
from tickwatch.functions.history_lists import (
    is_fully_parsed,
    parse_numbers,
    parse_times,
)
from tickwatch.functions.numbers import finite_or_null, is_finite
from tickwatch.operators.joins import left_join_large
from tickwatch.operators.ordered import first_per_group, first_rows, nulls_last

DEFAULT_BAND_WIDTH = 2.5

# Ratio of a chart's axis range to the width of the band.
_AXIS_BANDS = 5

_ALERT_COLUMNS = ("event_dt", "id", "event_id", "event_ts", "curr_price", "z_score")


def band_columns(width: float) -> dict[str, Column]:
    """Return expressions for the `mean +/- width * std` band, axis limits and anomaly flag."""
    mean, std = F.col("mean"), F.col("std")
    return {
        "band_low": mean - width * std,
        "band_high": mean + width * std,
        "axis_low": mean - _AXIS_BANDS * width * std,
        "axis_high": mean + _AXIS_BANDS * width * std,
        "is_anomaly": F.col("z_score") > width,
    }


def compute_alert_bands(
    alerts: DataFrame, width: float = DEFAULT_BAND_WIDTH
) -> DataFrame:
    """Compute each alert's band, axis limits and `direction` of deviation from the mean."""
    value = finite_or_null("curr_price")
    mean = F.col("mean")
    columns = band_columns(width)
    columns["direction"] = F.when(value > mean, "up").when(value < mean, "down")
    return (
        alerts.filter(is_finite("mean") & is_finite("std") & is_finite("z_score"))
        .withColumns(columns)
        .select("alert_id", "id", "event_ts", *columns)
    )


def with_parsed_history(alerts: DataFrame) -> DataFrame:
    """Parse the history lists into `values` and `times`; `readable` is true if both fully parse."""
    return (
        alerts.withColumn("values", evaluate_once(parse_numbers("past_prices")))
        .withColumn("times", evaluate_once(parse_times("past_timestamps")))
        .withColumn("readable", is_fully_parsed("values") & is_fully_parsed("times"))
    )


def explode_history(alerts: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each alert into one row per history point, followed by the point that triggered it.

    Alerts whose history lists are malformed or differ in length are dropped.
    """
    points = F.arrays_zip(
        F.array_append("times", F.col("event_ts")).alias("point_ts"),
        F.array_append("values", F.col("curr_price")).alias("point_value"),
    )
    return (
        with_parsed_history(alerts)
        .filter("readable AND size(values) = size(times)")
        .select(*extra_cols, F.size("times").alias("size"), F.posexplode(points))
        .selectExpr(*extra_cols, "pos AS position", "col.*", "pos = size AS is_current")
    )


def _strongest_per_coin_and_day(alerts: DataFrame, *extra_tie_breaks: str) -> DataFrame:
    valid_alerts = alerts.filter(all_not_null("id", "event_id") & is_finite("z_score"))
    tie_breaks = nulls_last("event_id", "event_ts", "curr_price", *extra_tie_breaks)
    return first_per_group(
        valid_alerts, ["event_dt", "id"], [F.desc("z_score"), *tie_breaks]
    )


def get_strongest_alerts(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Left-join the highest-scoring alert per coin and day to its tick, including duplicates."""
    join_keys = ["event_id", "event_dt"]
    quote_cols = ["name", "symbol", "price", "volume_24h"]
    top_alerts = _strongest_per_coin_and_day(alerts.select(*_ALERT_COLUMNS))
    joined = left_join_large(
        top_alerts, events.select(*join_keys, *quote_cols), join_keys
    )
    return joined.select(*_ALERT_COLUMNS, "matched", *quote_cols)


def build_daily_digest(
    alerts: DataFrame, events: DataFrame, severe_threshold: float
) -> DataFrame:
    """Return the highest-scoring alert per coin and day, with its history and daily counts."""
    group_keys = ["event_dt", "id"]
    baseline_cols = ["mean", "std", "past_prices", "past_timestamps"]
    top_alerts = _strongest_per_coin_and_day(
        alerts.select(*_ALERT_COLUMNS, *baseline_cols), *baseline_cols
    )
    alert_counts = alerts.groupBy(*group_keys).agg(
        F.count("*").alias("alerts"),
        F.count_if(F.col("z_score") >= severe_threshold).alias("severe_alerts"),
    )
    event_counts = events.groupBy(*group_keys).agg(F.count("*").alias("events"))
    return (
        top_alerts.join(alert_counts, group_keys)
        .join(event_counts, group_keys, "left")
        .fillna(0, ["events"])
    )


def build_report_panels(
    alerts: DataFrame, events: DataFrame, width: float, max_panels: int
) -> DataFrame:
    """Build panels from one day's data: the top alert, tick and band for the lowest coin IDs."""
    quote_cols = ["name", "symbol", "price"]
    baseline_cols = ["mean", "std", "past_prices", "past_timestamps"]
    top_alerts = _strongest_per_coin_and_day(
        alerts.select(*_ALERT_COLUMNS, *baseline_cols), *baseline_cols
    )
    # Every alert produces at least one panel, so the limit can be applied before the join.
    joined = left_join_large(
        top_alerts.orderBy("id").limit(max_panels),
        events.select("event_id", *quote_cols),
        ["event_id"],
    )
    panels = first_rows(joined, nulls_last("id", *quote_cols), max_panels)
    return panels.withColumnRenamed("position", "panel").withColumns(
        band_columns(width)
    )

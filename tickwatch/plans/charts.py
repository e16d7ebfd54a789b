"""Datasets for the price charts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.columns import all_not_null
from tickwatch.functions.numbers import is_finite
from tickwatch.functions.times import floor_time
from tickwatch.operators.groups import Groups
from tickwatch.operators.joins import lookup_join
from tickwatch.operators.ordered import with_rank, with_sequence
from tickwatch.operators.series import Series
from tickwatch.session import materialize_scratch_table

PRICES = Series(keys=("id",), time="event_ts", value="price")

# Y-axis padding, as a fraction of the price range, or of the price itself if it is constant.
_RANGE_PADDING = 0.3
_FLAT_PADDING = 0.1


def coin_chart(
    events: DataFrame, selected_alerts: DataFrame, coin: tuple[int, str] | None
) -> DataFrame:
    """Build the price line and alert markers for a coin returned by `labels.find_coin`.

    `kind` distinguishes prices from alerts, and `time_rank` orders the rows within each kind.
    The result is empty if `coin` is None.
    """
    coin_id, symbol = coin or (None, None)
    coin_filter = (F.col("id") == F.lit(coin_id)) & all_not_null("event_ts")
    price_line = events.filter(coin_filter).selectExpr(
        "id", "'price' AS kind", "event_ts", "price"
    )
    markers = selected_alerts.filter(coin_filter).selectExpr(
        "id",
        "'alert' AS kind",
        "event_ts",
        "curr_price AS price",
        "z_score",
        "mean",
        "std",
    )
    chart_points = price_line.unionByName(markers, allowMissingColumns=True)
    return with_rank(
        chart_points,
        Groups.measure(chart_points, "kind"),
        F.col("event_ts"),
        "time_rank",
    ).select(
        "id",
        F.lit(symbol).cast("string").alias("symbol"),
        "kind",
        "time_rank",
        *markers.columns[2:],
    )


def build_annotated_price_lines(
    events: DataFrame, selected_alerts: DataFrame
) -> DataFrame:
    """Build each coin's price line, with the alert count and maximum z-score at every point."""
    points = events.select("id", "event_id", "event_ts", "price").filter(
        all_not_null("id", "event_ts")
    )
    price_lines = with_sequence(
        points, Groups.measure(points, "id"), ["event_ts", "event_id", "price"]
    )
    alert_stats = selected_alerts.groupBy("id", "event_id").agg(
        F.count("*").alias("alerts"), F.max("z_score").alias("max_z")
    )
    return lookup_join(price_lines, alert_stats, ["id", "event_id"]).selectExpr(
        "id",
        "seq",
        "event_id",
        "event_ts",
        "price",
        "zeroifnull(alerts) AS alerts",
        "max_z",
    )


def price_axes(events: DataFrame) -> DataFrame:
    """Compute each coin's price range and padded axis limits."""
    low, high = F.col("price_min"), F.col("price_max")
    padding = F.when(low < high, _RANGE_PADDING * (high - low)).otherwise(
        _FLAT_PADDING * low
    )
    return (
        events.filter(all_not_null("id") & is_finite("price"))
        .groupBy("id")
        .agg(F.min("price").alias("price_min"), F.max("price").alias("price_max"))
        .withColumns({"axis_low": low - padding, "axis_high": high + padding})
    )


def downsample_price_lines(events: DataFrame, num_buckets: int = 200) -> DataFrame:
    """Downsample each coin's prices to equal-width time buckets with timestamped lows and highs."""
    points = PRICES.points(events).select(
        "id", "price", F.unix_micros("event_ts").alias("at")
    )
    time_ranges = points.groupBy("id").agg(
        F.expr("min(at) AS first"), F.expr("max(at) AS last")
    )
    # Integer arithmetic keeps bucketing exact. Only ranges of centuries need the decimal fallback.
    bucket = F.expr(f"""int(if(first = last, 0, least({num_buckets - 1}, coalesce(
            try_multiply(at - first, {num_buckets}) DIV (last - first),
            CAST(at - first AS decimal(20)) * {num_buckets} DIV (last - first)))))""")
    return (
        lookup_join(points, materialize_scratch_table(time_ranges), ["id"], "inner")
        .groupBy("id", bucket.alias("bucket"))
        .agg(
            F.count("*").alias("points"),
            F.min("price").alias("low"),
            F.expr("timestamp_micros(min(struct(price, at)).at) AS low_ts"),
            F.max("price").alias("high"),
            F.expr("timestamp_micros(min(struct(-price, at)).at) AS high_ts"),
        )
    )


def build_hourly_bars(events: DataFrame, selected_alerts: DataFrame) -> DataFrame:
    """Build OHLC bars per coin and UTC hour, with distinct event and alert counts."""
    hour = floor_time("event_ts", timedelta(hours=1)).alias("hour_start")
    bars = (
        PRICES.points(events)
        .groupBy("id", hour)
        .agg(
            F.expr("min(struct(event_ts, price)).price AS open_price"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.expr("max(struct(event_ts, price)).price AS close_price"),
            F.count_distinct("event_id").alias("events"),
        )
    )
    alert_counts = selected_alerts.groupBy("id", hour).agg(
        F.count_distinct("alert_id").alias("alerts")
    )
    return bars.join(alert_counts, ["id", "hour_start"], "left").fillna(0, ["alerts"])

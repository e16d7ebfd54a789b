"""KPIs, filters and tables for the alert dashboard."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.columns import all_not_null
from tickwatch.functions.numbers import is_finite
from tickwatch.operators.groups import WHOLE_TABLE
from tickwatch.operators.ordered import first_rows, nulls_last, with_rank
from tickwatch.plans.labels import DEFAULT_SYMBOL, build_symbol_map, with_display_symbol
from tickwatch.schemas import create_combinations_df

DEFAULT_MIN_Z = 3.0
_NO_COIN_PLACEHOLDER = "\N{EM DASH}"


@dataclass(frozen=True)
class AlertFilter:
    """Dashboard filters. The date range is inclusive and applies only if both bounds are set."""

    first_day: date | None = None
    last_day: date | None = None
    min_z: float = DEFAULT_MIN_Z

    def select(self, alerts: DataFrame) -> DataFrame:
        """Return the alerts that match the filters."""
        severe_alerts = alerts.filter(
            is_finite("z_score") & (F.col("z_score") >= self.min_z)
        )
        if self.first_day is None or self.last_day is None:
            return severe_alerts
        return severe_alerts.filter(
            F.col("event_dt").between(self.first_day, self.last_day)
        )


DEFAULT_FILTER = AlertFilter()


def filter_bounds(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row with the filter bounds and defaults."""
    preferred_symbol = F.max(F.when(F.col("symbol") == DEFAULT_SYMBOL, DEFAULT_SYMBOL))
    symbols = events.select("symbol").distinct()
    coin_picker = symbols.agg(
        F.struct(
            F.count("symbol").alias("symbol_count"),
            F.coalesce(preferred_symbol, F.min("symbol")).alias("default_symbol"),
        )
    )
    bounds = alerts.agg(
        F.min("event_dt").alias("min_date"),
        F.max("event_dt").alias("max_date"),
        F.lit(DEFAULT_MIN_Z).alias("min_z"),
        F.max(F.when(is_finite("z_score"), F.col("z_score"))).alias("max_z"),
    )
    return bounds.withColumn("picker", coin_picker.scalar()).select(
        *bounds.columns, "picker.*"
    )


def _kpi_aggregates() -> list[Column]:
    """Return KPI aggregate expressions, which expect one row per coin with an `alerts` count."""
    sort_key = F.when(all_not_null("id"), F.struct(-F.col("alerts"), "id"))
    return [
        F.zeroifnull(F.sum("alerts")).alias("total_alerts"),
        F.count("id").alias("coins_flagged"),
        F.min_by("id", sort_key).alias("most_alerted_id"),
        F.min_by("alerts", sort_key).alias("most_alerted_count"),
    ]


def compute_kpis(selected_alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row of dashboard KPIs, even if no alerts are selected."""
    kpis = (
        selected_alerts.groupBy("id")
        .agg(F.count("*").alias("alerts"), F.max("z_score").alias("z_score"))
        .agg(*_kpi_aggregates(), F.zeroifnull(F.max("z_score")).alias("highest_z"))
    )
    return with_display_symbol(
        kpis.withColumn("id", F.col("most_alerted_id")), events
    ).select(
        "total_alerts",
        "most_alerted_id",
        F.coalesce("symbol", F.lit(_NO_COIN_PLACEHOLDER)).alias("most_alerted_symbol"),
        "highest_z",
        "coins_flagged",
    )


def compute_kpis_by_severity(
    alerts: DataFrame, min_tenths: int = 30, max_tenths: int = 100
) -> DataFrame:
    """Compute KPIs for each minimum z-score in an inclusive range, given in tenths."""
    rounded_tenths = F.round(F.least("z_score", F.lit(max_tenths / 10)) * 10).cast(
        "int"
    )
    floored_tenths = rounded_tenths - (F.col("z_score") < rounded_tenths / 10).cast(
        "int"
    )
    kpis = (
        AlertFilter(min_z=min_tenths / 10)
        .select(alerts)
        .groupBy("id", floored_tenths.alias("last_floor"))
        .count()
        .withColumn(
            "floor_tenths", F.explode(F.sequence(F.lit(min_tenths), "last_floor"))
        )
        .groupBy("floor_tenths", "id")
        .agg(F.sum("count").alias("alerts"))
        .groupBy("floor_tenths")
        .agg(*_kpi_aggregates())
    )
    thresholds = create_combinations_df(
        alerts.sparkSession, floor_tenths=range(min_tenths, max_tenths + 1)
    )
    return thresholds.join(kpis, "floor_tenths", "left").fillna(
        0, ["total_alerts", "coins_flagged"]
    )


def alerts_by_date(selected_alerts: DataFrame) -> DataFrame:
    """Count alerts per day, omitting days with no alerts."""
    return selected_alerts.groupBy("event_dt").agg(F.count("*").alias("alerts"))


def build_alert_feed(selected_alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Return each alert with one display symbol and a `newest_rank`; equal timestamps tie."""
    detail_cols = ["event_ts", "curr_price", "mean", "std", "z_score", "event_dt"]
    alerts = with_display_symbol(
        selected_alerts.select("alert_id", "event_id", "id", *detail_cols), events
    )
    ranked = with_rank(alerts, WHOLE_TABLE, -F.unix_micros("event_ts"), "newest_rank")
    return ranked.select(
        "newest_rank", "alert_id", "event_id", "id", "symbol", *detail_cols
    )


def recent_alerts(
    selected_alerts: DataFrame, events: DataFrame, limit: int = 50
) -> DataFrame:
    """Return the latest alerts with rounded values, one row per alert and historical coin label."""
    latest_timestamps = (
        selected_alerts.select("event_ts").orderBy(F.desc("event_ts")).limit(limit)
    )
    # The label join never drops rows, so older alerts can be filtered out before it.
    candidates = selected_alerts.filter(
        F.col("event_ts") >= latest_timestamps.agg(F.min("event_ts")).scalar()
    )
    column_aliases = {
        "curr_price": "price_at_alert",
        "mean": "window_mean",
        "std": "window_std",
        "z_score": "z_score",
    }
    tie_breaks = nulls_last(
        "event_id", "symbol", "name", "z_score", "curr_price", "mean", "std"
    )
    labelled = candidates.join(build_symbol_map(events), "id", "left")
    return first_rows(labelled, [F.desc("event_ts"), *tie_breaks], limit).select(
        "position",
        "event_ts",
        "symbol",
        "name",
        *(F.bround(name, 4).alias(alias) for name, alias in column_aliases.items()),
    )


def find_most_alerted_coins(
    selected_alerts: DataFrame, limit: int = 10, sketch_size: int = 10_000
) -> DataFrame:
    """Find the most alerted coins with a frequent-items sketch, then count their alerts exactly.

    An omitted coin's count exceeds any returned coin's by at most 3 / `sketch_size` of all alerts.
    """
    coins = selected_alerts.select("id").filter(all_not_null("id"))
    top_items, total = coins.selectExpr(
        f"approx_top_k(id, {sketch_size}, {sketch_size})", "count(*)"
    ).first()
    candidates = {coin_id for coin_id, _ in top_items}
    # The sketch omits coins whose counts are within its error bound, so any can pad the result.
    if len(candidates) < limit:
        candidates |= {row.id for row in coins.distinct().orderBy("id").take(limit)}
    alert_counts = (
        coins.filter(f"id IN ({', '.join(map(str, candidates)) or 'NULL'})")
        .groupBy("id")
        .agg(F.count("*").alias("estimated_alerts"))
        .withColumn("total_alerts", F.lit(total).cast("bigint"))
    )
    return first_rows(alert_counts, [F.desc("estimated_alerts"), "id"], limit)


def build_coin_picker(
    symbols: DataFrame,
    axes: DataFrame,
    bounds: DataFrame,
    selected_alerts: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Return one row per symbol with its coin ID, price axis, alert counts and the filter bounds.

    The first three arguments come from `build_symbol_map`, `price_axes` and
    `filter_bounds`. `orphan_alerts` counts the coin's selected alerts that have no
    matching event.
    """
    alert_counts = selected_alerts.groupBy("id", "event_id").count()
    orphan_counts = alert_counts.join(
        events.select("event_id").distinct(), "event_id", "left_anti"
    )
    picker = (
        symbols.filter(all_not_null("symbol"))
        .groupBy("symbol")
        .agg(F.min("id").alias("id"))
    )
    for name, counts in {
        "alerts": alert_counts,
        "orphan_alerts": orphan_counts,
    }.items():
        picker = picker.join(
            counts.groupBy("id").agg(F.sum("count").alias(name)), "id", "left"
        )
    return (
        picker.join(axes, "id", "left")
        .withColumn("bounds", bounds.select(F.struct("*")).scalar())
        .selectExpr(
            "symbol",
            "symbol = bounds.default_symbol AS is_default",
            "id",
            "axis_low",
            "axis_high",
            "zeroifnull(alerts) AS alerts",
            "zeroifnull(orphan_alerts) AS orphan_alerts",
            *(f"bounds.{name}" for name in ("min_date", "max_date", "max_z")),
        )
    )

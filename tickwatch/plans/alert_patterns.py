"""Alert pattern analysis: sessions, market-wide bursts, alert rates and post-alert prices."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions.columns import all_not_null
from tickwatch.functions.numbers import is_finite, is_positive
from tickwatch.functions.times import floor_time, shift_time, utc_date
from tickwatch.operators.components import with_component
from tickwatch.operators.gaps import bucket_with_gaps
from tickwatch.operators.groups import Groups
from tickwatch.operators.joins import lookup_join
from tickwatch.operators.nearby import summarise_spans
from tickwatch.operators.ordered import with_rank
from tickwatch.operators.similarity import find_most_similar_sets
from tickwatch.plans.charts import PRICES
from tickwatch.plans.detection import is_alert, get_eligible_ticks
from tickwatch.session import checkpoint, materialize_scratch_table
from tickwatch.settings import DEFAULT_RULE, POLL_INTERVAL, AnomalyRule


def sessionize_alerts(
    alerts: DataFrame, max_gap: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Return one row per session of a coin's consecutive alerts at most `max_gap` apart."""
    valid_alerts = alerts.filter(all_not_null("id") & is_finite("z_score"))
    session_start = F.when(
        F.col("after_gap") | F.col("previous_ts").isNull(), F.col("first_ts")
    )
    running_window = Window.partitionBy("id").orderBy("slice")
    session_starts = bucket_with_gaps(valid_alerts, "id", "event_ts", max_gap).select(
        "id", "slice", F.max(session_start).over(running_window).alias("start_ts")
    )
    return (
        lookup_join(
            valid_alerts.withColumn("slice", floor_time("event_ts", max_gap)),
            session_starts,
            ["id", "slice"],
        )
        .groupBy("id", "start_ts")
        .agg(
            F.max("event_ts").alias("end_ts"),
            F.count_distinct("alert_id").alias("alerts"),
            F.max("z_score").alias("peak_z"),
            F.expr("min(struct(-z_score, event_ts)).event_ts AS peak_ts"),
        )
    )


def detect_market_bursts(
    events: DataFrame,
    rule: AnomalyRule = DEFAULT_RULE,
    min_coins: int = 3,
    min_share: float = 0.5,
) -> DataFrame:
    """Compute the share of eligible coins that alert in each poll interval, and flag bursts."""
    return (
        get_eligible_ticks(events, rule)
        .groupBy(floor_time("event_ts", POLL_INTERVAL).alias("slot_start"), "id")
        .agg(F.bool_or(is_alert(rule)).alias("alerting"))
        .groupBy("slot_start")
        .agg(
            F.count("*").alias("coins_judged"),
            F.count_if("alerting").alias("coins_alerting"),
        )
        .withColumn("alert_share", F.col("coins_alerting") / F.col("coins_judged"))
        .withColumn(
            "is_burst",
            (F.col("coins_alerting") >= min_coins)
            & (F.col("alert_share") >= min_share),
        )
    )


def compute_post_alert_prices(
    alerts: DataFrame,
    events: DataFrame,
    look_back: timedelta = timedelta(minutes=10),
    horizon: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return the price as of each alert, and the range and last price over the next `horizon`."""
    join_keys = ["id", "event_ts"]
    alert_times = materialize_scratch_table(
        alerts.filter(all_not_null("id")).select(*join_keys).distinct()
    )
    prices = PRICES.points(events).filter(is_positive("price"))
    inclusive_look_back = look_back + timedelta.resolution
    before = summarise_spans(
        alert_times,
        prices,
        PRICES,
        shift_time("event_ts", -inclusive_look_back),
        inclusive_look_back,
    )
    after = summarise_spans(alert_times, prices, PRICES, F.col("event_ts"), horizon)
    return (
        before.selectExpr(*join_keys, "latest AS start_price")
        .join(
            after.selectExpr(*join_keys, "latest AS end_price", "low", "high"),
            join_keys,
        )
        .withColumn("price_ratio", F.col("end_price") / F.col("start_price"))
    )


def compute_daily_alert_rates(events: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute each coin's daily share of distinct events that alerted, and its rank that day."""
    dated_events = events.filter(all_not_null("id", "event_ts")).withColumn(
        "day", utc_date("event_ts")
    )
    alerted_ids = (
        alerts.select("event_id").distinct().withColumn("alerted", F.lit(True))
    )
    rates = checkpoint(
        lookup_join(
            dated_events.select("day", "id", "event_id").distinct(),
            alerted_ids,
            ["event_id"],
        )
        .groupBy("day", "id")
        .agg(F.count("*").alias("events"), F.count("alerted").alias("alerted_events"))
        .withColumn("alert_rate", F.col("alerted_events") / F.col("events"))
    )
    return with_rank(
        rates, Groups.measure(rates, "day"), -F.col("alert_rate"), "day_rank"
    )


def find_co_alert_groups(alerts: DataFrame, min_shared_slots: int = 2) -> DataFrame:
    """Find each coin's most similar partner by alerting poll intervals, and its connected component."""
    slot = F.unix_micros(floor_time("event_ts", POLL_INTERVAL))
    slots = alerts.filter(all_not_null("id", "event_ts")).select("id", slot)
    partners = checkpoint(
        find_most_similar_sets(slots, min_shared_slots).toDF(
            "id", "slots", "partner_id", "similarity"
        )
    )
    edges = partners.filter(all_not_null("partner_id")).select("id", "partner_id")
    members = with_component(partners, "id", edges, "group_id")
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_coins"))
    return lookup_join(members, group_sizes, ["group_id"])

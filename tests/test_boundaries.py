"""Boundary tests for each rule, using synthetic rows and hand-calculated expected results."""

import json
import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.odd_snapshot import SCHEMAS
from tests.support import make_arrow_table, minute, collect_rows
from tickwatch.queries.catalog import all_queries

MICROSECOND = 1 / 60_000_000
WEEK_MINUTES = 7 * 24 * 60

# Twelve values with mean 0 and population standard deviation 1.
BASELINE_VALUES = [-1.0, 1.0] * 6


def make_tick(at, value=0.0, coin=1, **fields):
    key_fields = {"id": coin, "event_id": f"{coin}@{at}", "event_ts": minute(at)}
    return {
        **key_fields,
        "percent_change_1h": value,
        "processing_time": minute(at),
        **fields,
    }


def make_tick_series(values, coin=1, start=0, step=1, **fields):
    return [
        make_tick(start + i * step, value, coin, **fields)
        for i, value in enumerate(values)
    ]


def make_alert(at, z_score=3.0, coin=1, **fields):
    key_fields = {"alert_id": f"{coin}@{at}", "event_id": f"{coin}@{at}", "id": coin}
    return {**key_fields, "event_ts": minute(at), "z_score": z_score, **fields}


def make_message(at, received_at, value=0.0):
    quote = {
        "id": 1,
        "last_updated": minute(at).isoformat(),
        "percent_change_1h": value,
    }
    metadata = {
        "msg_partition": 0,
        "msg_offset": received_at,
        "received_at": minute(received_at),
    }
    return {**metadata, "msg_value": json.dumps(quote)}


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a query on input tables and collects selected columns, sorted."""

    def run_query(query_name, columns, **tables):
        for table, schema in SCHEMAS.items():
            pq.write_table(
                make_arrow_table(schema, tables.get(table, [])),
                tmp_path / f"{table}.parquet",
            )
        result_df = all_queries()[query_name](spark, str(tmp_path)).select(
            *columns.split()
        )
        return [
            tuple(row.values())
            for row in collect_rows(result_df.orderBy(*columns.split()))
        ]

    return run_query


def test_symbol_is_valid_from_first_tick_and_can_recur(answer):
    symbols = {10: "A", 20: "B", 30: "A", 40: "A"}
    events = [
        make_tick(at, name="Coin", symbol=symbol)
        for at, symbol in [*symbols.items(), (20, "C")]
    ]
    versions = answer("symbol_history", "version symbol valid_to", raw_events=events)
    assert versions == [(1, "A", minute(20)), (2, "B", minute(30)), (3, "A", None)]
    alerts = [make_alert(at) for at in (9, 20 - MICROSECOND, 20, 99)]
    labelled_alerts = answer(
        "alerts_with_dated_labels",
        "event_ts symbol",
        raw_events=events,
        raw_alerts=alerts,
    )
    assert [symbol for _, symbol in labelled_alerts] == [None, "A", "B", "A"]


def test_threshold_fitting_requires_twenty_scored_ticks(answer):
    # Constant training ticks all score 0. Coin 1 has 20 scored ticks, so its threshold is 0, not 2.
    training = make_tick_series([5.0] * 31, coin=1) + make_tick_series(
        [5.0] * 30, coin=2
    )
    holdout = [
        t
        for coin in (1, 2)
        for t in make_tick_series([*BASELINE_VALUES[:10], 0.0, 1.0], coin, WEEK_MINUTES)
    ]
    rows = answer(
        "fitted_threshold_alerts", "id z_score", raw_events=training + holdout
    )
    assert rows == [(1, pytest.approx(math.sqrt(11 / 10)))]


def test_market_adjustment_ignores_market_wide_moves_and_forward_fills_sparse_intervals(
    answer,
):
    peers = [
        t
        for coin in (2, 3)
        for t in make_tick_series([0.0] * 11 + [50.0], coin, step=5)
    ]
    target = make_tick_series([*BASELINE_VALUES[:11], 51.0, 53.0], step=5)
    rows = answer(
        "market_adjusted_alerts", "id market_val z_score", raw_events=peers + target
    )
    assert rows == [(1, 50.0, 3.0)]


def test_alternating_series_has_negative_autocorrelation_and_zero_memory_length(answer):
    rows = answer(
        "coin_memory_length",
        "memory_ticks next_tick_acf",
        raw_events=make_tick_series(BASELINE_VALUES),
    )
    assert rows == [(0, pytest.approx(-11 / 12))]


def test_stuck_feed_requires_eleven_distinct_quotes_with_same_value(answer):
    events = make_tick_series([1.0] * 10 + [2.0] * 11 + [1.0]) + [make_tick(0, 1.0)]
    rows = answer(
        "stuck_feed_runs", "first_ts last_ts quotes stuck_value", raw_events=events
    )
    assert rows == [(minute(10), minute(20), 11, 2.0)]


def test_alert_episode_splits_only_when_gap_exceeds_fifteen_minutes(answer):
    alerts = [
        make_alert(0, 5.0),
        make_alert(15, 5.0),
        make_alert(15, 5.0),
        make_alert(30 + MICROSECOND),
    ]
    rows = answer("alert_episodes", "start_ts end_ts alerts peak_ts", raw_alerts=alerts)
    assert rows[0] == (minute(0), minute(15), 2, minute(0)) and len(rows) == 2


def test_feed_gaps_exceed_ten_minutes_and_flag_history_loss_above_one_hour(answer):
    events = [make_tick(at) for at in (0, 10, 70, 131)] + [
        make_tick(15, coin=2),
        make_tick(76, coin=3),
    ]
    rows = answer("feed_gaps", "gap_seconds history_lost outage", raw_events=events)
    assert rows == [(3600.0, False, True), (3660.0, True, False)]


def test_message_exactly_at_allowed_lateness_is_not_late(answer):
    messages = [make_message(100, 100), make_message(85, 101), make_message(39, 102)]
    rows = answer(
        "late_message_audit", "allowed_minutes late_messages", topic_messages=messages
    )
    assert rows == [(5, 2), (15, 1), (60, 1), (180, 0), (360, 0), (1440, 0)]


def test_response_is_counted_only_in_first_matching_category(answer):
    priced_record = {"id": 1, "quote": {"USD": {"price": 2}}}
    valid = {"status": {"error_code": "1"}, "data": [priced_record, {"id": 1}, {}]}
    bodies = [
        [valid],
        {"status": {"error_code": 1}, "data": [priced_record]},
        {"data": {}},
        valid,
    ]
    responses = [
        {"fetched_at": minute(59), "body": json.dumps(body)} for body in bodies
    ]
    columns = "unreadable failed empty good records unpriced_records coins"
    assert answer("poll_health", columns, listing_responses=responses) == [
        (1, 1, 1, 1, 3, 2, 1)
    ]


def test_alert_is_not_orphaned_if_any_duplicate_event_matches(answer):
    events = [
        make_tick(1, price=1.0),
        make_tick(1, price=2.0),
        make_tick(2, price=1.0),
        make_tick(3, id=9),
    ]
    alerts = [make_alert(at, curr_price=2.0) for at in (1, 2, 3, 4)]
    rows = answer(
        "orphan_alerts", "problem candidates", raw_events=events, raw_alerts=alerts
    )
    assert rows == [("no_event", 0), ("other_coin_or_time", 1), ("other_price", 1)]


def test_statistics_audit_tolerance_is_one_thousandth(answer):
    timestamps = f"[{', '.join(['2025-03-01 00:00:00'] * 12)}]"
    fields = {
        "curr_price": 3.0,
        "past_prices": str(BASELINE_VALUES),
        "past_timestamps": timestamps,
    }
    stats = [
        (0.0009, 1.0009, 3.0029),
        (0.0011, 2.0, 3.0),
        (0.0, 1.0011, 3.0),
        (0.0, 1.0, 3.0031),
    ]
    alerts = [
        make_alert(i, z, mean=mean, std=std, **fields)
        for i, (mean, std, z) in enumerate(stats)
    ]
    rows = answer("audit_alert_statistics", "alert_id problem", raw_alerts=alerts)
    assert rows == [("1@1", "wrong_mean"), ("1@2", "wrong_std"), ("1@3", "wrong_z")]


def test_median_detector_is_robust_to_previous_outlier(answer):
    # With a median absolute deviation (MAD) of 1, the threshold is 3.5 * 1.4826 = 5.1891.
    history = [*BASELINE_VALUES[:11], 1000.0]
    events = make_tick_series([*history, 5.19], coin=1) + make_tick_series(
        [*history, 5.18], coin=2
    )
    assert answer("robust_median_alerts", "id baseline spread", raw_events=events) == [
        (1, 0.0, 1.0)
    ]


def test_rolling_zscore_requires_twelve_rows_and_nonzero_variance(answer):
    rows = answer(
        "rolling_zscore",
        "seq rolling_std zscore",
        raw_events=make_tick_series([3.0] * 12 + [-9.0]),
    )
    assert rows[10:12] == [(11, None, None), (12, 0.0, None)]
    assert rows[12] == pytest.approx((13, math.sqrt(12), -11 / math.sqrt(12)))


def test_follow_through_looks_ten_minutes_back_and_sixty_ahead(answer):
    prices = {89: 9.0, 90: 2.0, 101: 0.0, 130: 7.0, 160: 3.0, 161: 8.0}
    events = [make_tick(at, price=price) for at, price in prices.items()]
    rows = answer(
        "alert_follow_through",
        "low high price_ratio",
        raw_events=events,
        raw_alerts=[make_alert(100)],
    )
    assert rows == [(3.0, 7.0, 1.5)]


def test_burst_is_detected_when_three_of_six_coins_alert(answer):
    moves = [2.1, 2.1, 2.1, 2.0, 2.0, 0.0]
    events = [
        t
        for coin, move in enumerate(moves)
        for t in make_tick_series([*BASELINE_VALUES, move], coin, step=5)
    ]
    rows = answer(
        "market_wide_bursts", "slot_start coins_alerting is_burst", raw_events=events
    )
    assert rows == [(minute(55), 0, False), (minute(60), 3, True)]


def test_lag_percentiles_are_not_interpolated(answer):
    events = [
        make_tick(200 - lag, processing_time=minute(200)) for lag in (-1, 1, 180, 181)
    ]
    rows = answer(
        "processing_lag", "min_lag p50_lag p95_lag over_three_hours", raw_events=events
    )
    assert rows == [(-60.0, 60.0, 10_860.0, 1)]


def test_equal_alert_rates_share_a_rank(answer):
    events = [make_tick(at, coin=coin) for coin in (1, 2, 3) for at in (0, 0, 1)]
    alerts = [
        make_alert(0),
        make_alert(0),
        make_alert(1, coin=2),
        make_alert(5, coin=3),
    ]
    rows = answer(
        "alert_rate_by_coin_day",
        "id alert_rate day_rank",
        raw_events=events,
        raw_alerts=alerts,
    )
    assert rows == [(1, 0.5, 1), (2, 0.5, 1), (3, 0.0, 3)]


def test_lagged_copy_of_leader_has_correlation_one_at_that_lag(answer):
    leader = make_tick_series([1.0, 2.0, 6.0], coin=5, step=5, symbol="BTC")
    follower = make_tick_series([10.0, 20.0, 60.0], start=14, step=5, symbol="AAA")
    events = leader + follower + make_tick_series([1.0, 1.0], coin=7, step=5)
    rows = answer("symbol_lead_lag", "id lag pairs correlation", raw_events=events)
    assert {coin for coin, *_ in rows} == {1, 5}
    assert rows[2] == pytest.approx((1, 2, 3, 1.0)) and rows[-1] == pytest.approx(
        (5, 2, 1, -6 / 14)
    )


def test_housekeeping_keeps_expired_event_referenced_by_retained_alert(answer):
    expired = date(2025, 3, 10)
    retained = date(2025, 3, 11)
    events = [
        make_tick(1, event_dt=expired),
        make_tick(2, event_dt=expired),
        make_tick(10 * 1440 - 1),
        make_tick(10 * 1440),
    ]
    alerts = [make_alert(1, event_dt=expired), make_alert(2, event_dt=retained)]
    columns = "store event_dt entries_removed entries_after"
    assert answer(
        "warehouse_housekeeping", columns, raw_events=events, raw_alerts=alerts
    ) == [
        ("raw_alerts", expired, 1, 0),
        ("raw_alerts", retained, 0, 1),
        ("raw_events", None, 1, 1),
        ("raw_events", expired, 1, 1),
    ]

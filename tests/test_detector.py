"""Tests for anomaly detector edge cases and settings validation."""

import math
from datetime import timedelta

import pytest

from tests.support import make_df, minute, collect_rows
from tickwatch.plans.detection import build_alert_lines, explain_ticks
from tickwatch.schemas import EVENT_SCHEMA
from tickwatch.settings import LatenessPolicy, DetectorSettings, AnomalyRule

BASELINE_VALUES = [1.0, 3.0] * 6


def events(spark, values, timestamps=None):
    rows = [
        {"id": 1, "event_id": f"{i:03}", "event_ts": ts, "percent_change_1h": value}
        for i, (value, ts) in enumerate(
            zip(values, timestamps or map(minute, range(len(values))))
        )
    ]
    return make_df(spark, EVENT_SCHEMA, rows)


def explain(spark, values, timestamps=None):
    return collect_rows(
        explain_ticks(events(spark, values, timestamps)).orderBy("event_id")
    )


def test_scoring_requires_more_than_min_points(spark):
    ticks = explain(spark, [*BASELINE_VALUES[:10], 50.0, 500.0])
    assert [tick["status"] for tick in ticks] == ["warming_up"] * 11 + ["alert"]
    assert (ticks[0]["history_size"], ticks[0]["mean"], ticks[0]["std"]) == (
        0,
        None,
        None,
    )


@pytest.mark.parametrize(
    "value, status", [(4.0, "normal"), (4.001, "alert"), (-0.001, "alert")]
)
def test_alert_threshold_is_exclusive_and_two_sided(spark, value, status):
    assert explain(spark, [*BASELINE_VALUES, value])[-1]["status"] == status


@pytest.mark.parametrize("excess, size", [(timedelta(0), 1), (timedelta.resolution, 0)])
def test_lookback_window_lower_bound_is_inclusive(spark, excess, size):
    assert (
        explain(spark, [1.0, 2.0], [minute(7), minute(67) + excess])[-1]["history_size"]
        == size
    )


def test_zero_variance_history_never_alerts_across_period_boundaries(spark):
    tick = explain(spark, [0.1] * 70 + [99.0])[-1]
    assert (tick["status"], tick["mean"], tick["std"], tick["z_score"]) == (
        "flat",
        0.1,
        0.0,
        0.0,
    )


def test_anomalous_value_is_included_in_subsequent_history(spark):
    assert [
        t["status"] for t in explain(spark, [*BASELINE_VALUES, 100.0, 10.0])[-2:]
    ] == ["alert", "normal"]


def test_null_and_non_finite_values_are_skipped_without_suppressing_alerts(spark):
    tick = explain(spark, [*BASELINE_VALUES, None, math.nan, math.inf, 9.0])[-1]
    assert (tick["history_size"], tick["z_score"]) == (12, pytest.approx(7))


def test_zscore_is_numerically_stable_for_nearly_constant_values(spark):
    values = [2.0**20 + value * 2.0**-20 for value in [*BASELINE_VALUES, 9.0]]
    assert explain(spark, values)[-1]["z_score"] == pytest.approx(7, rel=1e-6)


def test_numeric_overflow_in_history_produces_no_alerts(spark):
    assert "alert" not in [
        tick["status"]
        for tick in explain(spark, [-1e308, *BASELINE_VALUES, *BASELINE_VALUES])
    ]


def test_alert_line_lists_history_in_chronological_order(spark):
    df = events(
        spark, [7.0, 1e-5, 2.0, 9.0], [minute(-60), minute(-0.5), minute(5), minute(5)]
    )
    (line,) = collect_rows(build_alert_lines(df, AnomalyRule(min_points=1)))
    assert line["past_vals"] == "[1.0E-5, 2.0]"
    assert line["past_timestamps"] == "[2025-02-28 23:59:30, 2025-03-01 00:05:00]"


@pytest.mark.parametrize(
    "build",
    [
        lambda: AnomalyRule(window=timedelta(0)),
        lambda: AnomalyRule(threshold=math.nan),
        lambda: AnomalyRule(min_points=-1),
        lambda: LatenessPolicy(lateness=timedelta(hours=-1)),
        lambda: DetectorSettings("", "checkpoint"),
        lambda: DetectorSettings("same", "same/"),
        lambda: DetectorSettings("output", "checkpoint", AnomalyRule(metric="name")),
        lambda: DetectorSettings(
            "output", "checkpoint", AnomalyRule(window=timedelta(hours=3))
        ),
        lambda: DetectorSettings("output", "checkpoint", trigger=timedelta(0)),
        lambda: LatenessPolicy(silence=timedelta(hours=-1)),
    ],
)
def test_invalid_settings_are_rejected(build):
    with pytest.raises(ValueError):
        build()

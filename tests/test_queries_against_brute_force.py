"""Test queries with no SQL equivalent using Python references, round trips and holdout accuracy."""

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from tests.support import assert_same_rows, collect_rows, run_sql, get_sample_dir
from tickwatch.queries import dashboard, detection, ingestion, modelling, quality
from tickwatch.queries.sql import get_reference_sql
from tickwatch.schemas import QUOTE_SCHEMA, QUOTE_METRICS

HOUR = timedelta(hours=1)
TICKS_SQL = """
    SELECT id, event_id, event_ts, percent_change_1h AS curr_val FROM raw_events
    WHERE id IS NOT NULL AND event_ts IS NOT NULL AND isfinite(percent_change_1h)
    ORDER BY event_ts, event_id, curr_val
"""


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def query_by_coin(sql, folder):
    return group_rows(run_sql(sql, folder).to_pylist(), lambda row: row["id"])


def mean_and_std(values):
    is_constant = min(values) == max(values)
    return (
        (values[0], 0.0)
        if is_constant
        else (float(np.mean(values)), float(np.std(values)))
    )


def test_published_messages_match_listing_quotes(spark, folder):
    def get_typed_field(parent, name, *types):
        value = parent.get(name) if isinstance(parent, dict) else None
        return value if type(value) in types else None

    expected = []
    for response in run_sql("FROM listing_responses", folder).to_pylist():
        try:
            data = get_typed_field(json.loads(response["body"] or ""), "data", list)
        except ValueError:
            continue
        for position, element in enumerate(data or []):
            usd = get_typed_field(get_typed_field(element, "quote", dict), "USD", dict)
            row = {
                name: get_typed_field(usd, name, int, float) for name in QUOTE_METRICS
            }
            row |= {
                name: get_typed_field(element, name, str) for name in ("name", "symbol")
            }
            row["id"] = get_typed_field(element, "id", int)
            row["last_updated"] = get_typed_field(usd, "last_updated", str)
            row |= {"response_id": response["response_id"], "position": position}
            expected.append({**row, "msg_key": row["symbol"] or None})

    published = collect_rows(ingestion.publish_listing_messages(spark, folder))
    for row in published:
        assert json.loads(row.pop("msg_value")) == {
            name: row[name] for name in QUOTE_SCHEMA.names
        }
    assert_same_rows(published, expected, tolerance=0)


def test_clean_baseline_excludes_earlier_alerts(spark, folder):
    expected = []
    for ticks in query_by_coin(TICKS_SQL, folder).values():
        history = []
        for seq, tick in enumerate(ticks, start=1):
            history = [
                past for past in history if tick["event_ts"] - past["event_ts"] <= HOUR
            ]
            mean, std = mean_and_std([past["curr_val"] for past in history] or [0.0])
            if (
                len(history) > 10
                and std
                and (z := abs(tick["curr_val"] - mean) / std) > 2
            ):
                stats = {
                    "history_size": len(history),
                    "mean": mean,
                    "std": std,
                    "z_score": z,
                }
                expected.append({**tick, **stats, "seq": seq})
            else:
                history.append(tick)
    assert_same_rows(detection.clean_baseline_alerts(spark, folder), expected)


def test_ewma_alerts_match_recurrence(spark, folder):
    expected, alpha = [], 2 / 13
    for ticks in query_by_coin(TICKS_SQL, folder).values():
        for seq, (previous, tick) in enumerate(pairwise([None, *ticks]), start=1):
            if previous is None or tick["event_ts"] - previous["event_ts"] > HOUR:
                history_size = 1
                mean = tick["curr_val"]
                variance = 0.0
                continue
            delta = tick["curr_val"] - mean
            std = math.sqrt(variance)
            if history_size > 10 and std and (z := abs(delta) / std) > 2:
                expected.append(
                    {**tick, "seq": seq, "mean": mean, "std": std, "z_score": z}
                )
            history_size = history_size + 1
            mean = mean + alpha * delta
            variance = (1 - alpha) * (variance + alpha * delta * delta)
    assert_same_rows(detection.ewma_alerts(spark, folder), expected)


def test_sigma_clipping_iterates_until_no_outliers_remain(spark, folder):
    ticks = run_sql(TICKS_SQL, folder).to_pylist()
    expected = []
    for (coin, day), group in group_rows(
        ticks, lambda t: (t["id"], t["event_ts"].date())
    ).items():
        values, iterations = [tick["curr_val"] for tick in group], 0
        while True:
            mean, std = mean_and_std(values)
            inliers = [value for value in values if abs(value - mean) <= 3 * std]
            if inliers == values:
                break
            values, iterations = inliers, iterations + 1
        counts = {"ticks": len(group), "kept": len(values), "rounds": iterations}
        expected.append({"id": coin, "day": day, **counts, "mean": mean, "std": std})
    assert max(row["rounds"] for row in expected) > 1
    assert_same_rows(detection.sigma_clipped_baselines(spark, folder), expected)


def test_zscore_quantile_rank_error_is_within_half_a_percent(spark, folder):
    scores = run_sql(
        f"FROM ({get_reference_sql('zscore_tick_scores')}) WHERE z_score >= 0", folder
    )
    ticks_by_day = group_rows(scores.to_pylist(), lambda tick: tick["event_ts"].date())
    estimates = collect_rows(detection.approx_zscore_quantiles(spark, folder))
    assert Counter(row["day"] for row in estimates) == dict.fromkeys(ticks_by_day, 4)
    for row in estimates:
        values = [tick["z_score"] for tick in ticks_by_day[row["day"]]]
        percentile_bounds = [row["percentile"] - 0.5, row["percentile"] + 0.5]
        low, high = np.percentile(values, percentile_bounds, method="inverted_cdf")
        assert row["judged"] == len(values)
        assert low * (1 - 1e-6) <= row["z_estimate"] <= high * (1 + 1e-6)


def test_distinct_counts_are_within_five_percent(spark, folder):
    events = run_sql("FROM raw_events WHERE event_dt IS NOT NULL", folder).to_pylist()
    estimates = collect_rows(quality.approx_distinct_events(spark, folder))
    row_counts = {row["event_dt"]: row["total_rows"] for row in estimates}
    assert row_counts == Counter(event["event_dt"] for event in events)
    for row in estimates:
        for period, days in (("day", 1), ("week", 7)):
            window_events = [
                e for e in events if 0 <= (row["event_dt"] - e["event_dt"]).days < days
            ]
            for name, column in (("events", "event_id"), ("coins", "id")):
                exact = len({event[column] for event in window_events} - {None})
                assert row[f"{name}_{period}"] == pytest.approx(exact, rel=0.05, abs=2)


def test_most_alerted_coins_are_exact_within_sketch_capacity(spark, folder):
    alerts_sql = (
        "FROM raw_alerts WHERE id IS NOT NULL AND isfinite(z_score) AND z_score >= 3"
    )
    counts = {
        coin: len(alerts) for coin, alerts in query_by_coin(alerts_sql, folder).items()
    }
    top_coins = collect_rows(
        dashboard.approx_most_alerted(spark, folder).orderBy("position")
    )
    assert [row["estimated_alerts"] for row in top_coins] == sorted(
        counts.values(), reverse=True
    )[:10]
    assert top_coins == sorted(
        top_coins, key=lambda row: (-counts[row["id"]], row["id"])
    )
    assert {row["total_alerts"] for row in top_coins} == {sum(counts.values())}


def test_tail_fits_reach_grid_search_likelihood(spark, folder):
    def mean_log_density(returns, dof, scales):
        log_gamma_ratio = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
        mean_log_term = np.log1p(np.divide.outer(returns, scales) ** 2 / dof).mean(
            axis=0
        )
        return (
            log_gamma_ratio
            - np.log(scales * math.sqrt(dof * math.pi))
            - (dof + 1) / 2 * mean_log_term
        )

    prices_sql = """
        SELECT id, event_ts, price FROM raw_events
        WHERE id IS NOT NULL AND event_ts IS NOT NULL AND isfinite(price) AND price > 0 ORDER BY ALL
    """
    returns_by_coin = {
        coin: [
            math.log(current["price"] / previous["price"])
            for previous, current in pairwise(series)
            if current["event_ts"] - previous["event_ts"] <= HOUR / 6
            and current["price"] != previous["price"]
        ]
        for coin, series in query_by_coin(prices_sql, folder).items()
    }
    fits = collect_rows(modelling.fit_return_tails(spark, folder))
    sample_sizes = {
        coin: len(returns)
        for coin, returns in returns_by_coin.items()
        if len(returns) >= 30
    }
    assert {fit["id"]: fit["returns"] for fit in fits} == sample_sizes
    for fit in fits:
        returns = np.array(returns_by_coin[fit["id"]])
        fitted_log_density = mean_log_density(
            returns, fit["degrees_of_freedom"], fit["scale"]
        )
        scales = np.median(abs(returns)) * np.geomspace(0.2, 5, 400)
        grid_max = max(
            mean_log_density(returns, dof, scales).max()
            for dof in np.geomspace(2, 50, 90)
        )
        assert 2 <= fit["degrees_of_freedom"] <= 50
        assert fit["mean_log_density"] == pytest.approx(fitted_log_density, abs=1e-9)
        assert fitted_log_density >= grid_max - 0.0005


def test_clusters_are_stable_and_no_worse_than_volatility_quartiles(spark, folder):
    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    features_sql = """
        SELECT id, log10(stddev_pop(percent_change_1h)) AS log_volatility,
            log10(avg(volume_24h)) AS log_volume
        FROM raw_events
        WHERE id IS NOT NULL AND isfinite(percent_change_1h + volume_24h) AND volume_24h > 0
        GROUP BY id HAVING count(*) >= 12 AND count(DISTINCT percent_change_1h) > 1
    """
    clustered_df = modelling.coin_behaviour_clusters(spark, folder)
    coins = collect_rows(clustered_df.orderBy("log_volatility", "id"))
    assert_same_rows(modelling.coin_behaviour_clusters(spark, folder), coins)
    labels = np.array([coin.pop("cluster") for coin in coins])
    assert_same_rows(coins, run_sql(features_sql, folder).to_pylist())
    assert set(labels) == {0, 1, 2, 3}

    points = np.array([[coin["log_volatility"], coin["log_volume"]] for coin in coins])
    clusters = [points[labels == label] for label in range(4)]
    distances = np.array(
        [np.linalg.norm(points - c.mean(axis=0), axis=1) for c in clusters]
    )
    assert (distances[labels, range(len(points))] <= distances.min(axis=0) + 0.01).all()
    assert (
        compute_inertia(clusters) <= compute_inertia(np.array_split(points, 4)) + 1e-9
    )


def test_multivariate_outliers_match_mahalanobis_reference(spark, folder):
    vectors_sql = """
        SELECT id, event_id, event_ts,
            [percent_change_1h, percent_change_24h, volume_change_24h] AS v
        FROM raw_events
        WHERE id IS NOT NULL AND event_ts IS NOT NULL AND isfinite(v[1] + v[2] + v[3])
    """
    expected = []
    for rows in query_by_coin(vectors_sql, folder).values():
        training = np.array(
            [row["v"] for row in rows if row["event_ts"] < modelling.SPLIT]
        )
        if len(training) < 20 or not np.ptp(training, axis=0).all():
            continue
        if np.linalg.det(np.corrcoef(training.T)) <= 0.0001:
            continue
        precision = np.linalg.inv(np.cov(training.T, bias=True))
        for row in rows:
            centred = row.pop("v") - training.mean(axis=0)
            distance = float(centred @ precision @ centred)
            if row["event_ts"] >= modelling.SPLIT and distance > 16.27:
                expected.append(
                    {**row, "train_rows": len(training), "distance": distance}
                )
    assert expected
    assert_same_rows(modelling.multivariate_anomaly_model(spark, folder), expected)


def build_labelled_examples(folder):
    sql = f"""
        SELECT id, event_ts, history_size, z_score, lead(z_score) OVER w > 2 AS label,
            lead(event_ts) OVER w < TIMESTAMPTZ '{modelling.SPLIT}' AS training
        FROM ({get_reference_sql("zscore_tick_scores")})
        WINDOW w AS (PARTITION BY id ORDER BY event_ts, history_size)
        QUALIFY z_score IS NOT NULL AND label IS NOT NULL
    """
    examples = group_rows(
        run_sql(sql, folder).to_pylist(), lambda row: row.pop("training")
    )
    return examples[True], examples[False]


def test_early_warning_scores_exactly_the_holdout_examples(spark, folder):
    predictions = collect_rows(modelling.predict_next_alert(spark, folder))
    assert all(0 <= row.pop("probability") <= 1 for row in predictions)
    assert_same_rows(predictions, build_labelled_examples(folder)[1])


def test_early_warning_beats_training_base_rate_on_holdout_days(spark):
    folder = get_sample_dir("sf0.01")
    base_rate = np.mean([row["label"] for row in build_labelled_examples(folder)[0]])
    predictions = modelling.predict_next_alert(spark, folder).toArrow()
    labels = predictions["label"].to_numpy().astype(float)
    brier_score = np.mean((predictions["probability"].to_numpy() - labels) ** 2)
    assert brier_score <= 0.9 * np.mean((base_rate - labels) ** 2)

"""Compare the generic operators with plain Python references, under default and hot-key plans."""

import random
import statistics
from collections import Counter
from datetime import timedelta
from operator import itemgetter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tests.support import assert_same_rows, make_df, minute, collect_rows
from tickwatch.operators import arrival, groups, ordered
from tickwatch.operators.arrival import with_arrival_baseline, with_arrival_history
from tickwatch.operators.clipping import sigma_clip
from tickwatch.operators.components import with_component
from tickwatch.operators.fading import with_ewma_baseline
from tickwatch.operators.groups import MIN_HOT_ROWS, Groups
from tickwatch.operators.histories import with_history_lists
from tickwatch.operators.kmeans import kmeans
from tickwatch.operators.lagged import sum_lagged_products
from tickwatch.operators.nearby import summarise_spans, with_nearest_value
from tickwatch.operators.series import Series
from tickwatch.operators.set_search import find_best_matches
from tickwatch.operators.similarity import find_most_similar_sets
from tickwatch.operators.summaries import highest, total
from tickwatch.operators.trailing import (
    BASELINE_TASK_ROWS,
    with_baseline,
    with_baselines,
    with_indexed_baseline,
)
from tickwatch.schemas import DOUBLE, TIME, LONG, build_schema
from tickwatch.session import temporary_conf

POINT_SCHEMA = build_schema(key=LONG, at=TIME, turn=LONG, value=DOUBLE)
SERIES = Series(("key",), "at", "value", ("turn",))
PAIR_SCHEMA = build_schema(left=LONG, right=LONG)
HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def points():
    """Return skewed points: most have key 0 and fall in one hour, with many tied timestamps."""
    rng = random.Random(0)
    key_minutes = [(0, rng.randrange(60, 120)) for _ in range(100)] + [(0, 90)] * 120
    key_minutes += [(rng.randrange(4), rng.randrange(200)) for _ in range(120)]
    rng.shuffle(key_minutes)
    return [
        {"key": key, "at": minute(offset), "turn": i, "value": rng.gauss(0, 1)}
        for i, (key, offset) in enumerate(key_minutes)
    ]


def get_points_with_same_key(points, point):
    return [other for other in points if other["key"] == point["key"]]


def compute_baseline(history):
    values = [point["value"] for point in history]
    mean, std = (
        (statistics.fmean(values), statistics.pstdev(values))
        if values
        else (None, None)
    )
    return {"history_size": len(values), "mean": mean, "std": std}


def test_only_heavily_skewed_keys_are_hot(spark, points):
    df = make_df(spark, POINT_SCHEMA, points)
    assert Groups.measure(df, "key").hot_keys is None
    with temporary_conf(spark, {MIN_HOT_ROWS: "1"}):
        assert collect_rows(Groups.measure(df, "key").hot_keys) == [{"key": 0}]


def test_hot_key_threshold_is_capped_regardless_of_table_size(spark, monkeypatch):
    monkeypatch.setattr(groups, "MAX_ORDINARY_ROWS", 99)
    df = spark.range(5099).selectExpr("id DIV 100 AS key")
    with temporary_conf(spark, {MIN_HOT_ROWS: "1"}):
        group_stats = Groups.measure(df, "key")
    assert (group_stats.max_rows, group_stats.hot_keys.count()) == (99, 50)


def test_multi_window_baselines_match_single_window_baselines(
    spark, points, either_plan
):
    df = make_df(spark, POINT_SCHEMA, points)
    windows = [timedelta(minutes=1), timedelta(seconds=150)]
    columns = ["key", "value", "history_size", "mean", "std"]
    expected = [
        {**row, "window": window.seconds * 1_000_000}
        for window in windows
        for row in collect_rows(with_baseline(df, SERIES, window).select(*columns))
    ]
    assert_same_rows(with_baselines(df, SERIES, windows), expected)


@pytest.mark.parametrize("keys, minutes", [(200, 600), (1, 1500), (1, 20)])
def test_multi_window_baselines_limit_rows_per_task(spark, keys, minutes):
    rng, windows = random.Random(0), [HOUR / 2, HOUR]
    points = [
        {
            "key": i % keys,
            "at": minute(rng.randrange(minutes)),
            "turn": i,
            "value": i % 7,
        }
        for i in range(3000)
    ]
    df = make_df(spark, POINT_SCHEMA, points)
    expected = collect_rows(with_baselines(df, SERIES, windows))
    with temporary_conf(spark, {BASELINE_TASK_ROWS: "600"}):
        actual = with_baselines(df, SERIES, windows).withColumn(
            "task", F.spark_partition_id()
        )
        actual = collect_rows(actual)
    assert max(Counter(row.pop("task") for row in actual).values()) <= 900
    assert_same_rows(actual, expected)


def test_ewma_baseline_matches_recurrence_across_blocks(spark, either_plan):
    rng = random.Random(0)
    alpha = 0.9
    points = []
    expected = []
    for i in range(3000):
        value = rng.gauss(0, 1)
        if i in (0, 1700):
            mean, variance = value, 0.0
        points.append({"key": 0, "at": minute(i + 61 * (i >= 1700)), "value": value})
        expected.append({"seq": i + 1, "mean": mean, "std": variance**0.5})
        delta = value - mean
        mean = mean + alpha * delta
        variance = (1 - alpha) * (variance + alpha * delta**2)
    actual_df = with_ewma_baseline(
        make_df(spark, POINT_SCHEMA, points), SERIES, alpha, HOUR
    )
    assert_same_rows(actual_df.select("seq", "mean", "std"), expected)


def test_row_numbering_spreads_duplicate_rows_across_tasks(spark):
    duplicates_df = spark.range(0, 4000, 1, 8).selectExpr(
        "CAST(NULL AS bigint) AS key", "0 AS at"
    )
    conf = {MIN_HOT_ROWS: "1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with temporary_conf(spark, conf):
        numbered_df = ordered.with_sequence(
            duplicates_df, Groups.measure(duplicates_df, "key"), ["at"]
        )
        rows = collect_rows(numbered_df.withColumn("task", F.spark_partition_id()))
    assert sorted(row["seq"] for row in rows) == list(range(1, 4001))
    assert len({row["task"] for row in rows}) >= 3


def test_ties_share_a_rank_across_partitions(spark, points, either_plan):
    df = make_df(spark, POINT_SCHEMA, points)
    conf = {"spark.sql.shuffle.partitions": "16"}
    with temporary_conf(spark, conf):
        ranked = collect_rows(
            ordered.with_rank(df, Groups.measure(df, "key"), F.col("at"), "rank")
        )
    expected = [
        {
            **p,
            "rank": 1
            + sum(q["at"] < p["at"] for q in get_points_with_same_key(points, p)),
        }
        for p in points
    ]
    assert_same_rows(ranked, expected)


def test_running_aggregates_cover_the_whole_group(spark, points, either_plan):
    df = make_df(spark, POINT_SCHEMA, points)
    actual_df = ordered.with_running_aggregates(
        df,
        Groups.measure(df, "key"),
        ["turn"],
        {"sum": total("value")},
        {"top": highest("at")},
    )
    expected = [
        {
            **p,
            "sum": sum(
                q["value"]
                for q in get_points_with_same_key(points, p)
                if q["turn"] < p["turn"]
            ),
            "top": max(
                (
                    q["at"]
                    for q in get_points_with_same_key(points, p)
                    if q["turn"] > p["turn"]
                ),
                default=None,
            ),
        }
        for p in points
    ]
    assert_same_rows(actual_df, expected)


def test_rolling_windows_span_block_boundaries(spark, points, either_plan):
    df = make_df(spark, POINT_SCHEMA, points)
    actual_df = ordered.with_rolling_columns(
        df,
        Groups.measure(df, "key"),
        ["turn"],
        7,
        lambda w: {"back": F.lag("turn", 7).over(w)},
    )
    expected = []
    for point in points:
        prior_indices = [None] * 7 + [
            q["turn"]
            for q in get_points_with_same_key(points, point)
            if q["turn"] < point["turn"]
        ]
        expected.append(
            {**point, "seq": len(prior_indices) - 6, "back": prior_indices[-7]}
        )
    assert_same_rows(actual_df, expected)


def get_trailing_history(points, p):
    earlier = [
        q
        for q in get_points_with_same_key(points, p)
        if (q["at"], q["turn"]) < (p["at"], p["turn"])
    ]
    return sorted(
        (q for q in earlier if p["at"] - q["at"] <= HOUR), key=itemgetter("at", "turn")
    )


def test_trailing_baselines(spark, points, either_plan):
    actual_df = with_baseline(make_df(spark, POINT_SCHEMA, points), SERIES, HOUR)
    assert_same_rows(
        actual_df,
        [{**p, **compute_baseline(get_trailing_history(points, p))} for p in points],
    )


@pytest.mark.parametrize("chunk_points", [1, 7])
def test_history_lists_are_assembled_from_multiple_chunks(
    spark, points, either_plan, chunk_points
):
    indexed_df = with_indexed_baseline(
        make_df(spark, POINT_SCHEMA, points), SERIES, HOUR
    )
    text_columns = {"turns": F.col("turn").cast("string")}
    actual_df = with_history_lists(
        indexed_df, F.col("value") > -1, SERIES, HOUR, text_columns, chunk_points
    )
    histories = [
        (p, get_trailing_history(points, p)) for p in points if p["value"] > -1
    ]
    assert any(not history for _, history in histories)
    expected = [
        {**p, **compute_baseline(h), "turns": str([q["turn"] for q in h])}
        for p, h in histories
    ]
    assert_same_rows(actual_df, expected)


def test_lagged_products_span_block_boundaries(spark, points, either_plan):
    expected = []
    for key in range(4):
        series = sorted(
            get_points_with_same_key(points, {"key": key}), key=itemgetter("at", "turn")
        )
        centred = [
            point["value"] - compute_baseline(series)["mean"] for point in series
        ]
        for lag in range(41):
            product_sum = sum(
                earlier * later for earlier, later in zip(centred, centred[lag:])
            )
            expected.append(
                {"key": key, "lag": lag, "size": len(series), "products": product_sum}
            )
    assert_same_rows(
        sum_lagged_products(make_df(spark, POINT_SCHEMA, points), SERIES, 40), expected
    )


def test_arrival_baselines_handle_out_of_order_points(spark, points, either_plan):
    def get_history(p):
        arrived = [
            q for q in get_points_with_same_key(points, p) if q["turn"] < p["turn"]
        ]
        return [q for q in arrived if p["at"] - HOUR <= q["at"] <= p["at"]]

    existing_df = make_df(spark, POINT_SCHEMA, points[:90]).drop("turn")
    new_df = make_df(spark, POINT_SCHEMA, points[90:])
    actual_df = with_arrival_baseline(new_df, existing_df, SERIES, ["turn"], HOUR)
    assert_same_rows(
        actual_df,
        [{**point, **compute_baseline(get_history(point))} for point in points[90:]],
    )


@pytest.mark.parametrize("most_points", [1000, 100, 1])
def test_arrival_histories_in_sparse_and_dense_time_ranges(
    spark, points, monkeypatch, most_points
):
    monkeypatch.setattr(arrival, "_MAX_STRETCH_POINTS", most_points)
    window = timedelta(minutes=20)
    probes = points[90::2]

    def get_history(p):
        arrived = sorted(
            (q["at"], q["turn"])
            for q in get_points_with_same_key(points, p)
            if q["turn"] < p["turn"]
        )
        return [index for ts, index in arrived if p["at"] - window <= ts <= p["at"]]

    def make_numbered_df(rows):
        return make_df(spark, POINT_SCHEMA, rows).withColumn(
            "number", F.expr("if(turn < 90, NULL, turn)")
        )

    text_columns = {"turns": F.col("turn").cast("string")}
    probes_df = make_numbered_df(probes)
    points_df = make_numbered_df(points)
    actual_df = with_arrival_history(
        probes_df, points_df, SERIES, ["number"], window, text_columns
    )
    expected = [
        {**point, "turns": str(get_history(point))}
        for point in probes
        if get_history(point)
    ]
    assert_same_rows(actual_df.drop("number"), expected)


def test_nearest_value_breaks_ties_by_earlier_time_then_lower_value(
    spark, points, either_plan
):
    tolerance = timedelta(minutes=1)

    def find_nearest_value(probe):
        candidates = [
            (abs(q["at"] - probe["at"]), q["at"], q["value"])
            for q in get_points_with_same_key(points, probe)
        ]
        return min((c for c in candidates if c[0] <= tolerance), default=[None])[-1]

    probes = [
        {"key": key, "at": minute(half_minutes / 2)}
        for key in (0, 1, 9)
        for half_minutes in range(-4, 410)
    ]
    actual_df = with_nearest_value(
        make_df(spark, POINT_SCHEMA[:2], probes),
        F.col("at"),
        make_df(spark, POINT_SCHEMA, points),
        SERIES,
        tolerance,
    )
    assert_same_rows(
        actual_df,
        [{**probe, "nearest_value": find_nearest_value(probe)} for probe in probes],
    )


def test_spans_exclude_their_start_and_include_their_end(spark, points, either_plan):
    def summarise_span(probe):
        in_span = [
            q
            for q in get_points_with_same_key(points, probe)
            if probe["at"] < q["at"] <= probe["at"] + HOUR
        ]
        values = [
            value for _, value in sorted((q["at"], q["value"]) for q in in_span)
        ] or [None]
        return {"low": min(values), "high": max(values), "latest": values[-1]}

    probes = [
        {"key": key, "at": minute(offset)}
        for key in (0, 1, 9)
        for offset in range(-70, 210, 5)
    ]
    spans_df = summarise_spans(
        make_df(spark, POINT_SCHEMA[:2], probes),
        make_df(spark, POINT_SCHEMA, points),
        SERIES,
        F.col("at"),
        HOUR,
    )
    assert_same_rows(spans_df, [{**probe, **summarise_span(probe)} for probe in probes])


def test_sigma_clip_keeps_constant_and_boundary_values(spark, either_plan):
    values_by_key = {0: [0.1] * 90 + [0.7] * 10, 1: [0.1] * 40 + [5.0, 500.0], 2: [0.3]}
    rows = [
        {"key": key, "value": value}
        for key, values in values_by_key.items()
        for value in values
    ]
    expected = [
        {"key": 0, "size": 100, "kept": 100, "rounds": 0, "mean": 0.16, "std": 0.18},
        {"key": 1, "size": 42, "kept": 40, "rounds": 2, "mean": 0.1, "std": 0.0},
        {"key": 2, "size": 1, "kept": 1, "rounds": 0, "mean": 0.3, "std": 0.0},
    ]
    assert_same_rows(
        sigma_clip(make_df(spark, POINT_SCHEMA, rows), ["key"], "value", 3), expected
    )


@pytest.mark.parametrize("links_per_task", [60, 1000])
def test_connected_components_follow_long_chains_across_partitions(
    spark, links_per_task
):
    chain = random.Random(0).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(400, 450)), (7, 7)]
    edges_df = make_df(
        spark, PAIR_SCHEMA, [{"left": left, "right": right} for left, right in edges]
    )
    with temporary_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        nodes_df = with_component(
            spark.range(501), "id", edges_df, "component", links_per_task
        )
        actual = dict(nodes_df.collect())
    component_by_node = dict.fromkeys(chain, 0) | dict.fromkeys(
        [*range(400, 450), 500], 400
    )
    assert actual == {node: component_by_node.get(node, node) for node in range(501)}


@pytest.mark.parametrize("rare_owners", [0, 12, 1000])
def test_most_similar_sets_do_not_depend_on_rare_item_threshold(spark, rare_owners):
    rng = random.Random(0)
    sets = {
        owner: {item for item in range(40) if rng.random() < 0.8 / (1 + item / 2)}
        or {99}
        for owner in range(70)
    }
    sets |= {owner: sets[owner % 5] for owner in range(70, 80)} | {
        80: {0, 1},
        81: {0, 1},
    }
    expected = []
    for owner, item_set in sets.items():
        candidates = [
            (o, s) for o, s in sets.items() if o != owner and len(item_set & s) >= 2
        ]
        ranking = [(-len(item_set & s) / len(item_set | s), o) for o, s in candidates]
        score, best_match = min(ranking, default=(0, None))
        expected.append(
            {
                "owner": owner,
                "size": len(item_set),
                "partner": best_match,
                "similarity": -score or None,
            }
        )
    memberships = [
        {"left": owner, "right": item}
        for owner, items in sets.items()
        for item in items
    ]
    assert_same_rows(
        find_most_similar_sets(
            make_df(spark, PAIR_SCHEMA, memberships * 2), 2, rare_owners
        ),
        expected,
    )


def test_best_matches_are_found_across_shards(spark):
    rng = random.Random(0)
    sets = {name: set(rng.sample(range(12), rng.randint(3, 6))) for name in range(40)}
    rows = [
        {
            "name": name,
            "items": sorted(items),
            "size": len(items),
            "needed": 1 + name % 3,
        }
        for name, items in sets.items()
    ]
    expected = []
    for row, item_set in zip(rows, sets.values()):
        candidates = [
            (n, s)
            for n, s in sets.items()
            if s is not item_set and len(item_set & s) >= row["needed"]
        ]
        for score, match in sorted(
            (-len(item_set & s) / len(item_set | s), n) for n, s in candidates
        )[:1]:
            expected.append({"name": row["name"], "match": match, "similarity": -score})
    schema = build_schema(name=LONG, items=ArrayType(LONG), size=LONG, needed=LONG)
    probes_df = make_df(spark, schema, rows).withColumn("to_reach", F.lit(0.0))
    actual_df = find_best_matches(probes_df, make_df(spark, schema, rows), shard_size=3)
    assert_same_rows(actual_df, expected)


def test_kmeans_reseeds_empty_clusters(spark):
    df = make_df(
        spark,
        POINT_SCHEMA,
        [{"value": value} for value in [0.0] * 30 + [5.0, 6.0, 9.0]],
    )
    cluster_col = kmeans(df, ["value"], 4, start=F.lit(0), tolerance=0.01)
    assert sorted(
        row["count"] for row in df.groupBy(cluster_col).count().collect()
    ) == [1, 1, 1, 30]

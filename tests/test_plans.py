"""Test the physical plan properties that performance at scale depends on."""

import re
from datetime import date

import pytest

from tests.support import HOT
from tickwatch.operators.joins import lookup_join
from tickwatch.plans import backtests, detection, prompt_detection, tuning
from tickwatch.plans.dashboard import AlertFilter, alerts_by_date
from tickwatch.queries.loading import upsert_events
from tickwatch.session import run_concurrently, temporary_conf
from tickwatch.settings import DEFAULT_LATENESS_POLICY
from tickwatch.sources.messages import decode_valid_events
from tickwatch.sources.warehouse import EVENTS_TABLE, Transaction, event_date_in


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with temporary_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("build", [detection.find_alerts, tuning.rolling_statistics])
def test_scoring_prunes_columns_shuffles_once_and_uses_no_python_udfs(
    snapshot, plan_of, build
):
    plan = plan_of(build(snapshot.events))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "event_id",
        "id",
        "event_ts",
        "percent_change_1h",
    ]
    assert plan.count("Exchange") == 1
    assert not re.search("Python|InArrow|Join", plan)


def test_detector_partitions_by_coin_and_period_without_sliding_frames(
    snapshot, plan_of
):
    plan = plan_of(detection.find_alerts(snapshot.events))
    assert re.search(r"hashpartitioning\(id#\w+, _period#", plan)
    assert set(re.findall(r"RowFrame, ([^,]*),", plan)) == {"unboundedpreceding$()"}
    assert "RangeFrame" not in plan


def test_backtest_shuffles_ticks_once_for_all_windows(snapshot, plan_of):
    plan = plan_of(backtests.compare_settings(snapshot.events))
    scoring_subplan = plan[plan.index("Window") :]
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)#\w+, (\w+)#", scoring_subplan
    ) == [("id", "_block")]


def test_arrival_scoring_shuffles_ticks_once(snapshot, plan_of):
    events_df = decode_valid_events(snapshot.messages, DEFAULT_LATENESS_POLICY.lateness)
    plan = plan_of(prompt_detection.score_on_arrival(events_df, events_df.limit(0)))
    assert re.findall(r"Exchange \w+\((\w+)#\w+, (\w+)#", plan) == [("id", "_period")]
    assert "ExistingRDD" not in plan


def test_arrival_alerts_do_not_shuffle_history_list_chunks(spark, snapshot, plan_of):
    events_df = decode_valid_events(snapshot.messages, DEFAULT_LATENESS_POLICY.lateness)
    with temporary_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(
            prompt_detection.build_arrival_alert_lines(events_df, events_df.limit(0))
        )
    assert "Exchange" not in plan[: plan.index("Join")]
    assert plan.count("Exchange") == 2


def test_all_rolling_windows_share_one_short_frame(snapshot, plan_of):
    plan = plan_of(tuning.rolling_statistics(snapshot.events))
    assert plan.count("var_pop(") == 1


def test_hot_keys_are_split_without_cross_join_or_single_partition(
    spark, snapshot, plan_of
):
    with temporary_conf(spark, HOT):
        plan = plan_of(detection.find_alerts(snapshot.events))
    assert "_piece" in plan
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan)


def test_dashboard_filters_use_partition_pruning_and_predicate_pushdown(
    snapshot, warehouse, plan_of
):
    alerts_df = warehouse.store("alerts", snapshot.alerts, by="event_dt")
    plan = plan_of(
        alerts_by_date(
            AlertFilter(date(2025, 3, 8), date(2025, 3, 9)).select(alerts_df)
        )
    )
    assert re.search(r"PartitionFilters: [^]]*>= 2025-03-08", plan)
    assert re.search(r"PushedFilters: [^]]*GreaterThanOrEqual\(z_score,3.0\)", plan)


def test_event_date_filter_prunes_partitions(snapshot, warehouse, plan_of):
    events_df = warehouse.store("events", snapshot.events, by="event_dt")
    plan = plan_of(events_df.filter(event_date_in({"2025-03-08", None})))
    assert re.search(r"PartitionFilters: [^]]*2025-03-08", plan)


def test_lookup_join_uses_skew_join_when_broadcast_is_disabled(spark, plan_of):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) key", "xxhash64(id) size"
    )
    with temporary_conf(spark, skew_conf):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        aggregated_df = joined_df.groupBy("key").max("size", "count")
        aggregated_df.collect()
        assert "skew=true" in plan_of(aggregated_df)


def test_upsert_does_not_shuffle_target_table_by_key(
    spark, odd_folder, plan_of, monkeypatch
):
    plans = []
    original_replace_days = Transaction.replace_days

    def capture_plan_and_replace_days(txn, table, df, days):
        plans.append(plan_of(df))
        original_replace_days(txn, table, df, days)

    monkeypatch.setattr(Transaction, "replace_days", capture_plan_and_replace_days)
    with temporary_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans.append(plan_of(upsert_events(spark, odd_folder)))
    assert len(plans) == 2
    for plan in plans:
        shuffled_locations = re.findall(
            r"Exchange hashpartitioning.*?Location: ([^]]*)", plan, re.DOTALL
        )
        broadcast_join_types = re.findall(r"BroadcastHashJoin.*?, (Left\w+),", plan)
        target_shuffles = [
            location for location in shuffled_locations if EVENTS_TABLE in location
        ]
        assert "LeftAnti" in broadcast_join_types
        assert len(target_shuffles) == broadcast_join_types.count("LeftSemi")


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]

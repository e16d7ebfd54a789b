"""Test batch job idempotency, failure recovery and side outputs on a real filesystem."""

import csv
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, make_df, minute, collect_rows
from tickwatch.jobs import backfill, cycle, housekeeping, ingest, load, merge, reports
from tickwatch.operators import sieve
from tickwatch.plans.cardinality import build_daily_sketches, estimate_range_cardinality
from tickwatch.plans.dashboard import AlertFilter, find_most_alerted_coins
from tickwatch.schemas import EVENT_SCHEMA
from tickwatch.session import get_shared_folder
from tickwatch.sources.data_files import TICK_FILE_KIND, typed_rows
from tickwatch.sources.filesystem import Folder
from tickwatch.sources.output_root import ArchivedOutput, OutputFolder
from tickwatch.sources.warehouse import (
    ALERTS_TABLE,
    EVENTS_TABLE,
    MANIFEST_TABLE,
    Transaction,
    Warehouse,
)

TICKS = "raw_output/event_dt=2025-03-01"
ALERTS = "alerts/event_dt=2025-03-01"


def ids(warehouse, table):
    return sorted(row.id for row in warehouse.read(table, EVENT_SCHEMA).collect())


def test_missing_folder_loads_nothing_and_creates_empty_tables(output, warehouse):
    assert load.load_new(output, warehouse) == 0
    load.load_all(output, warehouse)
    assert (
        warehouse.read(EVENTS_TABLE).isEmpty()
        and warehouse.read(ALERTS_TABLE).isEmpty()
    )


def test_each_data_file_is_loaded_once_using_its_own_header(output, warehouse, land):
    land(f"{TICKS}/a b [1] 100%.csv", "id,price", "1,0.5", "", "2,nan")
    land(f"{TICKS}/header-only.csv", "id,price")
    land(f"{ALERTS}/old.csv", "id,curr_price,is_anomaly", "3,1.5,True")
    land(f"{ALERTS}/new.csv", "curr_val,id", "2.5,4")
    for ignored_path in (".hidden.csv", "a.csv.tmp", "a.CSV", "deeper/a.csv"):
        land(f"{TICKS}/{ignored_path}", "id", "99")
    assert load.load_new(output, warehouse) == 4
    version = warehouse.version
    assert (load.load_new(output, warehouse), warehouse.version) == (0, version)
    land(f"{TICKS}/later.csv", "price,id", "1,5")
    assert load.load_new(output, warehouse) == 1
    assert ids(warehouse, EVENTS_TABLE) == [1, 2, 5]
    prices_df = warehouse.read(ALERTS_TABLE).select("id", "curr_price")
    assert dict(prices_df.collect()) == {3: 1.5, 4: 2.5}


def test_backlog_is_loaded_in_multiple_transactions(spark, tmp_path, warehouse, land):
    for file_index in range(5):
        land(f"{TICKS}/{file_index}.csv", "id", file_index)
    output_root = OutputFolder(spark, str(tmp_path / "output"), max_named_files=2)
    assert (load.load_new(output_root, warehouse), warehouse.version) == (5, 3)
    assert ids(warehouse, EVENTS_TABLE) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("failing_table", [ALERTS_TABLE, MANIFEST_TABLE])
def test_retry_after_crash_loads_each_file_exactly_once(
    output, warehouse, land, monkeypatch, failing_table
):
    land(f"{TICKS}/a.csv", "id", "1")
    land(f"{ALERTS}/a.csv", "id", "2")
    original_append = Transaction.append

    def append_then_fail(self, table, *args, **kwargs):
        original_append(self, table, *args, **kwargs)
        if table == failing_table:
            raise OSError("crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(Transaction, "append", append_then_fail)
        load.load_new(output, warehouse)
    assert warehouse.version == 0
    load.load_new(output, warehouse)
    assert (ids(warehouse, EVENTS_TABLE), ids(warehouse, ALERTS_TABLE)) == ([1], [2])


def test_load_cleans_up_temporary_tables(spark, output, warehouse, land):
    land(f"{TICKS}/a.csv", "id", "1")
    shared_folder = Folder(spark, get_shared_folder(spark))
    entries_before = set(shared_folder.entries())
    assert [load.load_new(output, warehouse) for _ in range(2)] == [1, 0]
    assert set(shared_folder.entries()) <= entries_before


def test_cycle_runs_audits_and_refreshes_dashboard_idempotently(
    spark, tmp_path, output, warehouse, land
):
    land(f"{TICKS}/_a.csv", "event_id,id,symbol,price", "e,1,BTC,10", "f,1,BTC,20")
    land(f"{ALERTS}/a.csv", "event_id,id,z_score", "gone,1,4")
    target = Warehouse(spark, str(tmp_path / "target"))
    results = []
    tables = [
        "orphan_alerts",
        "inconsistent_alerts",
        "filter_bounds",
        "price_axes",
        "headline",
    ]
    for _ in range(2):
        cycle.run_cycle(output, warehouse, target)
        results.append({table: target.read(table).collect() for table in tables})
    assert results[0] == results[1] and all(
        len(rows) == 1 for rows in results[0].values()
    )
    assert results[0]["price_axes"] == [(1, 10, 20, 7, 23)]
    assert target.read("misidentified_events").count() == 2


def test_housekeeping_does_not_cause_duplicate_loads(tmp_path, output, warehouse, land):
    def housekeep_and_list_files():
        rows = housekeeping.run_housekeeping(
            output, warehouse, date(2025, 3, 2)
        ).collect()
        return sorted(row.file_path.split("/")[-1] for row in rows)

    old_file = land(f"{TICKS}/old.csv", "event_id,id", "a,1")
    for row_id in (2, 3):
        land(
            f"raw_output/event_dt=2025-03-02/{row_id}.csv",
            "event_id,id",
            f"{row_id},{row_id}",
        )
        load.load_new(output, warehouse)
    land("raw_output/event_dt=2025-03-02/unloaded.csv", "event_id,id", "2,4")
    assert (
        housekeep_and_list_files()
        == housekeep_and_list_files()
        == ["2.csv", "3.csv", "old.csv"]
    )
    assert (
        old_file.exists()
        and len(list(tmp_path.glob("warehouse/raw_events/**/*.parquet"))) == 1
    )
    assert load.load_new(output, warehouse) == 1
    assert ids(warehouse, EVENTS_TABLE) == [2, 3, 4]
    old_file.unlink()
    assert housekeep_and_list_files() == ["2.csv", "3.csv", "unloaded.csv"]
    assert warehouse.read(MANIFEST_TABLE).count() == 3


@pytest.mark.parametrize("max_file_bytes", [1 << 20, 4000], ids=["whole", "in_pieces"])
def test_large_file_preserves_line_numbers(spark, tmp_path, land, max_file_bytes):
    land(f"{TICKS}/large.csv", "id", *range(2, 9001))
    output = OutputFolder(
        spark, str(tmp_path / "output"), max_file_bytes=max_file_bytes
    )
    assert (
        max(len(chunk.content) for chunk in output.files().collect()) <= max_file_bytes
    )
    rows = (
        typed_rows(output.files(), TICK_FILE_KIND).select("line_number", "id").collect()
    )
    assert sorted(rows) == [
        (line_number, line_number) for line_number in range(2, 9001)
    ]


@pytest.mark.parametrize(
    "job, table",
    [(merge.merge_events, EVENTS_TABLE), (merge.merge_alerts, ALERTS_TABLE)],
)
def test_merge_is_idempotent(snapshot, warehouse, job, table):
    job(ArchivedOutput(snapshot.files), warehouse)
    first_run_rows = collect_rows(warehouse.read(table))
    job(ArchivedOutput(snapshot.files), warehouse)
    assert_same_rows(warehouse.read(table), first_run_rows)


def test_merge_rewrites_only_changed_partitions(output, warehouse, land):
    header = "event_id,id,processing_time"
    land(
        "raw_output/event_dt=2025-03-01/a.csv",
        header,
        "moves,1,2025-03-01T00:00:00Z",
        "stays,2,",
    )
    land("raw_output/event_dt=2025-03-02/a.csv", header, "quiet,3,")
    merge.merge_events(output, warehouse)
    files_before = set(warehouse.read(EVENTS_TABLE).inputFiles())
    land("raw_output/event_dt=2025-03-03/a.csv", header, "moves,4,2025-03-03T00:00:00Z")
    assert merge.merge_events(output, warehouse).collect() == [("moves", "updated")]
    assert ids(warehouse, EVENTS_TABLE) == [2, 3, 4]
    (unchanged_file,) = files_before & set(warehouse.read(EVENTS_TABLE).inputFiles())
    assert "2025-03-02" in unchanged_file


@pytest.mark.parametrize("words", [sieve.WORDS, 1])
def test_merge_is_exact_despite_prefilter_saturation(
    output, warehouse, land, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    existing = [(key, 1) for key in range(100)] + [(key, 2) for key in range(10)]
    rows = [
        {"event_id": str(key), "id": at, "processing_time": minute(at)}
        for key, at in existing
    ]
    warehouse.store(
        EVENTS_TABLE, make_df(warehouse.spark, EVENT_SCHEMA, rows), by="event_dt"
    )
    lines = [f"{key},3,{minute(key % 2 * 3).isoformat()}" for key in range(80, 150)]
    land(f"{TICKS}/a.csv", "event_id,id,processing_time", *lines, lines[-1])
    actions = merge.merge_events(output, warehouse).collect()
    assert Counter(row.action for row in actions) == {"updated": 10, "inserted": 50}
    assert Counter(ids(warehouse, EVENTS_TABLE)) == {1: 80, 2: 10, 3: 60}


def test_merge_updates_rows_with_sentinel_dates(output, warehouse, land):
    days = ["0001-01-01", "1582-10-10", "9999-12-31", "unknown"]
    for version in (1, 2):
        for day in days:
            line = f"{day},{version},2025-03-0{version}T00:00:00Z"
            lines = ["event_id,id,processing_time", line, f"other {day},0,"]
            land(f"raw_output/event_dt={day}/{version}.csv", *lines)
        merge.merge_events(output, warehouse)
    assert ids(warehouse, EVENTS_TABLE) == [0] * 4 + [2] * 4


def test_compaction_overwrites_table_and_aborts_on_row_loss(
    output, warehouse, land, monkeypatch
):
    land(f"{TICKS}/a.csv", "id", "1", "2")
    load.compact_ticks(output, warehouse)
    land(f"{TICKS}/b.csv", "id", "3")
    (day_stats,) = load.compact_ticks(output, warehouse).collect()
    assert (day_stats.source_files, day_stats.compacted_files, day_stats.ticks) == (
        2,
        1,
        3,
    )
    monkeypatch.setattr(
        load, "typed_rows", lambda *args: typed_rows(*args).filter("id > 1")
    )
    with pytest.raises(RuntimeError, match="lose 1 rows"):
        load.compact_ticks(output, warehouse)
    assert ids(warehouse, load.COMPACTED_TABLE) == [1, 2, 3]


def test_alert_backfill_is_idempotent_and_writes_sorted_files(
    snapshot, output, tmp_path
):
    backfill.backfill_alert_files(snapshot.events, output)
    first_run_rows = collect_rows(output.written_alerts())
    backfill.backfill_alert_files(snapshot.events, output)
    assert_same_rows(output.written_alerts(), first_run_rows)
    files = list(tmp_path.glob("output/alerts/event_dt=*/*.csv"))
    assert files
    for path in files:
        reader = csv.DictReader(path.read_text().splitlines())
        sort_keys = [(int(row["id"]), -float(row["z_score"])) for row in reader]
        assert sort_keys == sorted(sort_keys)


def test_rescoring_is_idempotent_and_clears_partition_without_alerts(
    snapshot, warehouse
):
    day = date(2025, 3, 11)
    warehouse.store(ALERTS_TABLE, snapshot.alerts, by="event_dt")
    backfill.rescore_day(snapshot.events, warehouse, day)
    rows = collect_rows(warehouse.read(ALERTS_TABLE))
    backfill.rescore_day(snapshot.events, warehouse, day)
    assert_same_rows(warehouse.read(ALERTS_TABLE), rows)
    backfill.rescore_day(snapshot.events.limit(0), warehouse, day)
    assert_same_rows(
        warehouse.read(ALERTS_TABLE), [row for row in rows if row["event_dt"] != day]
    )


def test_every_message_is_either_accepted_or_quarantined(snapshot, warehouse):
    ingest.quarantine_messages(snapshot.messages, warehouse)
    keys = ["msg_partition", "msg_offset"]
    accepted_df = warehouse.read(ingest.ACCEPTED_TABLE).select(*keys)
    rejected_df = warehouse.read(ingest.QUARANTINE_TABLE).select(*keys)
    assert_same_rows(
        accepted_df.union(rejected_df), collect_rows(snapshot.messages.select(*keys))
    )


def test_dashboard_refresh_applies_filters(snapshot, warehouse):
    filters = AlertFilter(date(2025, 3, 8), date(2025, 3, 10), min_z=4.0)
    kpis_df = reports.refresh_dashboard(
        snapshot.events, snapshot.alerts, warehouse, filters, "btc"
    )
    daily_counts = dict(warehouse.read("alerts_by_date").collect())
    assert set(daily_counts) == {filters.first_day, filters.last_day}
    assert sum(daily_counts.values()) == kpis_df.first().total_alerts
    assert warehouse.read("recent_alerts").filter("z_score >= 4").count() == 50
    chart_df = warehouse.read("coin_chart").select("id", "symbol", "kind").distinct()
    assert sorted(chart_df.collect()) == [(2, "btc", "alert"), (2, "btc", "price")]


def test_incomplete_date_range_filters_by_severity_only(snapshot):
    open_ended_df = AlertFilter(first_day=date(2030, 1, 1)).select(snapshot.alerts)
    assert open_ended_df.count() == AlertFilter().select(snapshot.alerts).count() > 0


def test_threshold_study_writes_all_rows_histogram_and_autocorrelations(
    snapshot, warehouse
):
    summary = reports.study_thresholds(
        ArchivedOutput(snapshot.files), warehouse
    ).first()
    assert warehouse.read("rolling_statistics").count() == summary.total_rows
    assert not warehouse.read("rolling_statistics").filter("vol_36 > 0").isEmpty()
    bin_counts = [row.ticks for row in warehouse.read("score_histogram").collect()]
    assert (len(bin_counts), sum(bin_counts)) == (100, summary.scored_rows)
    assert {row.lag for row in warehouse.read("autocorrelation").collect()} == set(
        range(73)
    )


def test_daily_report_plots_alert_last_and_is_empty_without_files(
    output, warehouse, land
):
    header = "id,event_id,z_score,curr_val,past_vals,past_timestamps"
    land(
        f"{ALERTS}/a.csv",
        header,
        '1,e,5,9,"[1, 2]","[2025-03-01 00:00:00, 2025-03-01 00:05:00]"',
    )
    assert reports.report_day(output, warehouse, date(2025, 3, 2)).isEmpty()
    assert reports.report_day(output, warehouse, date(2025, 3, 1)).count() == 1
    df = (
        warehouse.read("report_points")
        .orderBy("position")
        .select("point_value", "is_current")
    )
    assert df.collect() == [(1, False), (2, False), (9, True)]


def test_export_preserves_sort_order_across_files(snapshot, tmp_path, either_plan):
    total_rows = reports.export_history(snapshot.events, str(tmp_path)).count()
    for dataset, row_count in (("history", total_rows), ("preview", 72)):
        files = sorted(tmp_path.glob(f"{dataset}/*.parquet"))
        positions = [
            p for file in files for p in pq.read_table(file)["position"].to_pylist()
        ]
        assert positions == list(range(row_count))


def test_daily_sketches_estimate_distinct_counts_for_date_range(snapshot):
    start, end = date(2025, 3, 8), date(2025, 3, 10)
    in_range_df = snapshot.events.filter(f"event_dt BETWEEN '{start}' AND '{end}'")
    exact = in_range_df.selectExpr(
        "count(DISTINCT event_id)", "count(DISTINCT id)"
    ).first()
    estimate = estimate_range_cardinality(
        build_daily_sketches(snapshot.events), start, end
    ).first()
    assert tuple(estimate) == pytest.approx(tuple(exact), rel=0.02)


def test_most_alerted_coins_returns_full_top_k_when_sketch_overflows(spark):
    alerts_df = spark.range(60_000).selectExpr("if(id % 3 = 0, -1 - id % 2, id) AS id")
    exact_counts = Counter(row.id for row in alerts_df.collect())
    top_rows = find_most_alerted_coins(alerts_df).orderBy("position").collect()
    assert len({row.id for row in top_rows}) == 10 and {
        top_rows[0].id,
        top_rows[1].id,
    } == {-1, -2}
    assert all(row.estimated_alerts == exact_counts[row.id] for row in top_rows)
    uniform_top_df = find_most_alerted_coins(
        spark.range(150_000).selectExpr("id % 50000 AS id")
    )
    assert [row.estimated_alerts for row in uniform_top_df.collect()] == [3] * 10

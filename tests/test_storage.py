"""Test the warehouse, CSV folders and temporary tables."""

from datetime import date

import pytest

from tests.support import assert_same_rows, make_df, minute, collect_rows
from tickwatch.schemas import (
    DATE,
    EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    QUOTE_SCHEMA,
    LONG,
    build_schema,
)
from tickwatch.session import get_shared_folder, temporary_table
from tickwatch.sources.csv_folders import CsvFolder
from tickwatch.sources.filesystem import Folder
from tickwatch.sources.warehouse import MAX_FOLDERS_PER_PARTITION, Warehouse

DATED_SCHEMA = build_schema(id=LONG, event_dt=DATE)
FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)


def make_dated_df(spark, *days):
    return make_df(
        spark, DATED_SCHEMA, [{"id": i, "event_dt": day} for i, day in enumerate(days)]
    )


def test_failed_transaction_leaves_tables_unchanged(spark, warehouse):
    warehouse.store("a", spark.range(2))
    with pytest.raises(
        Exception, match="DIVIDE_BY_ZERO"
    ), warehouse.transaction() as txn:
        txn.replace("a", spark.range(5))
        txn.append("b", spark.range(3).selectExpr("1 / id AS id"))
    assert warehouse.read("a").count() == 2
    with pytest.raises(LookupError):
        warehouse.read("b")


def test_second_concurrent_commit_fails(spark, tmp_path):
    slow_writer = Warehouse(spark, str(tmp_path))
    fast_writer = Warehouse(spark, str(tmp_path))
    with pytest.raises(FileExistsError), slow_writer.transaction() as txn:
        txn.append("a", spark.range(1))
        fast_writer.store("a", spark.range(7))
    assert slow_writer.read("a").count() == 7


def test_version_increments_only_for_transactions_with_changes(warehouse):
    for version in range(20):
        assert warehouse.version == version
        with warehouse.transaction() as txn:
            txn.stream_positions["stream"] = version
        assert warehouse.read("missing", DATED_SCHEMA).isEmpty()


def test_append_resolves_columns_by_name(spark, warehouse):
    original_df = warehouse.store("a", make_dated_df(spark, FIRST), by="event_dt")
    with warehouse.transaction() as txn:
        txn.append("a", spark.sql("SELECT 'x' AS unknown, 5 AS id"))
    assert_same_rows(
        warehouse.read("a"), [*collect_rows(original_df), {"id": 5, "event_dt": None}]
    )


def test_replace_days_does_not_rewrite_other_partitions(spark, warehouse):
    original_df = warehouse.store(
        "a", make_dated_df(spark, FIRST, SECOND, None), by="event_dt"
    )
    with warehouse.transaction() as txn:
        txn.replace_days("a", make_dated_df(spark), [FIRST, None])
    assert collect_rows(warehouse.read("a")) == [{"id": 1, "event_dt": SECOND}]
    assert set(warehouse.read("a").inputFiles()) < set(original_df.inputFiles())


def test_folder_and_version_counts_stay_bounded_over_many_commits(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), kept_versions=5)
    retained_versions = 5
    for i in range(200):
        with warehouse.transaction() as txn:
            txn.append(
                "a", spark.sql(f"SELECT {i} id, DATE '{FIRST}' event_dt"), "event_dt"
            )
        assert len(txn.folders()) <= MAX_FOLDERS_PER_PARTITION
        assert (
            len(list(tmp_path.glob("a/*")))
            <= MAX_FOLDERS_PER_PARTITION + 2 + retained_versions
        )
        assert len(list(tmp_path.glob("_versions/*.json"))) <= 1 + retained_versions
    assert sorted(row.id for row in warehouse.read("a").collect()) == list(range(200))


def test_compaction_skips_large_folder(spark, warehouse):
    large_folder_files = set(
        warehouse.store(
            "a", spark.range(100_000).selectExpr("xxhash64(id) id")
        ).inputFiles()
    )
    with warehouse.transaction() as txn:
        for _ in range(MAX_FOLDERS_PER_PARTITION):
            txn.append("a", spark.range(0, 1, 1, 1))
    assert len(txn.folders()) == 2 and large_folder_files < set(
        warehouse.read("a").inputFiles()
    )


def test_orphan_files_from_another_run_are_listed_but_not_deleted(spark, tmp_path):
    first_run_df = Warehouse(spark, str(tmp_path)).store(
        "a", make_dated_df(spark, FIRST, SECOND), "event_dt"
    )
    warehouse = Warehouse(spark, str(tmp_path), kept_versions=0)
    with warehouse.transaction() as txn:
        txn.replace_days("a", make_dated_df(spark), [FIRST])
    assert first_run_df.count() == 2
    assert [path.split("/")[-1] for path in warehouse.leftovers()] == [
        "1.json",
        f"event_dt={FIRST}",
    ]


def test_stale_writer_fails_even_after_conflicting_version_expires(spark, tmp_path):
    slow_writer = Warehouse(spark, str(tmp_path))
    fast_writer = Warehouse(spark, str(tmp_path), kept_versions=0)
    with pytest.raises(FileExistsError), slow_writer.transaction() as txn:
        txn.append("a", spark.range(1))
        for row_count in (2, 3):
            fast_writer.store("a", spark.range(row_count))


def test_csv_file_size_is_capped_and_only_latest_batch_marker_is_retained(
    spark, tmp_path
):
    df = spark.range(600).selectExpr(
        "repeat('\"', int(id * id % 3000)) name", f"DATE '{FIRST}' event_dt"
    )
    folder = CsvFolder(spark, str(tmp_path), df.schema, max_bytes=200_000)
    for batch in "abc":
        folder.append_by_date(df, batch=batch)
    assert (
        max(path.stat().st_size for path in tmp_path.glob("event_dt=*/*.csv"))
        <= 200_000
    )
    assert (
        folder.read().filter("name IS NOT NULL").count()
        == 3 * df.filter("name != ''").count()
    )
    assert [path.name for path in tmp_path.glob("_batches/*")] == ["c"]


def test_csv_round_trips_strings_numbers_and_timestamps(spark, tmp_path):
    names = [
        " padded ",
        'a,"b"',
        "back\\slash\\",
        '\\"',
        "币 🚀",
        "#comment",
        "None",
        "name",
        "\t",
    ]
    edge_values = {
        "price": 0.1 + 0.2,
        "volume_24h": 5e-324,
        "last_updated": minute(1e-6 / 60),
    }
    quotes_df = make_df(
        spark, QUOTE_SCHEMA, [{}, *({"name": name, **edge_values} for name in names)]
    )
    archive = CsvFolder(spark, str(tmp_path / "archive"), QUOTE_SCHEMA)
    assert archive.read().isEmpty()
    archive.append(quotes_df)
    archive.append(quotes_df)
    assert_same_rows(archive.read(), collect_rows(quotes_df) * 2, tolerance=0)


def test_csv_rows_stay_on_one_line(spark, tmp_path):
    archive = CsvFolder(spark, str(tmp_path), QUOTE_SCHEMA)
    archive.append(make_df(spark, QUOTE_SCHEMA, [{"name": "two\nlines", "symbol": ""}]))
    assert archive.read().select("name", "symbol").collect() == [("two lines", None)]


def test_line_break_in_event_id_does_not_split_row(spark, output):
    output.add_ticks(make_df(spark, EVENT_SCHEMA, [{"id": 1, "event_id": "a\r\nb"}]))
    assert output.written_ticks().select("id", "event_id").collect() == [(1, "a  b")]


def test_batch_retry_is_idempotent_after_crash_during_file_move(
    spark, tmp_path, monkeypatch
):
    folder = CsvFolder(spark, str(tmp_path), DATED_SCHEMA)
    df = make_dated_df(spark, FIRST, SECOND, None)
    original_move = Folder.move

    def fail_on_second_partition(self, source, target):
        if target.startswith(f"event_dt={SECOND}"):
            raise OSError("crash")
        original_move(self, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(Folder, "move", fail_on_second_partition)
        folder.append_by_date(df, batch="one")
    assert folder.read().count() == 1
    folder.append_by_date(df, batch="one")
    folder.append_by_date(df, batch="one")
    assert_same_rows(folder.read(), collect_rows(df))


def test_temporary_table_is_written_to_shared_folder_and_cleaned_up(spark):
    with temporary_table(spark.range(3), spark) as df:
        path = df.inputFiles()[0]
        assert df.count() == 3
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)
    assert spark.conf.get("spark.checkpoint.dir") in path
    assert not Folder(spark, path).has()

"""Tests for the command-line interface."""

import json

import pytest

from tests.support import get_sample_dir
from tickwatch.cli import main
from tickwatch.plans.detection import find_alerts
from tickwatch.queries.catalog import all_queries
from tickwatch.schemas import MESSAGE_SCHEMA


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command, *folders):
        path_args = [
            arg for name in folders for arg in (f"--{name}", str(tmp_path / name))
        ]
        main([*command.split(), *path_args])
        return capsys.readouterr().out

    return run_command


def test_housekeeping_rejects_missing_output_folder(run):
    with pytest.raises(FileNotFoundError, match="whole manifest"):
        run("housekeep --first-day 2025-03-01", "output", "warehouse")


def test_sql_command_queries_warehouse_tables(spark, tmp_path, warehouse, capsys):
    warehouse.store("numbers", spark.range(101))
    main(
        ["sql", f"--warehouse={tmp_path / 'warehouse'}", "SELECT sum(id) FROM numbers"]
    )
    assert "5050" in capsys.readouterr().out


def test_query_runs_by_name(spark, tmp_path):
    main(
        [
            "query",
            "alerts_by_date",
            get_sample_dir("sf0.001"),
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "event_dt",
        "alerts",
    ]


def test_every_query_is_listed_with_description(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()


def test_unknown_metric_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["study", "--output", "a", "--target", "b", "--metric", "mood"])
    assert "invalid choice" in capsys.readouterr().err

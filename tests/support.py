"""Test helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwatch.operators.groups import MIN_HOT_ROWS
from tickwatch.queries.catalog import all_queries

START = datetime(2025, 3, 1, tzinfo=timezone.utc)

# Treat the large groups in small inputs as hot keys, and keep their splits in separate tasks.
HOT = {MIN_HOT_ROWS: "1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}

_BASELINE_COLUMNS = ("curr_val", "mean", "std")


def minute(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with multiple partitions. Fields missing from a row are null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema).repartition(3)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


@contextmanager
def started_queries(
    request: pytest.FixtureRequest, spark: SparkSession, snapshot_dir: str
) -> Iterator[dict[str, Future]]:
    """Submit the module's queries and yield futures for their rows, keyed by query name.

    Queries are selected by the `name` parameter of the module's tests. They run concurrently
    because a single small query leaves most cores idle.
    """
    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in module_tests)

    def run_query(name: str) -> list[dict]:
        return collect_rows(all_queries()[name](spark, snapshot_dir))

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


def run_sql(statement: str, snapshot_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `snapshot_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(snapshot_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def _values_match(actual, expected, tolerance: float, abs_tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=abs_tolerance
        )
    return actual == expected


def _absolute_tolerance(row: Mapping, column: str) -> float:
    """Return the absolute tolerance for floating-point cancellation error.

    For baseline columns, it scales down with the row's standard deviation, however small.
    """
    if column in _BASELINE_COLUMNS and row.get("std"):
        return 1e-12 * min(1, row["std"])
    return 0 if "price" in column else 1e-12


def _sort_key(row: Mapping, float_columns: set[str]) -> tuple:
    exact_values = [str(row[name]) for name in sorted(row) if name not in float_columns]
    rounded_values = [
        "" if row[name] is None else f"{row[name] + 0.0:.5e}"
        for name in sorted(float_columns)
    ]
    return exact_values, rounded_values


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping],
    expected: Iterable[Mapping],
    tolerance: float = 1e-7,
) -> None:
    """Assert that rows match as multisets, allowing for rounding errors in float columns."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    sorted_inputs = (
        sorted(rows, key=lambda row: _sort_key(row, float_columns))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_inputs):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} != {list(expected_row)}"
        matches = (
            _values_match(
                actual_row[name],
                expected_row[name],
                tolerance,
                _absolute_tolerance(expected_row, name),
            )
            for name in actual_row
        )
        assert all(matches), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"

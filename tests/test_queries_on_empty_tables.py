"""Test that every query runs on empty tables and returns only its fixed rows, if any."""

import pytest

from tests import odd_snapshot
from tests.support import assert_same_rows, run_sql, started_queries
from tickwatch.queries.catalog import all_queries
from tickwatch.queries.sql import get_reference_sql, list_queries_with_sql


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return odd_snapshot.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="module")
def results(request, spark, empty_folder):
    with started_queries(request, spark, empty_folder) as futures:
        yield futures


@pytest.mark.parametrize("name", all_queries())
def test_query_runs_on_empty_tables(results, empty_folder, name):
    has_reference_sql = name in list_queries_with_sql()
    expected = (
        run_sql(get_reference_sql(name), empty_folder).to_pylist()
        if has_reference_sql
        else []
    )
    assert_same_rows(results[name].result(), expected)

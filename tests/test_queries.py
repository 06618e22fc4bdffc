"""Test each built-in query against its reference SQL in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pyarrow.parquet as pq
import pytest

from airshed.cli import get_builtin_queries
from airshed.sources import inputs
from tests.comparison import assert_tables_equal, run_duckdb_query
from tests.rows import create_arrow_table
from tests.sessions import LARGE_DATA_CONF, create_isolated_session
from tests.side_by_side import run_concurrently

QUERIES = get_builtin_queries()


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table in vars(inputs).values():
        if isinstance(table, inputs.InputTable):
            pq.write_table(create_arrow_table(table, []), table.path_in(data_dir))
    return data_dir


def run_queries(request, spark, data_dir):
    return run_concurrently(
        request, lambda name: QUERIES[name](spark, data_dir).toArrow()
    )


@pytest.fixture(scope="module")
def on_sample_data(request, spark, sample_dir):
    return run_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_dir):
    return run_queries(
        request, create_isolated_session(spark, LARGE_DATA_CONF), awkward_dir
    )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_queries(request, spark, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(on_sample_data, sample_dir, name):
    expected = run_duckdb_query(get_reference_sql(name), sample_dir)
    assert_tables_equal(on_sample_data[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(on_awkward_rows, awkward_dir, name):
    expected = run_duckdb_query(get_reference_sql(name), awkward_dir)
    assert_tables_equal(on_awkward_rows[name].result(), expected)

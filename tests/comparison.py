"""Helpers for comparing a Spark result with a DuckDB result or another Spark result."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB with every Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the SQL result, ignoring row order."""
    assert_tables_equal(df.toArrow(), run_duckdb_query(sql, data_dir))


def assert_stored_matches_sql(stored_df: DataFrame, sql: str, data_dir: str) -> None:
    """Like `assert_matches_sql`, but ignore extra columns in the stored table."""
    expected = run_duckdb_query(sql, data_dir)
    assert_tables_equal(stored_df.select(*expected.column_names).toArrow(), expected)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equality within a float tolerance, ignoring row order. Null and NaN are distinct."""
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-8, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {field.name}"

"""Helpers for asserting that a DataFrame has the same columns, types and rows as a DuckDB query result."""

import math

import duckdb
from pyspark.sql import DataFrame

from lapsewise.schemas import TABLE_SCHEMAS
from lapsewise.sources.tables import get_table_path

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
    "VARCHAR[]": "array<string>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each standard table."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM read_parquet('{get_table_path(data_dir, table_name)}')"
        )
    return connection


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    return a == b


def _row_sort_key(row: tuple) -> tuple:
    """Sort by exact values first, so that floating-point error does not affect how rows are paired."""
    exact_values = [value for value in row if not isinstance(value, float | list)]
    return repr(exact_values), [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists contain the same rows, ignoring order and allowing for floating-point error."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(map(tuple, actual), key=_row_sort_key),
        sorted(map(tuple, expected), key=_row_sort_key),
    ):
        assert actual_row == expected_row or _values_equal(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def assert_matches_sql(
    result_df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    expected = connection.sql(sql)
    expected_dtypes = [
        (name, SPARK_TYPES[str(duckdb_type)])
        for name, duckdb_type in zip(expected.columns, expected.types)
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} differs from {expected_dtypes}"
    assert_same_rows(result_df.collect(), expected.fetchall())

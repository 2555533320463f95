"""Helpers for comparing Spark results with DuckDB results or plain Python rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from fareline.plans.sql_views import build_statement

TABLES = (
    "taxi_trips",
    "taxi_zones",
    "zone_aliases",
    "daily_weather",
    "fare_requests",
    "trip_csv_lines",
)

SPARK_TYPES = {
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "INTEGER[]": "array<int>",
    "DOUBLE[]": "array<double>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query over the input tables and shared views and return its rows."""
    return connect_duckdb(data_dir).execute(build_statement(query)).fetchall()


def fetch_sql_pandas(data_dir: str, query: str) -> pd.DataFrame:
    """Run a DuckDB query over the input tables and shared views and return a pandas DataFrame."""
    return connect_duckdb(data_dir).execute(build_statement(query)).df()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, selecting ``columns`` if given."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point noise cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    expected_dtypes = [
        (name, SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types, strict=True)
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(df.collect(), expected.fetchall())


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected

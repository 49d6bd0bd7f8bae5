"""Helpers for comparing Spark results with DuckDB query results and expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyboard.sources.catalog import SOURCES

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SOURCES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        (value is None, str(value)) for value in row if not isinstance(value, float)
    )
    return non_float_key, tuple(
        f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
    )


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
    return a == b


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in df.toArrow().columns)), key=_sort_key
    )


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has the expected rows, including duplicates, ignoring order and float rounding errors."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        assert df.dtypes == [
            (name, _SPARK_TYPES.get(str(dtype)))
            for name, dtype in zip(result.columns, result.types)
        ]
        assert_rows_equal(df, result.fetchall())

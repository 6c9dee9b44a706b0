"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "raw_orders",
    "upload_lines",
    "arrival_notices",
    "order_archive",
    "reseller_orders",
)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(str(Path(data_dir) / f"{table}.parquet")).create_view(
            table
        )
    return connection


def fetch_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order. NaN equals NaN."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual, expected, strict=False):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"got {got!r}, expected {want!r}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows(df.collect(), expected.fetchall())

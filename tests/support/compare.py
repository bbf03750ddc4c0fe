"""Assertions that compare Spark results with DuckDB results or plain Python values."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TO_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        parquet_path = path / "*.parquet" if path.is_dir() else path
        conn.read_parquet(str(parquet_path)).to_view(path.stem)
    return conn


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the DuckDB query's columns, types and rows, ignoring order."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql)
        expected_types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert dict(actual_df.dtypes) == dict(zip(expected.columns, expected_types))
        assert_rows_equal(actual_df.select(*expected.columns), expected.fetchall())


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert equal rows in any order, with a tolerance for floating-point summation error."""
    actual = sorted(actual_df.collect(), key=_order)
    expected = sorted(expected, key=_order)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {actual[:20]}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def _order(row: Sequence) -> tuple:
    non_numeric_keys = [
        (value is None, value) for value in row if not isinstance(value, float | int)
    ]
    numeric_values = [value for value in row if isinstance(value, float | int)]
    return repr(non_numeric_keys), [float(f"{value:.7g}") for value in numeric_values]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float | int):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted

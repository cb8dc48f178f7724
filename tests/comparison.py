"""Order-insensitive result comparison, with a tolerance for floating-point summation order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Ratios of sums, rounded to two decimals. At a rounding boundary, the last digit depends on summation order.
_ROUNDED_RATIO_COLUMNS = {
    "avg_consumption",
    "avg_consumption_kwh",
    "avg_consumption_m2",
    "fresh_intensity",
}
_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def connect_duckdb(data_dir: str | Path):
    """Open a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def query_duckdb_scalar(sql: str, data_dir: str | Path):
    """Run a DuckDB query against the data directory and return its scalar result."""
    [(value,)] = connect_duckdb(data_dir).execute(sql).fetchall()
    return value


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(
        map(tuple, expected.collect() if isinstance(expected, DataFrame) else expected),
        key=_sort_key,
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:3]} / {expected_rows[:3]}"
    n_rounding_diffs = 0
    for row, expected_row in zip(actual_rows, expected_rows):
        for name, value, expected_value in zip(
            actual.columns, row, expected_row, strict=True
        ):
            if _values_equal(value, expected_value):
                continue
            is_rounded_ratio = name in _ROUNDED_RATIO_COLUMNS and None not in (
                value,
                expected_value,
            )
            assert (
                is_rounded_ratio and abs(value - expected_value) < 0.0101
            ), f"{name}: {row} instead of {expected_row}"
            n_rounding_diffs += 1
    assert (
        n_rounding_diffs <= len(actual_rows) // 200
    ), f"{n_rounding_diffs} figures are off by a cent"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    connection = connect_duckdb(data_dir)
    duckdb_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    assert actual.dtypes == [
        (name, _DUCKDB_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    assert_same_rows(actual, connection.execute(sql).fetchall())


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        "float" if isinstance(value, float) else repr(value) for value in row
    ]
    return non_float_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]

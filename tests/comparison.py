"""Helpers for comparing query results with reference SQL as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        rounded = [
            float(f"{value:.8g}") if isinstance(value, float) else value
            for value in row
        ]
        return [(1, 0) if value is None else (0, value) for value in rounded]

    return sorted(zip(*[table[column].to_pylist() for column in columns]), key=sort_key)


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the SQL result. Doubles use a tolerance, as summation order varies."""
    actual = df.toArrow()
    with open_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }

    columns = sorted(
        actual.column_names,
        key=lambda column: pa.types.is_floating(actual[column].type),
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}: found {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows

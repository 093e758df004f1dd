"""Helpers for comparing Spark results with expected rows or DuckDB queries on the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "listings",
    "listing_revisions",
    "export_files",
    "prediction_records",
    "stored_models",
)


def collect_rows(df: DataFrame | pa.Table) -> list[tuple]:
    table = df.toArrow() if isinstance(df, DataFrame) else df
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match, including duplicates, ignoring order and with a float tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row!r:.600}\nwanted {expected_row!r:.600}"
    assert len(actual) == len(expected)


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(tables_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB result."""
    actual = df.toArrow()
    expected = run_sql(sql, tables_dir)
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type_name, actual.schema.types)) == list(
        map(_normalize_type_name, expected.schema.types)
    )
    assert_rows_equal(collect_rows(actual), collect_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    sql_utils = df.sparkSession.sparkContext._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def _normalize_type_name(data_type: pa.DataType) -> str:
    return (
        f"{_normalize_type_name(data_type.value_type)}[]"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        float_keys = [
            repr(round(value, 6)) for value in row if isinstance(value, float)
        ]
        exact_keys = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return exact_keys, float_keys

    row_tuples = collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows)
    return sorted(row_tuples, key=sort_key)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right

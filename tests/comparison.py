"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "raw_deals",
    "companies",
    "deal_files",
    "deal_lines",
    "deal_feed",
    "company_roster",
    "load_runs",
    "rupee_rates",
)
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS FROM '{files}'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""

    def normalise_value(value):
        is_timestamp = isinstance(value, datetime)
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if is_timestamp
            else value
        )

    return [tuple(map(normalise_value, row)) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12)
    return one == other


def assert_rows(
    df: DataFrame, expected: Iterable[tuple], *, ordered: bool = False
) -> None:
    """Assert that ``df`` has exactly the expected rows, within a small tolerance for doubles."""
    actual_rows = collect_rows(df)
    expected_rows = list(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, *, ordered: bool = False
) -> None:
    """Assert that ``df`` has the same columns, types and rows as DuckDB's result for ``sql``."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        expected_columns = list(zip(result.columns, types, strict=True))
        assert df.dtypes == expected_columns, f"{df.dtypes} != {expected_columns}"
        assert_rows(df, result.fetchall(), ordered=ordered)

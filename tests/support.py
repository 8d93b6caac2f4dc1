"""Helpers for comparing Spark results with expected rows and DuckDB reference queries."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tickmart.plans.catalog import get_reference_sql
from tickmart.sources.schemas import INPUT_TABLES

# Reference SQL for the raw tables of a warehouse loaded only from the captured feeds.
RAW_TABLE_FEED_SQL = {
    "raw_trades": get_reference_sql("stream_ingest_trades"),
    "raw_markets": get_reference_sql("ingest_markets"),
    "raw_sentiment": get_reference_sql("ingest_sentiment"),
}


def connect_duckdb(
    folder: str, overrides: Mapping[str, str] | None = None
) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``folder``.

    ``overrides`` maps table names to SQL queries whose results replace those tables.
    """
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    results = {
        name: connection.sql(sql).to_arrow_table()
        for name, sql in (overrides or {}).items()
    }
    for name, arrow_table in results.items():
        connection.register(name, arrow_table)
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def list_data_files(folder: str) -> set[Path]:
    """List Parquet part files under ``folder`` recursively. Each write uses new file names."""
    return set(Path(folder).rglob("part-*.parquet"))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows and duplicate counts match, ignoring order and float rounding error."""
    left = _sorted_rows(actual)
    right = _sorted_rows(expected)
    mismatches = [(a, b) for a, b in zip(left, right) if not _rows_match(a, b)]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(left)} rows differ, first {mismatches[0]}"
    assert len(left) == len(right)


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``actual`` has the same column names and rows as the DuckDB query result."""
    expected = connection.sql(sql)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return non_floats, floats


def _rows_match(left: Sequence, right: Sequence) -> bool:
    return len(left) == len(right) and all(map(_values_match, left, right))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right

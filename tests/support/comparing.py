"""Helpers for comparing results against DuckDB or expected rows computed in pure Python."""

import math
from collections import defaultdict
from collections.abc import Iterable
from operator import itemgetter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.support.rows import INPUT_SCHEMAS
from tillwatch.queries.cross_checks import build_duckdb_sql, with_shared_views


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    return connection


def select(data_dir: str, sql: str) -> list[dict]:
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table().to_pylist()


def run_reference_query(data_dir: str, query_name: str) -> list[dict]:
    """Run the named query's DuckDB reference SQL and return its rows."""
    return select(data_dir, build_duckdb_sql(query_name))


def query_shared_views(data_dir: str, sql: str) -> list[dict]:
    """Run SQL against the shared views, such as ``transactions`` or ``scored``, and return its rows."""
    return select(data_dir, with_shared_views(sql))


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_column(df: DataFrame, column: str, order_by: str = "txn_id") -> list:
    """Collect the values of ``column``, sorted by ``order_by``."""
    return [row[column] for row in sorted(collect_rows(df), key=itemgetter(order_by))]


def group_rows(rows: Iterable[dict], *key_columns: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*key_columns)(row)].append(row)
    return dict(groups)


def select_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: Iterable[dict], ordered: bool = False
) -> None:
    """Assert that column names, column order and values match, with a rounding tolerance for doubles only."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    expected = list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"\n got    {actual_row}\n wanted {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: dict) -> tuple:
    inexact_cols = {
        name for name, value in row.items() if value is None or isinstance(value, float)
    }
    return (
        [
            str(getattr(value, "timestamp", lambda: value)())
            for name, value in row.items()
            if name not in inexact_cols
        ],
        [f"{value or 0:.6e}" for name, value in row.items() if name in inexact_cols],
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected

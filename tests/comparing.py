"""Helpers for comparing results regardless of row order."""

from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from splitmart.plans.statements import load_statement
from splitmart.schemas import SOURCE_TABLES

TABLE_NAMES = [
    *(table.name for table in SOURCE_TABLES),
    "experiment_plans",
    "landing_lines",
]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_NAMES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir: str, name: str) -> list[dict]:
    """Run the SQL statement ``name`` in DuckDB and return its rows as dicts."""
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(load_statement(name))
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, name: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.execute(load_statement(name))
        assert actual_df.columns == [column[0] for column in expected.description]
        assert_rows_equal(actual_df, expected.fetchall())


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _sort_key(row: tuple) -> list:
    rounded_values = (
        float(f"{value:.7g}") if isinstance(value, float) else value for value in row
    )
    return [(value is not None, value) for value in rounded_values]

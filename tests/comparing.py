"""Helpers for comparing a DataFrame with DuckDB query results, ignoring row and column order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run ``sql`` with each ``<name>.parquet`` in ``data_dir`` registered as the view ``name``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_glob}')"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: DataFrame, expected: list[dict] | DataFrame) -> None:
    """Assert that the rows match on the columns of ``actual``, with a tolerance for floats only."""
    columns = actual.columns
    if isinstance(expected, DataFrame):
        expected = [row.asDict() for row in expected.select(*columns).collect()]
    actual_rows = sorted((tuple(row) for row in actual.collect()), key=_sort_key)
    expected_rows = sorted(
        (tuple(row[name] for name in columns) for row in expected), key=_sort_key
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert all(map(_values_match, left, right)), f"{columns}\n{left}\n{right}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` matches the result of ``sql`` over the tables in ``data_dir``."""
    expected = run_sql(sql, data_dir)
    assert not expected or sorted(actual.columns) == sorted(expected[0])
    assert_same_rows(actual, expected)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right

"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(snapshot_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the snapshot in ``snapshot_dir``."""
    with duckdb.connect() as conn:
        for path in Path(snapshot_dir).glob("*.parquet"):
            conn.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(query).to_arrow_table()


def normalize_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted so that floating-point noise does not affect the order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    actual_rows = normalize_rows(actual)
    expected_rows = (
        normalize_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else sort_rows(expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, snapshot_dir: str, query: str
) -> None:
    """Assert that the column names, column order and rows match the result of the SQL query."""
    expected = run_sql(snapshot_dir, query)
    assert (
        actual.schema.names == expected.column_names
    ), f"{actual.schema.names} != {expected.column_names}"
    assert_rows_equal(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return type(left) is type(right) and left == right

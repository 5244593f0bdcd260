"""Helpers for comparing results against DuckDB output and hand-computed expected rows."""

import contextlib
import io
import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def data_folder(scale: str) -> str:
    """Return the test data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `folder` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the column names and rows match, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, to_tuples(expected))


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-8
) -> None:
    """Assert that the rows match in any order, comparing floats within `tolerance`."""
    got = sorted(to_tuples(actual), key=_sort_key)
    want = sorted(expected, key=_sort_key)
    assert len(got) == len(
        want
    ), f"{len(got)} rows, not {len(want)}: {got[:5]} against {want[:5]}"
    for actual_row, expected_row in zip(got, want, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} against {expected_row}"


def _sort_key(row: Sequence) -> tuple[list[str], list[float]]:
    exact_values = [
        str(value) for value in row if not isinstance(value, (float, list, tuple))
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 100)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(x, y, tolerance) for x, y in zip(left, right, strict=True)
        )
    return left == right

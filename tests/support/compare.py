"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame


def tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns), strict=True))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([0.0 if isinstance(value, float) else value for value in row])
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, including duplicates. Doubles are compared with a tolerance."""
    actual = sorted(tuples(actual), key=_sort_key)
    expected = sorted(tuples(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def list_data_files(folder: Path) -> set[Path]:
    """List Parquet files recursively. Every write uses new file names, so equal sets mean nothing was rewritten."""
    return {
        path.relative_to(folder) for path in folder.rglob("*.parquet") if path.is_file()
    }


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()

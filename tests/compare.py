"""Helpers for comparing results as multisets of rows. Only floating-point values are compared with a tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlake.definitions import build_sql_definition
from wardlake.sources.datasets import SCHEMAS

_TOLERANCE = 1e-9


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each dataset in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def run_reference_sql(data_dir: str | Path, name: str) -> pa.Table:
    """Run the named reference SQL query against ``data_dir`` in DuckDB."""
    return connect(data_dir).sql(build_sql_definition(name)).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples. Converting via Arrow avoids depending on the system time zone."""
    return list(zip(*(column.to_pylist() for column in _as_arrow(result).columns)))


def collect_records(result: DataFrame | pa.Table) -> list[SimpleNamespace]:
    """Collect rows as objects with one attribute per column."""
    return [SimpleNamespace(**row) for row in _as_arrow(result).to_pylist()]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual, expected = (
        sorted(
            collect_rows(side) if isinstance(side, DataFrame) else map(tuple, side),
            key=_row_sort_key,
        )
        for side in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_reference_sql(
    result: DataFrame | pa.Table, data_dir: str | Path, name: str
) -> None:
    """Assert that ``result`` has the same column names, non-nested types and rows as the reference SQL query."""
    actual = _as_arrow(result)
    expected = run_reference_sql(data_dir, name)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), f"{actual_field} != {expected_field}"
    if not _tables_equal_fast(actual, expected):
        assert_same_rows(collect_rows(actual), collect_rows(expected))


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _tables_equal_fast(one: pa.Table, other: pa.Table) -> bool:
    """Compare large flat tables column-wise. False is inconclusive, so callers fall back to a row-by-row comparison."""
    if one.num_rows != other.num_rows or any(
        pa.types.is_nested(field.type) for field in one.schema
    ):
        return False
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(one.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    return all(
        map(
            _columns_equal,
            one.sort_by(sort_keys).columns,
            other.sort_by(sort_keys).columns,
        )
    )


def _columns_equal(one: pa.ChunkedArray, other: pa.ChunkedArray) -> bool:
    if not pa.types.is_floating(one.type):
        return one.equals(other)
    values = (column.fill_null(0).to_numpy() for column in (one, other))
    return one.is_null().equals(other.is_null()) and np.allclose(
        *values, rtol=_TOLERANCE / 2, atol=_TOLERANCE / 2
    )


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=_TOLERANCE, abs_tol=_TOLERANCE)
    return one == other

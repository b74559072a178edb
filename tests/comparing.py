"""Helpers for running DuckDB reference queries and comparing results."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run ``statement`` in DuckDB against the raw tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the system time zone."""
    return list(
        zip(*(column.to_pylist() for column in _to_arrow(result).columns), strict=True)
    )


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[Sequence], *, ordered: bool = False
) -> None:
    """Assert that ``result`` contains exactly the ``expected`` rows."""
    actual_table = _to_arrow(result)
    records = [
        dict(zip(actual_table.column_names, row, strict=True)) for row in expected
    ]
    assert_results_equal(
        actual_table,
        pa.Table.from_pylist(records, actual_table.schema),
        ordered=ordered,
    )


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, folder: str, *, ordered: bool = False
) -> None:
    """Assert that ``result`` matches the output of ``statement`` in DuckDB."""
    assert_results_equal(result, run_sql(statement, folder), ordered=ordered)


def assert_results_equal(
    result: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    *,
    ordered: bool = False,
) -> None:
    """Assert that column names, types and rows (including duplicates) match. Floats use a 1e-9 relative tolerance."""
    actual_table, expected_table = _to_arrow(result), _to_arrow(expected)
    assert _column_types(actual_table) == _column_types(
        expected_table
    ), f"got columns {_column_types(actual_table)}, expected {_column_types(expected_table)}"
    if not ordered:
        actual_table, expected_table = _sort_table(actual_table), _sort_table(
            expected_table
        )
    min_rows = min(actual_table.num_rows, expected_table.num_rows)
    row_matches = np.all(
        [
            _values_match(left[:min_rows], right[:min_rows])
            for left, right in zip(actual_table.columns, expected_table.columns)
        ],
        axis=0,
    )
    first_mismatch = np.flatnonzero(~row_matches)[:1]
    assert (
        row_matches.all()
    ), f"got {collect_tuples(actual_table.take(first_mismatch))}, expected {collect_tuples(expected_table.take(first_mismatch))}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"got {actual_table.num_rows} rows, expected {expected_table.num_rows}"


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (column.name, str(getattr(column.type, "value_type", column.type)))
        for column in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all non-nested columns, floats last, so floating-point error does not change which rows are compared."""
    sort_columns = [
        column for column in table.schema if not pa.types.is_nested(column.type)
    ]
    sort_columns.sort(key=lambda column: pa.types.is_floating(column.type))
    return table.sort_by([(column.name, "ascending") for column in sort_columns])


def _values_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(actual.type):
        is_close = np.isclose(
            actual.to_numpy(),
            expected.to_numpy(),
            rtol=1e-9,
            atol=1e-12,
            equal_nan=True,
        )
        return is_close & (actual.is_null().to_numpy() == expected.is_null().to_numpy())
    if actual.equals(expected):
        return np.ones(len(actual), bool)
    return np.array(
        [
            left == right
            for left, right in zip(actual.to_pylist(), expected.to_pylist())
        ],
        bool,
    )

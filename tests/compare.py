"""Helpers for comparing results from Spark, DuckDB and the Python reference implementations."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "tick_bars",
    "firm_ticks",
    "daily_bars",
    "dated_bars",
    "bar_lines",
    "watchlist",
)
TABLES += ("unadjusted_bars", "corporate_actions")


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement against the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def fetch_sql_rows(statement: str, data_dir: str | Path) -> list[tuple]:
    """Return the result of `run_sql` as a list of tuples."""
    return [tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()]


def assert_frames_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual = _normalize_result(actual)
    expected = _normalize_result(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {field.name} differ"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=1e-12, err_msg=field.name
            )
        else:
            assert (
                actual_col.equals(expected_col)
                or actual_col.to_pylist() == expected_col.to_pylist()
            ), f"{field.name} differs"


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Like `assert_frames_equal`, with the expected rows given as tuples in the column order of `actual`."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    rows = [dict(zip(table.column_names, row, strict=True)) for row in expected]
    assert_frames_equal(table, pa.Table.from_pylist(rows, table.schema), tolerance)


def _normalize_result(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    normalized_fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(pa.schema(normalized_fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )

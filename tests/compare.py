"""Compare query results against DuckDB SQL, checking column names, data types and rows."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.sources.tables import INPUT_TABLES

RELATIVE_TOLERANCE = {pa.float32(): 1e-6, pa.float64(): 1e-8}
ABSOLUTE_TOLERANCE = 1e-7


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql).arrow())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that tables are equal, ignoring row order. Only floats are compared with tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if _is_exact_type(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _is_exact_type(dtype: pa.DataType) -> bool:
    return not (pa.types.is_floating(dtype) or pa.types.is_list(dtype))


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    if pa.types.is_list(actual.type):
        _assert_same_values(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        _assert_same_values(name, actual.flatten(), expected.flatten())
    elif pa.types.is_floating(actual.type):
        _assert_same_values(name, actual.is_null(), expected.is_null())
        np.testing.assert_allclose(
            actual.to_numpy(zero_copy_only=False),
            expected.to_numpy(zero_copy_only=False),
            rtol=RELATIVE_TOLERANCE[actual.type],
            atol=ABSOLUTE_TOLERANCE,
            err_msg=name,
        )
    elif not actual.equals(expected):
        pairs = zip(actual.to_pylist(), expected.to_pylist())
        raise AssertionError(
            f"{name}: {[pair for pair in pairs if pair[0] != pair[1]][:5]}"
        )

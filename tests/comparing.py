"""Helpers for comparing query results against DuckDB, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` with every Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_glob}')"
            )
        return pa.table(connection.sql(sql))


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_fields = [
        field for field in fields_floats_last if not pa.types.is_nested(field.type)
    ]
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, within a floating-point tolerance."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.schema.names:
        actual_values = actual[name]
        expected_values = expected[name]
        if pa.types.is_floating(actual_values.type):
            assert actual_values.is_null().equals(expected_values.is_null()), name
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=1e-10, atol=1e-12, err_msg=name
            )
        elif not actual_values.equals(expected_values):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_values, expected_values = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs:\n  actual   {actual_values}\n  expected {expected_values}"
            )

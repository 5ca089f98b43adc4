"""Helpers for comparing query results regardless of row order."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from barspark.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert equal columns, types and rows in any order (null-safe, floats within tolerance)."""
    actual = _as_arrow(actual)
    if isinstance(expected, list):
        expected = pa.Table.from_pylist(
            [dict(zip(actual.column_names, row, strict=True)) for row in expected],
            actual.schema,
        )
    expected = _as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths() == expected_col.value_lengths(), name
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            actual_col, expected_col = (
                col.to_numpy(zero_copy_only=False) for col in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            np.testing.assert_array_equal(
                actual_col.to_pylist(), expected_col.to_pylist(), err_msg=name
            )


def _as_arrow(data: DataFrame | pd.DataFrame | pa.Table) -> pa.Table:
    if isinstance(data, pd.DataFrame):
        return pa.Table.from_pandas(data, preserve_index=False)
    return data.toArrow() if isinstance(data, DataFrame) else data


def _sort_rows(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])

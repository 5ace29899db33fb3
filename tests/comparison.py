"""Compare a Spark result with a DuckDB reference result computed from the same input directory."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_table(
    actual_df: DataFrame, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match. Floats use a tolerance because summation order can differ."""
    actual = actual_df.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    if not ordered:
        actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-10,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _sort_table(table: pa.Table) -> pa.Table:
    non_float_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_float_cols = [
        pc.round(column, 6)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            str(index): column
            for index, column in enumerate(non_float_cols + rounded_float_cols)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )

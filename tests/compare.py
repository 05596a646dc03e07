"""Helpers for comparing a job's output with a DuckDB reference query over the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return pa.table(connection.sql(query))


def assert_same_rows(
    result: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring order. Floats may differ by ``tolerance``."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (result, expected)
    )
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in (*exact_cols, *float_cols)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if name in float_cols:
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                equal_nan=True,
            )
        else:
            matches = pc.coalesce(
                pc.equal(actual_col, expected_col),
                pc.and_(actual_col.is_null(), expected_col.is_null()),
            ).to_numpy()
        mismatch_indices = np.flatnonzero(~matches)[:3]
        assert not len(
            mismatch_indices
        ), f"{name}: {actual.take(mismatch_indices).to_pylist()} != {expected.take(mismatch_indices).to_pylist()}"

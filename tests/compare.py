"""Helpers for comparing Spark results with DuckDB results or with each other, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    connection.execute("SET memory_limit = '2GB'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, nulls first, optionally selecting only `columns`."""
    rows = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the schema and rows match the DuckDB query result, with a tolerance for floats only."""
    with connect_duckdb(data_dir) as connection:
        assert_same_table(df.toArrow(), connection.sql(sql).to_arrow_table())


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    """Assert that two DataFrames have the same columns and rows."""
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same columns and rows."""
    actual_types, expected_types = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert actual_types == expected_types, f"{actual_types} instead of {expected_types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_columns = [
        name for name, data_type in actual_types if pa.types.is_floating(data_type)
    ]
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in float_columns:
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9, err_msg=name
        )
    for name, _ in sort_keys:
        if not actual[name].equals(expected[name]):
            index = next(
                i
                for i, (a, b) in enumerate(zip(actual[name], expected[name]))
                if a.as_py() != b.as_py()
            )
            actual_row, expected_row = (
                table.slice(index, 1).to_pylist()[0] for table in (actual, expected)
            )
            raise AssertionError(
                f"{name} differs: {actual_row} instead of {expected_row}"
            )

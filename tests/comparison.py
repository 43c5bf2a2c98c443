"""Helpers for comparing Spark and DuckDB results, ignoring row order and floating-point error."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "FLOAT[]": "array<float>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        # Parquet statistics exclude NaN, so DuckDB must not rely on them for predicate pushdown.
        scan = f"read_parquet('{source}', can_have_nan = true)"
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM {scan}")
    return connection


def ask(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    return connect_duckdb(data_dir).sql(query).fetchall()


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if left == right:
        return True
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-11)
    return False


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or row lists match in any order, including duplicate counts."""
    actual, expected = (
        sorted(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(query)
    assert result_df.columns == list(expected.columns)
    for (name, spark_type), duckdb_type in zip(
        result_df.dtypes, map(str, expected.types)
    ):
        if not spark_type.startswith("struct"):
            assert spark_type == SPARK_TYPES.get(
                duckdb_type, duckdb_type.lower()
            ), f"{name} is {spark_type}"
    assert_same_rows(result_df, expected.fetchall())

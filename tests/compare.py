"""Helpers for comparing job output with expected rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "bus_results plant_results line_results bus_locations plant_info line_info plant_dim line_dim "
    "case_lines large_case_lines"
).split()

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "INTEGER[]": "array<int>",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
    "DOUBLE[]": "array<double>",
}


def connect(folder) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("[!.]*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def query(folder, sql: str) -> list[tuple]:
    """Run a DuckDB query against the folder's tables and return its rows."""
    with connect(folder) as connection:
        return connection.sql(sql).fetchall()


def _sort_key(row) -> tuple:
    exact = [
        (value is None, value) for value in row if not isinstance(value, (float, list))
    ]
    floats = [float(f"{value:.7g}") for value in row if isinstance(value, float)]
    return [value is None for value in row], exact, floats


def _values_match(found, expected) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_same_rows(found, expected) -> None:
    """Assert that the rows match in any order, with a tolerance for floating-point summation error."""
    found = found.collect() if isinstance(found, DataFrame) else found
    found = sorted(map(tuple, found), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for found_row, expected_row in zip(found, expected):
        assert _values_match(
            found_row, expected_row
        ), f"found {found_row}, expected {expected_row}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, folder, sql: str) -> None:
    """Assert that the result has the same schema and rows as a DuckDB query against the folder's tables."""
    with connect(folder) as connection:
        expected = connection.sql(sql)
        columns = [
            (name, _SPARK_TYPES.get(str(dtype)))
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert result.dtypes == columns, f"found {result.dtypes}, expected {columns}"
        assert_same_rows(result, expected.fetchall())

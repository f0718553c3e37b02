"""Helpers for comparing results and inspecting query plans."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from casetide.plans.sql import equivalent_sql
from casetide.sources.tables import INPUT_SCHEMAS, input_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(input_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_named_query(query_name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL queries in DuckDB and return the result."""
    return connect_duckdb(data_dir).sql(equivalent_sql(query_name)).to_arrow_table()


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def assert_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual_rows = (
        [tuple(row) for row in actual.collect()]
        if isinstance(actual, DataFrame)
        else actual
    )
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}"
    for left, right in zip(_sort_rows(actual_rows), _sort_rows(expected)):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring column and row order."""
    types = {field.name: field.type for field in actual.schema}
    assert types == {field.name: field.type for field in expected.schema}
    sorted_columns = sorted(types, key=lambda name: pa.types.is_floating(types[name]))
    assert_rows(
        *(
            list(zip(*(t[name].to_pylist() for name in sorted_columns)))
            for t in (actual, expected)
        )
    )


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that a job's result matches the result of the named SQL query."""
    assert_same_table(result_df.toArrow(), run_named_query(query_name, data_dir))


def values(df: DataFrame, column) -> list:
    """Collect one column or expression from ``df`` into a list, preserving row order."""
    return [row[0] for row in df.select(column).collect()]


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the query plan for ``df`` as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()

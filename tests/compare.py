"""Helpers for comparing results as multisets of rows."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.tables import SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    unexpected = sorted((Counter(actual) - Counter(expected)).elements(), key=_sort_key)
    missing = sorted((Counter(expected) - Counter(actual)).elements(), key=_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"surplus {unexpected[:3]}, lacking {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        for a, b in zip(actual_row, expected_row):
            is_close = (
                isinstance(a, float)
                and isinstance(b, float)
                and math.isclose(a, b, abs_tol=1e-12)
            )
            assert a == b or is_close, f"got {actual_row}, expected {expected_row}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as `query` returns in DuckDB."""
    expected = connect_duckdb(data_dir).sql(query)
    types = [str(dtype).lower() for dtype in expected.types]
    assert df.dtypes == [
        (column, _SPARK_TYPES.get(dtype, dtype))
        for column, dtype in zip(expected.columns, types)
    ]
    assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once the rows have been collected, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs."""
    plan = get_physical_plan(df)
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]

"""Small helpers for building DataFrames."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def literal_frame(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a single-partition DataFrame from a few literal rows, such as table names, without a Python worker."""
    columns = empty_frame(spark, schema).columns
    rows_json = json.dumps([dict(zip(columns, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{schema}>>"))
    )


def project_without_pushdown(
    df: DataFrame, keep_cols: Sequence[str], computed_cols: dict[str, Column]
) -> DataFrame:
    """Select `keep_cols` and `computed_cols`, evaluating each computed column only once per row.

    Catalyst pushes a filter below a plain projection by inlining its expressions. That doubles the cost of
    string parsing, and Parquet can't use such a filter anyway. A single-element generator blocks the pushdown.
    """
    values = struct(*(value.alias(name) for name, value in computed_cols.items()))
    return df.select(*keep_cols, inline(array(values)))

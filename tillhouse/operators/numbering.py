"""Globally ordered row numbers and running totals, without moving all rows, or a whole group, to one task.

Rows are range-partitioned and each partition is numbered independently. Offsets computed from a small table
of partition sizes then convert the local numbers to global ones.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, chain
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    create_map,
    desc,
    expr,
    lit,
    spark_partition_id,
    zeroifnull,
)

from tillhouse.operators.joins import join_aggregate
from tillhouse.sources.workspace import checkpoint

PARTITION_ID = "_slice"
_POSITION = "_place"


def sort_into_partitions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort `df` into range partitions of roughly equal size. Unlike `orderBy`, this is never optimized away."""
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def _is_single_partition(df: DataFrame) -> bool:
    """Return whether AQE coalesced `df` into at most one partition, in which case no offsets are needed."""
    return df.rdd.getNumPartitions() <= 1


def add_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: str | None = None,
) -> DataFrame:
    """Add `output_col` with consecutive row numbers from 1, ordered by `order_by`, which must be unique.

    If `within` names a low-cardinality string column, numbering restarts for each of its values. Only row
    counts are collected to the driver: one per shuffle partition and value of `within`.
    """
    group_cols = [within] if within else []
    # Spark resamples range boundaries for every plan. Checkpoint to keep them fixed, even if an executor is lost.
    sorted_df = checkpoint(
        sort_into_partitions(df, [*group_cols, *order_by]).selectExpr(
            "*",
            f"spark_partition_id() AS {PARTITION_ID}",
            f"monotonically_increasing_id() AS {_POSITION}",
        )
    )
    if not within and _is_single_partition(sorted_df):
        return sorted_df.selectExpr(*df.columns, f"{_POSITION} + 1 AS {output_col}")
    spans = sorted_df.groupBy(PARTITION_ID, *group_cols).agg(
        F.min(_POSITION).alias("start"), count("*").alias("size")
    )
    spans = sorted(spans.collect(), key=lambda span: span["start"])

    # Positions are consecutive within a partition, so one offset per partition makes them globally consecutive.
    partition_offsets: dict[int, int] = {}
    group_offsets: dict[str, int] = {}
    for span, preceding_count in zip(
        spans, accumulate((span["size"] for span in spans), initial=0)
    ):
        partition_offsets.setdefault(
            span[PARTITION_ID], preceding_count + 1 - span["start"]
        )
        if within:
            group_offsets.setdefault(span[within], preceding_count)
    offsets_sql = ", ".join(
        f"{partition_offsets.get(index, 0)}L"
        for index in range(max(partition_offsets, default=0) + 1)
    )
    row_number = expr(f"{_POSITION} + array({offsets_sql})[{PARTITION_ID}]")
    if group_offsets:
        row_number -= create_map(*map(lit, chain.from_iterable(group_offsets.items())))[
            col(within)
        ]
    return sorted_df.select(*df.columns, row_number.alias(output_col))


def add_exclusive_prefix_sum(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_col: str,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the sum of `value_col` over preceding rows in the same `within` group (0 for the first row).

    `order_by` must be unique within a group. There may be any number of groups, of any size.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*within, *order_by).withColumn(
            PARTITION_ID, spark_partition_id()
        )
    )
    key_cols = [PARTITION_ID, *within]
    preceding_rows = (
        Window.partitionBy(*key_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sum = zeroifnull(F.sum(value_col).over(preceding_rows))
    if _is_single_partition(partitioned_df):
        return partitioned_df.select(*df.columns, local_sum.alias(output_col))

    # Only a partition's first group can start in an earlier partition, so there are fewer offsets than partitions.
    preceding_partitions = (
        Window.partitionBy(*within)
        .orderBy(PARTITION_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*key_cols)
        .agg(F.sum(value_col).alias("_total"))
        .select(
            *(col(column).alias(f"_of_{column}") for column in key_cols),
            F.sum("_total").over(preceding_partitions).alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )
    condition = reduce(
        and_, (col(column).eqNullSafe(col(f"_of_{column}")) for column in key_cols)
    )
    total = zeroifnull("_carried") + local_sum
    return partitioned_df.join(broadcast(offsets_df), condition, "left").select(
        *df.columns, total.alias(output_col)
    )


def rank_descending(
    df: DataFrame, value_col: str, output_col: str, within: Sequence[str]
) -> DataFrame:
    """Add `output_col`, the rank: 1 plus the number of rows in the same `within` group with a greater `value_col`.

    Ties are aggregated before ranking, so neither a large group nor a frequent value overloads a single task.
    """
    df = checkpoint(df)
    key_cols = [*within, value_col]
    counts_df = df.groupBy(*key_cols).agg(count("*").alias("_tied"))
    prefix_sums_df = add_exclusive_prefix_sum(
        counts_df, [desc(value_col)], "_tied", "_ahead", within
    )
    ranks_df = prefix_sums_df.select(
        *key_cols, (col("_ahead") + 1).cast("int").alias(output_col)
    )
    return join_aggregate(df, ranks_df, key_cols, nulls_match=True)

"""Find runs of equal values per key (gaps and islands) without shuffling all of a key's rows to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    nvl,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tillhouse.operators.numbering import PARTITION_ID
from tillhouse.sources.workspace import checkpoint


def find_value_runs(
    df: DataFrame, key_col: str, order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with equal `value_cols` (null-safe).

    `key_col` must be non-null and `order_col` unique per key. Each run has a 1-based number `run`, a `row_count`,
    and the `order_col` values of its first row (`start`) and of the next run's first row (`end`).

    Rows are range-partitioned by key and order, so a long history spans many tasks. Runs are found within each
    partition and then merged across partition boundaries, which needs only a small summary per partition.
    """
    local_window = Window.partitionBy(key_col, PARTITION_ID).orderBy("start")
    state = col("_state")
    local_runs = checkpoint(
        df.select(
            key_col, col(order_col).alias("start"), struct(*value_cols).alias("_state")
        )
        .repartitionByRange(key_col, "start")
        .withColumn(PARTITION_ID, spark_partition_id())
        .withColumns(
            {
                "_place": row_number().over(local_window),
                "_changed": ~state.eqNullSafe(lag(state).over(local_window)),
                "_rows": count("*").over(Window.partitionBy(key_col, PARTITION_ID)),
            }
        )
        .filter("_changed")
        .select(
            key_col,
            PARTITION_ID,
            "start",
            "_state",
            row_number().over(local_window).alias("run"),
            lead("start").over(local_window).alias("end"),
            (
                nvl(lead("_place").over(local_window), col("_rows") + 1) - col("_place")
            ).alias("row_count"),
        )
    )
    with_adjustments = local_runs.join(
        broadcast(_compute_boundary_adjustments(local_runs, key_col)),
        [key_col, PARTITION_ID],
        "left",
    )
    return with_adjustments.filter("run > 1 OR _continues IS NOT TRUE").selectExpr(
        key_col,
        "run + nvl(_shift, 0) AS run",
        "_state.*",
        "row_count + if(end IS NULL, nvl(_rows_beyond, 0), 0) AS row_count",
        "start",
        "nvl(end, _next_start) AS end",
    )


def _compute_boundary_adjustments(local_runs: DataFrame, key_col: str) -> DataFrame:
    """Compute run adjustments for keys that span multiple partitions. Returns at most two rows per partition."""
    key_window = Window.partitionBy(key_col).orderBy(PARTITION_ID)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = (
        Window.partitionBy(key_col)
        .orderBy(desc(PARTITION_ID))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_summaries = (
        local_runs.filter("run = 1 OR end IS NULL")
        .groupBy(key_col, PARTITION_ID)
        .agg(
            min_by(struct("_state", "start", "end", "row_count"), "run").alias("head"),
            max_by("_state", "run").alias("last_state"),
            F.max("run").alias("runs"),
        )
        .withColumns(
            {
                "_continues": col("head._state").eqNullSafe(
                    lag("last_state").over(key_window)
                ),
                "pieces": count("*").over(Window.partitionBy(key_col)),
            }
        )
        .filter("pieces > 1")
        .withColumn(
            "runs_before",
            zeroifnull(F.sum(expr("runs - int(_continues)")).over(preceding_window)),
        )
    )
    # Partitions that continue the same run have the same number of preceding runs.
    continuation_rows = F.sum(expr("if(_continues, head.row_count, 0)")).over(
        Window.partitionBy(key_col, "runs_before")
    )
    return partition_summaries.withColumn("continuation", continuation_rows).select(
        key_col,
        PARTITION_ID,
        "_continues",
        expr("runs_before - int(_continues)").alias("_shift"),
        lead("continuation").over(key_window).alias("_rows_beyond"),
        F.min(expr("if(_continues, head.end, head.start)"))
        .over(following_window)
        .alias("_next_start"),
    )

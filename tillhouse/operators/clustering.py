"""Z-order clustering for data skipping on two columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.operators.numbering import sort_into_partitions

# (shift, mask) steps that spread out the bits of a 32-bit integer for interleaving.
_SPREAD_STEPS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def cluster_by_z_order(
    df: DataFrame, partition_by: Sequence[str], x_col: str, y_col: str, tiebreaker: str
) -> DataFrame:
    """Range-partition and sort `df` by `partition_by`, then by the Z-order of two id columns.

    Each file and page then covers a narrow range of both ids, so Parquet's min/max statistics skip most of
    them for a filter on either. `tiebreaker` lets a large table partition or a hot id pair span several files.

    Ids are grouped by bit length and aligned on their most significant bit. This weights both columns equally,
    even if one has much higher cardinality, without having to collect statistics first.
    """
    axes = {"_x": x_col, "_y": y_col}
    z_df = df.withColumns(
        {f"{axis}_bits": expr(f"int(log2({id_col}))") for axis, id_col in axes.items()}
    )
    aligned = {
        axis: expr(f"bigint({id_col} / pow(2, {axis}_bits - 30))")
        for axis, id_col in axes.items()
    }
    z_df = z_df.withColumns(aligned)
    for shift, mask in _SPREAD_STEPS:
        z_df = z_df.withColumns(
            {
                axis: expr(f"({axis} | shiftleft({axis}, {shift})) & {mask}L")
                for axis in axes
            }
        )
    z_df = z_df.withColumn("_z", expr("shiftleft(_x, 1) | _y")).drop(*axes)
    z_order_cols = ["_x_bits", "_y_bits", "_z"]
    return sort_into_partitions(z_df, [*partition_by, *z_order_cols, tiebreaker]).drop(
        *z_order_cols
    )

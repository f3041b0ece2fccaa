"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, struct


def first_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key according to `order_by`. Nulls are never filled from later rows.

    Partial aggregation reduces each input task to one row per key before the shuffle, even for hot keys.
    """
    values = struct(*(column for column in df.columns if column not in key_cols))
    sort_key = struct(*order_by) if len(order_by) > 1 else order_by[0]
    return (
        df.groupBy(*key_cols)
        .agg(min_by(values, sort_key).alias("_first"))
        .select(*key_cols, "_first.*")
    )

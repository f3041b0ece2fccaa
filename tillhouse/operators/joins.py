"""Join helpers that handle skewed keys."""

import re
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest

from tillhouse.sources.files import FileSystemClient


def join_aggregate(
    df: DataFrame,
    agg_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `df` to `agg_df`, an aggregate grouped by `join_keys`.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle. An aggregate is
    already partitioned by its key, so Spark would reuse that partitioning and process the hot key in a single
    task. Joining on `greatest(key, key)`, which equals the key, forces a separate shuffle of the aggregate.
    """
    key_copies = {
        f"_summary_{column}": greatest(column, column) for column in join_keys
    }
    right_df = agg_df.withColumns(key_copies).drop(*join_keys)
    conditions = [
        (
            col(left_key).eqNullSafe(col(right_key))
            if nulls_match
            else col(left_key) == col(right_key)
        )
        for left_key, right_key in zip(join_keys, key_copies)
    ]
    return df.join(right_df, reduce(and_, conditions), how).drop(*key_copies)


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the total size of a scan's input files is within the auto-broadcast join threshold."""
    spark = df.sparkSession
    size_match = re.match(
        r"(-?\d+)([kmgt]?)",
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold").lower(),
    )
    threshold_bytes = int(size_match[1]) * 1024 ** ["", *"kmgt"].index(size_match[2])
    file_sizes = (
        FileSystemClient(spark, path).size_of(path)
        for path in map(unquote, df.inputFiles())
    )
    return all(total <= threshold_bytes for total in accumulate(file_sizes, initial=0))


def filter_new_records(
    candidates_df: DataFrame, existing_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the candidate rows whose key is not in `existing_df`. Keys containing a null never match.

    Existing keys are deduplicated first, so a heavily repeated key can't skew the join.
    """
    return candidates_df.join(
        existing_df.select(*join_keys).distinct(), list(join_keys), "left_anti"
    )

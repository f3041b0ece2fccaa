"""Salt hot keys to spread them across tasks where adaptive query execution can't handle the skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, ceil, col, expr

from tillhouse.operators.balance import get_shuffle_partitions

SALT = "_salt"

# A key is split into salt buckets no larger than a quarter of an average shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 4


def find_hot_keys(keys_df: DataFrame, total_rows: Column) -> DataFrame:
    """Return the keys that are too frequent for one task, with the number of salt buckets each needs (`pieces`).

    `keys_df` has at most `total_rows` rows. A hot key accounts for more than a fixed fraction of them, so there are
    fewer than four hot keys per shuffle partition, regardless of data size.
    """
    total_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(keys_df)
    num_buckets = ceil(col("count") / total_rows * total_buckets).alias("pieces")
    return (
        keys_df.groupBy(keys_df.columns)
        .count()
        .select(*keys_df.columns, num_buckets)
        .filter("pieces > 1")
    )


def with_salt(
    df: DataFrame, hot_keys: DataFrame, key_cols: Sequence[str], unique_col: str
) -> DataFrame:
    """Add a salt column that distributes each hot key's rows across its buckets; it is null for all other keys.

    The salt is a hash of `unique_col` rather than a random value, so it is deterministic across task retries.
    """
    salt = expr(f"pmod(xxhash64({unique_col}), pieces)")
    return (
        df.join(broadcast(hot_keys), list(key_cols), "left")
        .withColumn(SALT, salt)
        .drop("pieces")
    )

"""Partitioning helpers for cases where Spark's size-based partitioning would leave cores idle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, spark_partition_id

# A scan is skewed if one task reads more than this multiple of the rows it would get in an even split.
_SKEW_FACTOR = 3
# Candidate keys to try per partition, enough to cover every partition with near certainty.
_KEY_SEARCH_FACTOR = 32


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count before adaptive query execution (AQE) coalesces any."""
    get_conf = df.sparkSession.conf.get
    initial_partitions = get_conf(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or get_conf("spark.sql.shuffle.partitions"))


def find_partition_keys(spark: SparkSession, num_partitions: int) -> list[int]:
    """Find integer keys that each hash to a different partition. Consecutive integers would collide."""
    keys_df = spark.range(
        _KEY_SEARCH_FACTOR * num_partitions, numPartitions=1
    ).selectExpr("int(id) AS key")
    return sorted(
        key
        for _, key in keys_df.groupBy(pmod(F.hash("key"), num_partitions))
        .min("key")
        .collect()
    )


def repartition_if_skewed(df: DataFrame, unique_col: str) -> DataFrame:
    """Repartition a file scan by `unique_col` if a few tasks would read most of the rows.

    Spark splits files by size, but each Parquet row group is read by a single task, and some writers put a million
    rows in one row group. This matters before expensive per-row work. The check reads only the footers, and a table
    with at least one file per core is never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        not 0 < len(df.inputFiles()) < cores
        or (tasks := df.select().rdd.getNumPartitions()) <= _SKEW_FACTOR
    ):
        return df
    sizes_df = df.groupBy(spark_partition_id()).count()
    (is_skewed,) = sizes_df.selectExpr(
        f"max(count) > {_SKEW_FACTOR} * sum(count) / {min(tasks, cores)}"
    ).first()
    return df.repartition(cores, unique_col) if is_skewed else df

"""Build a Spark session with the configuration the jobs expect."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Dimension joins use no hints: AQE broadcasts tables that are small at runtime,
    # and otherwise splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when a dimension's partitions fit this threshold, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above 2,000 partitions Spark records only the mean size of a task's shuffle blocks, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Each task keeps one sketch per category and month. Above this threshold it falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds every row id, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One load generates more classes than the default cache holds; a stream would recompile them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders slow down codegen compilation, and the jobs add no classes that need isolation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression is slow for 50-column projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If `master` is omitted, it is left to spark-submit."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()

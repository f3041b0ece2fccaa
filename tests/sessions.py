"""Spark sessions for tests."""

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from tillhouse.session import build_session

# Use many partitions, shuffle joins and small Arrow batches so a few hundred rows cross partition and batch boundaries.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}

# AQE thresholds scaled down to the sample data. Skewed partitions must split without forcing the optimization.
SCALED_DOWN_CONF = {
    "spark.sql.shuffle.partitions": "50",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.maxMetadataStringLength": "10000",
}


def create_local_session(shared_dir: Path) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "8g",
        # Jobs on small inputs finish before the optimizing JIT compiler (C2) would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(shared_dir),
        "spark.sql.warehouse.dir": str(shared_dir / "catalog"),
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def new_session_with_conf(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Return a new session that shares the SparkContext of `spark`, with `conf` applied."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session

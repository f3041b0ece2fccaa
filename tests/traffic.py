"""Helpers for measuring Spark shuffle and input metrics."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total shuffle bytes written by its stages."""
    return sum(
        stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, action)
    )


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total rows its stages read from files. A cached batch counts as one row."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        spark.range(1, numPartitions=1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().jobsList(None).head().stageIds().head()

    first_stage_id = run_marker_stage()
    action()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, run_marker_stage()),
    )
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]

"""Fault injection helpers that simulate a crash at a chosen step or executor loss."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from tillhouse.sources.files import FileSystemClient


@contextmanager
def stopped_before(target_part: str) -> Iterator[None]:
    """Fail any rename to a path containing `target_part`, and assert that the block raises that error."""
    original_rename = FileSystemClient.rename

    def rename_or_fail(fs: FileSystemClient, source: str, target: str) -> None:
        if target_part in target:
            raise OSError("stopped by the test")
        original_rename(fs, source, target)

    with patch.object(FileSystemClient, "rename", rename_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by dropping all shuffle output whenever a Spark job starts in the block.

    Fails unless this causes at least one stage retry.
    """
    map_outputs = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    status = spark.sparkContext.statusTracker()
    executor_id = spark.conf.get("spark.executor.id")
    done = threading.Event()
    seen_jobs = set()

    def drop_shuffle_output() -> None:
        while not done.wait(0.002):
            if new_jobs := set(status.getActiveJobsIds()) - seen_jobs:
                map_outputs.removeOutputsOnExecutor(executor_id)
                seen_jobs.update(new_jobs)

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        done.set()
        thread.join()
    stages = (
        status.getStageInfo(stage_id)
        for job_id in seen_jobs
        for stage_id in status.getJobInfo(job_id).stageIds
    )
    assert any(stage and stage.currentAttemptId for stage in stages)


def list_data_files(root: str, pattern: str = "**") -> set[str]:
    """Return the names of the Parquet files under `root`. Every write generates new file names."""
    return {
        path.name
        for path in Path(root.removeprefix("file:")).glob(f"{pattern}/*.parquet")
    }

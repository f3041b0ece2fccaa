"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import FileSystemClient

_SETUP_LOCK = threading.Lock()
# Stacks of previous values to restore, keyed by session and config key.
_SAVED_SETTINGS: dict[tuple[SparkSession, str], list[str | None]] = {}

# Limit Parquet memory use: plain, uncompressed values in row groups that stay small even when rows are large.
_PLAIN_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 2**18,
    "parquet.page.size.row.check.min": 1,
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`. Only a local session may go without; it gets a temporary one."""
    spark_context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SETUP_LOCK:
        if spark_context.getCheckpointDir() is None:
            if not configured_dir and not spark_context.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors can reach"
                )
            spark_context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="tillhouse-")
            )
    return configured_dir or spark_context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None, prefix: str) -> str:
    """Return `out_dir` if provided, otherwise a unique path in the shared folder."""
    return (
        out_dir or f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )


def write_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` as Parquet to `folder`, which must not already exist, and read them back."""
    rows.write.parquet(folder, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def checkpoint(
    rows: DataFrame, bucket_by: str | None = None, buckets: int = 1
) -> DataFrame:
    """Eagerly materialize `rows` in the shared folder and truncate their lineage.

    If `bucket_by` is set and the session supports it, the data is bucketed by that column into `buckets` buckets
    and retained until Spark exits. Partitioning the result the same way then requires no shuffle.
    """
    spark = rows.sparkSession
    get_shared_folder(spark)
    if bucket_by and _supports_bucketing(spark, buckets):
        return (
            ScratchSpace(spark)
            .keep_until_exit()
            .bucketed_table(rows, bucket_by, buckets)
        )
    return rows.checkpoint()


def _supports_bucketing(spark: SparkSession, buckets: int) -> bool:
    """Return whether the catalog is in-memory and `buckets` is within the configured limit.

    Bucketing requires a catalog entry, and scratch tables should not be registered in a shared metastore.
    """
    is_in_memory_catalog = (
        spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    )
    return is_in_memory_catalog and buckets <= int(
        spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config. If blocks overlap, the last one to exit restores the original values."""
    with _SETUP_LOCK:
        for key, value in values.items():
            _SAVED_SETTINGS.setdefault((spark, key), []).append(
                spark.conf.get(key, None)
            )
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _SETUP_LOCK:
            for key in values:
                if (previous_value := _SAVED_SETTINGS[spark, key].pop()) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous_value)
                if not _SAVED_SETTINGS[spark, key]:
                    del _SAVED_SETTINGS[spark, key]


class ScratchSpace:
    """A temporary folder in shared storage for a job's intermediate tables, deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = resolve_output_folder(spark, None, "scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        FileSystemClient(self._spark, self._folder).remove(self._folder)

    def keep_until_exit(self) -> Self:
        """Defer cleanup until Spark exits. Use instead of a `with` block when a lazy result still reads the tables."""
        fs = FileSystemClient(self._spark, self._folder)
        fs.make_folder(self._folder)
        fs.remove_at_exit(self._folder)
        return self

    def path(self) -> str:
        """Return a unique path in the scratch folder."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def table(self, rows: DataFrame, path: str | None = None) -> DataFrame:
        """Materialize `rows` as Parquet and read them back, cleaning up the shuffle files that are no longer needed."""
        path = path or self.path()
        with settings(
            self._spark,
            {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
        ):
            rows.write.parquet(path, compression="zstd")
        return self._spark.read.schema(rows.schema).parquet(path)

    def bucketed_table(
        self, rows: DataFrame, bucket_by: str, buckets: int
    ) -> DataFrame:
        """Like `table`, but bucketed by `bucket_by`. The catalog entry is dropped as soon as the table is opened."""
        table_name = f"spark_catalog.default.scratch_{uuid.uuid4().hex}"
        # Concurrent writers let a task skip the sort when all of its rows belong to one bucket.
        with settings(self._spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"}):
            rows.write.bucketBy(buckets, bucket_by).saveAsTable(
                table_name, "parquet", path=self.path(), **_PLAIN_PARQUET_OPTIONS
            )
        try:
            return self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` as Parquet so that downstream joins are planned using the actual data size.

    Iterative jobs need this. A regular checkpoint retains its size estimate, and the estimates multiply across
    repeated joins until computing them dominates planning time. The files are deleted when Spark exits.
    """
    return ScratchSpace(rows.sparkSession).keep_until_exit().table(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` on the executors for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

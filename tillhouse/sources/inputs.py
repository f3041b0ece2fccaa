"""Readers for the raw inputs: Parquet tables at `<data_dir>/<table>.parquet`, each a file or a directory.

Schemas are declared, never inferred, so opening a table does not trigger a Spark job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.feed import TEXT_SCHEMA
from tillhouse.sources.files import FileSystemClient
from tillhouse.sources.store import TableStore

STAGING = "staging"
STAGING_SCHEMA = f"row_id bigint, {TEXT_SCHEMA}"

SCHEMAS = {
    # Staged records. The row id is unique and defines the load order.
    "feed_rows": STAGING_SCHEMA,
    # Staged records from incremental deliveries. Rows may repeat, but only as exact duplicates.
    "feed_batches": f"row_id bigint, batch_id bigint, staged_at timestamp_ntz, {TEXT_SCHEMA}",
    # Delivered CSV files, one per row. The file id is unique and defines the load order.
    "feed_files": "file_id bigint, file_name string, content string",
}

BYTES_PER_MICRO_BATCH = 256 * 2**30


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staging table that a CSV load wrote under `data_dir`, falling back to `feed_rows`."""
    store = TableStore(spark, data_dir)
    if store.holds(STAGING):
        return store.read(STAGING, STAGING_SCHEMA)
    return read_input(spark, data_dir, "feed_rows")


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet file or directory as a stream that picks up newly added files."""
    if not FileSystemClient(spark, path).is_folder(path):
        # The file stream source accepts a directory or a glob, but not a plain file path.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", BYTES_PER_MICRO_BATCH)
        .parquet(path)
    )


def stream_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, table), SCHEMAS[table])

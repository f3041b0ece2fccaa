"""Streaming versions of the staging and warehouse loads.

Each micro-batch runs as a regular idempotent load, which inserts only missing rows and publishes them atomically.
A micro-batch replayed after a restart therefore completes its load, or skips it if it is already complete.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillhouse.functions.keys import date_from_key
from tillhouse.operators.concurrency import side_by_side
from tillhouse.operators.numbering import sort_into_partitions
from tillhouse.plans.csv_load import DELIVERY_LOAD_PREFIX, stage_and_load
from tillhouse.plans.ids import HIGH_WATER_MARKS, HIGH_WATER_MARKS_SCHEMA, SOURCE_ROWS
from tillhouse.plans.load import WarehouseLoad, in_fact_order
from tillhouse.plans.merge import import_tables, build_stored_id_columns
from tillhouse.plans.staging import (
    STAGED_SCHEMA,
    compact_ledger,
    get_latest_ledger_entries,
    report_refusals,
    stage_contents,
)
from tillhouse.quality.validation import REJECTS, REJECTS_SCHEMA, typed_sale_fields
from tillhouse.reports.wide import sales_with_natural_keys
from tillhouse.sources.inputs import STAGING, stream_input
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import read_published_warehouse
from tillhouse.sources.workspace import cached, resolve_output_folder
from tillhouse.streaming.runner import run_stream

_STREAM_LOAD_PREFIX = "streamed-"


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stage each incoming CSV file from `feed_files` exactly once, and return the staging table."""
    store = TableStore(spark, resolve_output_folder(spark, out_dir, "staging"))

    def stage_batch(files_df: DataFrame, _: int) -> None:
        with cached(files_df):
            stage_contents(store, files_df)
        compact_ledger(store)

    run_stream(stream_input(spark, data_dir, "feed_files"), store, stage_batch, every)
    return store.read(STAGING, STAGED_SCHEMA)


def stream_strict_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Merge incoming files from `feed_files` into a copy of the existing warehouse, and return the new sales.

    Each file is loaded in full, exactly once. A file that is malformed or contains an invalid value is rejected and
    none of its rows are loaded. With `enforce`, any rejected file raises an error when the stream ends.
    The `stored_` ID columns are null for new dimension members.
    """
    store = TableStore(spark, resolve_output_folder(spark, out_dir, "warehouse"))
    high_water_marks = _get_imported_high_water_marks(
        store, import_tables(store, data_dir)
    )
    max_imported_row_id = high_water_marks[SOURCE_ROWS]

    def merge_batch(files_df: DataFrame, _: int) -> None:
        with cached(files_df):
            stage_and_load(
                store,
                lambda: stage_contents(
                    store, files_df, strict=True, above=max_imported_row_id
                ),
            )
        compact_ledger(store)
        compact_warehouse(store, DELIVERY_LOAD_PREFIX)

    run_stream(stream_input(spark, data_dir, "feed_files"), store, merge_batch, every)
    report_refusals(get_latest_ledger_entries(store), enforce)

    warehouse = read_published_warehouse(store)
    stored_id_columns = build_stored_id_columns(warehouse.layout, high_water_marks)
    sales_df = sales_with_natural_keys(warehouse, *stored_id_columns).withColumn(
        "date_id", date_from_key("date_id")
    )
    # No imported sale exceeds this row ID, so predicate pushdown skips their files and only new sales are joined.
    sales_df = sales_df.filter(col("source_row_id") > max_imported_row_id)
    staged_df = store.read(STAGING, STAGED_SCHEMA).select(
        "file_id", "record_no", "row_id"
    )
    new_sales_df = staged_df.join(sales_df, expr("row_id = source_row_id")).drop(
        "row_id", "sales_fact_id"
    )
    return new_sales_df.withColumnRenamed("date_id", "sale_date")


def _get_imported_high_water_marks(
    store: TableStore, import_load: str
) -> dict[str, int]:
    """Return the highest IDs in the source warehouse at the time `import_load` copied it."""
    fact_table = read_published_warehouse(store).layout.by_role["sales"]
    # Raises if the folder already had its own fact table, which the high-water marks would not cover.
    sales_df = store.read_part(import_load, fact_table.name, fact_table.schema)
    high_water_marks = dict(
        store.read_part(import_load, HIGH_WATER_MARKS, HIGH_WATER_MARKS_SCHEMA)
        .groupBy("table_name")
        .max("highest_id")
        .collect()
    )
    if SOURCE_ROWS not in high_water_marks:
        # Backward compatibility: a stream may resume on a copy that an older version created without this mark.
        (high_water_marks[SOURCE_ROWS],) = sales_df.selectExpr(
            "nvl(max(source_row_id), 0)"
        ).first()
    return high_water_marks


def compact_warehouse(store: TableStore, load_prefix: str) -> None:
    """Compact the small parts from loads whose names start with `load_prefix`, preserving each table's sort order."""
    layout = read_published_warehouse(store).layout
    schemas = {table.name: table.schema for table in layout.tables()} | {
        REJECTS: REJECTS_SCHEMA,
        HIGH_WATER_MARKS: HIGH_WATER_MARKS_SCHEMA,
    }

    def sort_by_id(df: DataFrame) -> DataFrame:
        return sort_into_partitions(df, df.columns[:1])

    with side_by_side(store.spark) as submit:
        for name, schema in schemas.items():
            submit(
                store.compact,
                name,
                schema,
                load_prefix,
                in_fact_order if name == layout.by_role["sales"].name else sort_by_id,
            )


def stream_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Incrementally load the dimension and fact tables from `feed_batches`; return the fact rows with natural keys.

    Rows are deduplicated against the warehouse itself, so the stream is stateless and each row is loaded once, even
    if it is late or redelivered. Small parts are compacted as they accumulate. With `strict`, an invalid value
    fails the stream before its micro-batch writes anything; a non-strict run can resume from that point.
    """
    store = TableStore(spark, resolve_output_folder(spark, out_dir, "warehouse"))

    def load_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df.withColumns(typed_sale_fields())) as typed_df:
            WarehouseLoad(
                store, typed_df, redelivered=True, prefix=_STREAM_LOAD_PREFIX
            ).run(strict)
        compact_warehouse(store, _STREAM_LOAD_PREFIX)

    run_stream(
        stream_input(spark, data_dir, "feed_batches").drop("batch_id", "staged_at"),
        store,
        load_batch,
        every,
    )
    return sales_with_natural_keys(read_published_warehouse(store)).drop(
        "sales_fact_id"
    )

"""End-to-end load: CSV files to staging, then to the 17 warehouse tables.

The files staged by one run form a *delivery*. Deliveries are loaded incrementally, so the cost of a run depends on
the data that arrived since the last one, not on the size of the history.

A `strict` load also rejects any file containing an invalid value. It loads the remaining files, then fails if any
of its input files is marked as rejected.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tillhouse.model import match_columns
from tillhouse.operators.frames import literal_frame, union_all
from tillhouse.operators.id_sets import summarize_ids
from tillhouse.plans.extract import natural_key
from tillhouse.plans.load import WarehouseLoad
from tillhouse.plans.staging import (
    STAGED_SCHEMA,
    report_refusals,
    stage_contents,
    stage_paths,
)
from tillhouse.quality.files import BAD_VALUE, REFUSAL_REASONS
from tillhouse.quality.validation import REJECTS, get_unresolved_rejects
from tillhouse.sources.inputs import STAGING, STAGING_SCHEMA, read_input
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import Warehouse, read_published_warehouse
from tillhouse.sources.workspace import resolve_output_folder

# A delivery's warehouse load is named with this prefix plus the name of its staging load.
DELIVERY_LOAD_PREFIX = "rows-of-"


def load_csv_files(
    store: TableStore, paths: Sequence[str], strict: bool = False
) -> Warehouse:
    """Stage the new files in `paths` and load their rows into the warehouse. Each rejected file is logged."""
    report_refusals(
        stage_and_load(store, lambda: stage_paths(store, paths, strict)), enforce=strict
    )
    return read_published_warehouse(store)


def csv_to_warehouse_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load `feed_files` into staging and then the 17 tables, and return each table's row count.

    Reruns on the same `out_dir` are idempotent: only newly added files are loaded.
    """
    store = TableStore(spark, resolve_output_folder(spark, out_dir, "warehouse"))
    ledger = stage_and_load(
        store,
        lambda: stage_contents(
            store, read_input(spark, data_dir, "feed_files"), strict
        ),
    )
    if strict:
        report_refusals(ledger, enforce=True)
    return count_table_rows(store)


def strict_csv_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Load `feed_files` in strict mode and report, from the written tables, what each file added or why it failed.

    The status is `loaded`, `bad_file` or `bad_value`; `bad_record` and `bad_column` locate the first invalid value.
    A dimension member counts as new in the first file that references it. With `enforce`, any rejected file raises
    an error after the other files are loaded.
    """
    store = TableStore(spark, resolve_output_folder(spark, out_dir, "warehouse"))
    ledger = stage_and_load(
        store,
        lambda: stage_contents(store, read_input(spark, data_dir, "feed_files"), True),
    )
    report_refusals(ledger, enforce)

    warehouse = read_published_warehouse(store)
    staged = store.read(STAGING, STAGED_SCHEMA)
    staged_with_sales = staged.join(
        warehouse["sales"], expr("row_id = source_row_id"), "left"
    )
    metrics = staged_with_sales.selectExpr(
        "file_id",
        "1 AS staged_rows",
        "int(source_row_id IS NOT NULL) AS fact_rows",
        "total_price",
    )
    for role in ("customers", "products", "stores"):
        (key_col,) = match_columns(role)
        first_file_per_key = staged.groupBy(natural_key(role).alias(key_col)).agg(
            F.min("file_id").alias("file_id")
        )
        new_members = first_file_per_key.join(
            warehouse[role], key_col, "left_semi"
        ).selectExpr("file_id", f"1 AS new_{role}")
        metrics = metrics.unionByName(new_members, allowMissingColumns=True)
    metric_cols = metrics.columns[1:]
    file_metrics = metrics.groupBy("file_id").agg(
        *(F.sum(metric).alias(metric) for metric in metric_cols)
    )

    rejection_status = when(col("status") == BAD_VALUE, BAD_VALUE).otherwise("bad_file")
    status = (
        when(col("status").isin(*REFUSAL_REASONS), rejection_status)
        .otherwise("loaded")
        .alias("status")
    )
    files = ledger.select("file_id", "file_name", status, "bad_record", "bad_column")
    return files.join(file_metrics, "file_id", "left").fillna(0, metric_cols)


def count_table_rows(store: TableStore) -> DataFrame:
    """Return row counts for staging, unresolved rejects and each model table, plus the fact table's revenue."""
    table_names = [
        STAGING,
        REJECTS,
        *(table.name for table in read_published_warehouse(store).layout.tables()),
    ]
    # Only the fact table has total_price. The other tables are counted without reading any columns.
    table_dfs = {
        name: store.read(name, "total_price decimal(14,2)") for name in table_names
    }
    table_dfs[REJECTS] = get_unresolved_rejects(store).selectExpr("NULL AS total_price")
    all_rows = union_all(
        df.selectExpr(f"'{name}' AS table_name", "*") for name, df in table_dfs.items()
    )
    table_totals = all_rows.groupBy("table_name").agg(
        count("*").alias("row_count"), F.sum("total_price").alias("total_price")
    )
    all_tables = literal_frame(
        store.spark, "table_name string", [[name] for name in table_names]
    )
    return all_tables.join(table_totals, "table_name", "left").fillna(0, ["row_count"])


def stage_and_load(store: TableStore, stage_fn: Callable[[], DataFrame]) -> DataFrame:
    """Resume any interrupted load, then run `stage_fn`, load the rows it staged and return its ledger entries."""
    if any(
        load_name.startswith(DELIVERY_LOAD_PREFIX)
        for load_name in store.unfinished_loads()
    ):
        _load_pending_deliveries(store)
    ledger = stage_fn()
    _load_pending_deliveries(store)
    return ledger


def _load_pending_deliveries(store: TableStore) -> None:
    """Load the staged deliveries that aren't in the warehouse yet, in row id order."""
    pending_loads = {
        DELIVERY_LOAD_PREFIX
        + delivery: store.read_part(delivery, STAGING, STAGING_SCHEMA)
        for delivery in store.loads_of(STAGING)
        if not store.is_finished(DELIVERY_LOAD_PREFIX + delivery)
    }
    load_names = list(pending_loads)
    if len(load_names) > 1:
        load_names.sort(
            key=lambda name: summarize_ids(pending_loads[name], "row_id").lowest
            or math.inf
        )
    for name in load_names:
        WarehouseLoad(store, pending_loads[name], name=name).run()

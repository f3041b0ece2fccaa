"""Merge incremental batches (`feed_batches`) into the existing warehouse (the `wh_` tables).

The source tables are read-only. Each job imports the tables it needs into a writable copy in `out_dir`, then
inserts the new rows. Jobs are idempotent: a rerun with the same `out_dir` copies and inserts nothing.

With `strict`, any invalid value fails the job before it writes. A job reads only the tables it merges into, unless
`scan_references` is set: new ids then also exceed the orphaned foreign keys in other tables, such as the fact table.
"""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from tillhouse.functions.keys import date_from_key
from tillhouse.model import (
    ENTITIES,
    LOOKUPS,
    ROLES,
    Layout,
    id_column,
    match_columns,
    get_parent_roles,
    with_parents,
)
from tillhouse.operators.concurrency import side_by_side
from tillhouse.operators.frames import union_all
from tillhouse.plans.extract import BATCH_ID
from tillhouse.plans.ids import HIGH_WATER_MARKS, HIGH_WATER_MARKS_SCHEMA, ids_in_use
from tillhouse.plans.load import WarehouseLoad
from tillhouse.quality.validation import validate_strict_load
from tillhouse.sources.inputs import read_input
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import open_warehouse, read_published_warehouse
from tillhouse.sources.workspace import resolve_output_folder


def import_tables(
    store: TableStore,
    data_dir: str,
    roles: Iterable[str] = ROLES,
    scan_references: bool = False,
) -> str:
    """Copy the tables for `roles` from `data_dir` into `store` without validation, skipping any that already exist.

    New ids will exceed the ids in these tables and the source's high-water marks. With `scan_references`, they also
    exceed the orphaned foreign keys in all other tables, at the cost of scanning them. Returns the load name.
    """
    source = open_warehouse(store.spark, data_dir)
    tables = source.layout.tables(roles)
    load_name = "adopted-" + "-".join(table.name for table in tables)
    if store.is_finished(load_name):
        return load_name
    store.begin(load_name)
    tables_to_copy = [
        table
        for table in tables
        if store.is_committed(load_name, table.name) or not store.holds(table.name)
    ]
    high_water_marks = ids_in_use(
        source, tables, also_in=source.layout.tables() if scan_references else ()
    )
    with side_by_side(store.spark) as submit:
        submit(
            store.commit,
            load_name,
            HIGH_WATER_MARKS,
            high_water_marks.union(
                TableStore(store.spark, data_dir).read(
                    HIGH_WATER_MARKS, HIGH_WATER_MARKS_SCHEMA
                )
            ),
        )
        for table in tables_to_copy:
            submit(store.commit, load_name, table.name, source.read(table))
    store.publish(
        load_name, [HIGH_WATER_MARKS, *(table.name for table in tables_to_copy)]
    )
    return load_name


def merge_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    roles: Iterable[str],
    strict: bool = False,
    scan_references: bool = False,
    by_batch: bool = False,
    optional: Collection[str] = (),
) -> WarehouseLoad:
    """Merge the incoming batches into the tables for `roles`, in batch order or as one batch, and return the load.

    Tables for the `optional` roles start empty if they are missing from the source.
    """
    store = TableStore(spark, resolve_output_folder(spark, out_dir, "warehouse"))
    source = open_warehouse(spark, data_dir)
    incoming = read_input(spark, data_dir, "feed_batches")
    if strict:
        validate_strict_load(incoming).require()
    roles_to_import = [
        role
        for role in with_parents(roles)
        if role not in optional or source.holds(source.layout.by_role[role])
    ]
    import_tables(store, data_dir, roles_to_import, scan_references)
    load = WarehouseLoad(
        store,
        incoming if by_batch else incoming.drop(BATCH_ID),
        roles,
        redelivered=True,
    )
    load.run()
    return load


def build_stored_id_columns(
    layout: Layout, highest_ids: Mapping[str, int]
) -> list[Column]:
    """Build a `stored_<id>` column for each entity foreign key of a sale, null where the id exceeds `highest_ids`."""
    max_ids = {
        id_column(role): highest_ids[layout.by_role[role].name] for role in ENTITIES
    }
    return [
        when(col(name) <= max_id, col(name)).alias(f"stored_{name}")
        for name, max_id in max_ids.items()
    ]


def incremental_warehouse_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Merge the incoming batches in order into all tables, and count the inserted rows per batch and table.

    A member is attributed to the first batch that contains it, and takes its attributes from its first row there.
    """
    load = merge_deliveries(spark, data_dir, out_dir, ROLES, strict, by_batch=True)
    table_names = [table.name for table in load.tables]
    added = union_all(
        load.store.read_part(load.name, name, f"{BATCH_ID} bigint").selectExpr(
            BATCH_ID, f"'{name}' AS table_name", "1 AS added"
        )
        for name in table_names
    )
    batches = load.staged.select(BATCH_ID).distinct()
    zero_counts = batches.select(
        BATCH_ID, explode(lit(table_names)).alias("table_name"), lit(0).alias("added")
    )
    # Default members are inserted even when there are no batches, in which case they have no batch id.
    counts = added.filter(col(BATCH_ID).isNotNull()).union(zero_counts)
    return counts.groupBy(BATCH_ID, "table_name").agg(
        F.sum("added").alias("rows_added")
    )


def _union_with_stored_id(
    stored: DataFrame, added: DataFrame, id_name: str
) -> DataFrame:
    """Union stored and added rows, setting `stored_id` to the id for stored rows and to null for added rows."""
    return stored.withColumn("stored_id", col(id_name)).unionByName(
        added, allowMissingColumns=True
    )


def _upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None, role: str, *options: bool
) -> DataFrame:
    """Merge the incoming batches into one dimension and return it denormalized, with the natural key first."""
    load = merge_deliveries(spark, data_dir, out_dir, [role], *options)
    df = _union_with_stored_id(load.stored[role], load.added[role], id_column(role))
    df = read_published_warehouse(load.store).follow(df, get_parent_roles(role))
    leading_columns = [*match_columns(role), "stored_id"]
    return df.select(
        *leading_columns,
        *(column for column in df.columns if column not in leading_columns),
    )


def upsert_lookups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    scan_references: bool = False,
) -> DataFrame:
    """Insert new labels and any missing default members into the nine lookups."""
    load = merge_deliveries(spark, data_dir, out_dir, LOOKUPS, strict, scan_references)
    stored, added = (
        union_all(map(warehouse.labels, load.tables))
        for warehouse in (load.stored, load.added)
    )
    return _union_with_stored_id(stored, added, "member_id").select(
        "lookup_name", "label", "stored_id", "member_id"
    )


def upsert_cities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    scan_references: bool = False,
) -> DataFrame:
    """Insert new store and supplier cities, loading the countries they reference first."""
    return _upsert(spark, data_dir, out_dir, "cities", strict, scan_references)


def upsert_dates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Insert new sale dates into the date dimension, including dates before or between existing ones."""
    dates = _upsert(spark, data_dir, out_dir, "dates", strict)
    return dates.withColumn("is_new", col("stored_id").isNull()).drop("stored_id")


def upsert_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    scan_references: bool = False,
) -> DataFrame:
    """Insert customers with new business ids. Existing customers are not updated."""
    return _upsert(spark, data_dir, out_dir, "customers", strict, scan_references)


def upsert_sellers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    scan_references: bool = False,
) -> DataFrame:
    """Insert sellers with new business ids. Existing sellers are not updated."""
    return _upsert(spark, data_dir, out_dir, "sellers", strict, scan_references)


def upsert_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    scan_references: bool = False,
) -> DataFrame:
    """Insert products with new business ids, loading the lookup labels they reference first."""
    return _upsert(spark, data_dir, out_dir, "products", strict, scan_references)


def upsert_stores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    scan_references: bool = False,
) -> DataFrame:
    """Insert stores with new natural keys, referencing existing or new cities."""
    return _upsert(spark, data_dir, out_dir, "stores", strict, scan_references)


def upsert_suppliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    scan_references: bool = False,
) -> DataFrame:
    """Insert suppliers with new natural keys."""
    return _upsert(spark, data_dir, out_dir, "suppliers", strict, scan_references)


def fact_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Append new, deduplicated sales to the fact table and return the appended rows.

    The `stored_` id columns identify existing members; they are null for members inserted by this merge.
    """
    load = merge_deliveries(
        spark, data_dir, out_dir, ROLES, strict, optional=[*LOOKUPS, "cities"]
    )
    stored_id_columns = build_stored_id_columns(load.layout, load.highest_ids)
    return load.added["sales"].select(
        "source_row_id",
        "sales_fact_id",
        date_from_key("date_id").alias("sale_date"),
        *stored_id_columns,
        "quantity",
        "total_price",
        "unit_price",
    )

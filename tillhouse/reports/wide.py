"""Denormalize the sales fact table by joining its dimensions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.feed import LOADED_FIELDS
from tillhouse.model import (
    ENTITIES,
    LOOKUPS,
    PET_LOOKUPS,
    PRODUCT_LOOKUPS,
    TABLES,
    id_column,
    match_columns,
    get_parent_roles,
)
from tillhouse.sources.warehouse import Warehouse, open_warehouse

# Maps columns of the lookup and city tables to their feed field names.
_OUTRIGGER_FIELDS = {
    name: LOOKUPS[name].fields[0] for name in (*PET_LOOKUPS, *PRODUCT_LOOKUPS)
} | {
    "city_name": "store_city",
    "state_province": "store_state",
    "country_name": "store_country",
}


def _with_feed_names(warehouse: Warehouse, role: str) -> DataFrame:
    column_mapping = {
        attr.name: attr.field
        for attr in TABLES[role].attributes
        if attr.field and not attr.parent
    }
    return warehouse[role].withColumnsRenamed(column_mapping)


def widen_sales(warehouse: Warehouse, roles: Iterable[str] | None = None) -> DataFrame:
    """Join sales to their dimensions and outriggers, renaming columns to the feed's field names.

    `roles` limits which dimensions are joined. The widest are joined last to minimize shuffling of their text columns.
    """
    wide_df = _with_feed_names(warehouse, "sales")
    for role in sorted(
        get_parent_roles("sales") if roles is None else roles,
        key=lambda role: len(TABLES[role].attributes),
    ):
        wide_df = warehouse.attach(
            wide_df, role, _with_feed_names(warehouse, role), get_parent_roles(role)
        )
    return wide_df.withColumnsRenamed(_OUTRIGGER_FIELDS)


def sales_with_natural_keys(warehouse: Warehouse, *extra_cols: Column) -> DataFrame:
    """Return the fact table with each entity's surrogate key replaced by its natural key, plus any `extra_cols`."""
    sales, natural_keys = warehouse["sales"], []
    for role in ENTITIES:
        natural_keys += match_columns(role)
        sales = sales.join(
            warehouse[role].select(id_column(role), natural_keys[-1]),
            id_column(role),
            "left",
        )
    return sales.select(
        "sales_fact_id",
        "source_row_id",
        "date_id",
        *natural_keys,
        *extra_cols,
        "quantity",
        "total_price",
        "unit_price"
    )


def denormalize_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table in the feed's wide, typed schema. Orphaned foreign keys yield nulls, not dropped rows."""
    return widen_sales(open_warehouse(spark, data_dir)).select(
        "sales_fact_id", "source_row_id", *LOADED_FIELDS
    )

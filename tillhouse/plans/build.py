"""Build a warehouse, or individual tables, from the staged feed.

Each job writes to `out_dir`, or to a new folder under `spark.checkpoint.dir`, and reads its result back from
the written tables. Surrogate ids are dense and ordered by natural key, so they are deterministic across runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tillhouse.model import DIMENSIONS, PET_LOOKUPS, PRODUCT_LOOKUPS, ROLES, UNKNOWN
from tillhouse.operators.frames import union_all
from tillhouse.plans.load import WarehouseLoad
from tillhouse.reports.wide import sales_with_natural_keys, widen_sales
from tillhouse.sources.inputs import read_staging
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import Warehouse
from tillhouse.sources.workspace import resolve_output_folder


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *roles: str,
    strict: bool = False
) -> Warehouse:
    """Load the staged rows in `data_dir` into the tables for `roles` and their parents (all 17 by default)."""
    store = TableStore(spark, resolve_output_folder(spark, out_dir, "warehouse"))
    return WarehouseLoad(store, read_staging(spark, data_dir), roles or ROLES).run(
        strict
    )


def staging_to_warehouse_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Build all 17 tables and return the written sales joined to selected attributes of every dimension."""
    return widen_sales(
        build_warehouse(spark, data_dir, out_dir, strict=strict)
    ).selectExpr(
        "source_row_id",
        "sale_date AS full_date",
        "customer_email",
        "customer_pet_type",
        "seller_last_name",
        "product_name",
        "product_category",
        "product_brand",
        "store_key",
        "store_city",
        "store_country",
        "supplier_name",
        "sale_quantity AS quantity",
        "sale_total_price AS total_price",
        "product_price AS unit_price",
    )


def warehouse_load_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate recovery: stop a load after its dimensions, resume it, rerun it, and return daily totals.

    The three runs share only the output folder. The second reuses the committed dimensions and their ids and
    loads the fact table; the third is a no-op.
    """
    warehouse_dir = resolve_output_folder(spark, out_dir, "warehouse")
    WarehouseLoad(
        TableStore(spark, warehouse_dir), read_staging(spark, data_dir)
    ).commit(DIMENSIONS)
    build_warehouse(spark, data_dir, warehouse_dir)
    sales = build_warehouse(spark, data_dir, warehouse_dir)["sales"]
    return sales.groupBy("date_id").agg(
        count("*").alias("fact_rows"),
        count_distinct("customer_id").alias("customers"),
        count_distinct("product_id").alias("products"),
        F.sum("quantity").alias("quantity"),
        F.sum("total_price").alias("total_price"),
    )


def fact_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the fact table, one sale per loadable row, and return it with foreign keys resolved to natural keys."""
    return sales_with_natural_keys(build_warehouse(spark, data_dir, out_dir))


def _union_lookup_members(warehouse: Warehouse, lookups: tuple[str, ...]) -> DataFrame:
    return union_all(
        warehouse[name].select(lit(name), "*").toDF("lookup_name", "member_id", "label")
        for name in lookups
    )


def dim_countries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a single country lookup from customers, sellers, stores and suppliers."""
    return build_warehouse(spark, data_dir, out_dir, "country")["country"]


def dim_pet_lookups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the pet type and breed lookups. They have no default member, since a customer's pet is optional."""
    return _union_lookup_members(
        build_warehouse(spark, data_dir, out_dir, *PET_LOOKUPS), PET_LOOKUPS
    )


def dim_product_lookups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the six product lookups. Member 1 of each is `Unknown`, the default for products without a label."""
    members = _union_lookup_members(
        build_warehouse(spark, data_dir, out_dir, *PRODUCT_LOOKUPS), PRODUCT_LOOKUPS
    )
    return members.withColumn("is_default", col("label") == UNKNOWN)


def dim_cities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the city dimension from stores and suppliers, with each city's country resolved."""
    return build_warehouse(spark, data_dir, out_dir, "cities").resolved("cities")


def dim_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the customer dimension from the first row per business id, with pet labels resolved."""
    return build_warehouse(spark, data_dir, out_dir, "customers").resolved("customers")


def dim_sellers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the seller dimension from the first row per business id."""
    return build_warehouse(spark, data_dir, out_dir, "sellers")["sellers"]


def dim_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the typed product dimension from the first row per business id, with its six labels resolved."""
    return build_warehouse(spark, data_dir, out_dir, "products").resolved("products")


def dim_stores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the store dimension, one row per attribute hash, with city and country where both are known."""
    return build_warehouse(spark, data_dir, out_dir, "stores").resolved("stores")


def dim_suppliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the supplier dimension, one row per attribute hash, with city and country as plain text."""
    return build_warehouse(spark, data_dir, out_dir, "suppliers")["suppliers"]


def dim_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the date dimension from the distinct sale dates. Days without a staged row aren't filled in."""
    return build_warehouse(spark, data_dir, out_dir, "dates")["dates"]

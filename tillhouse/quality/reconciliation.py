"""Reconciliation of a load's row counts and totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, trunc, zeroifnull

from tillhouse.functions.parsing import parse_field
from tillhouse.operators.frames import empty_frame
from tillhouse.plans.build import build_warehouse
from tillhouse.quality.validation import (
    REJECTS,
    REJECTS_SCHEMA,
    RESOLVED_REJECTS,
    RESOLVED_REJECTS_SCHEMA,
)
from tillhouse.sources.inputs import read_staging
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import Warehouse, open_warehouse
from tillhouse.sources.workspace import resolve_output_folder


def reconcile(
    staged_df: DataFrame,
    warehouse: Warehouse,
    rejects_df: DataFrame,
    resolved_df: DataFrame | None = None,
) -> DataFrame:
    """Compare staged and loaded row counts, quantities and revenue by sale month.

    Each side is aggregated from its own table, so a missing or duplicate row makes `staged_rows` differ from
    `fact_rows` plus `rejected_rows`. Rows without a parseable date are grouped under a null month. A reject whose
    `row_id` is in `resolved_df` has since been loaded, and counts as a sale in that sale's month.
    """
    resolved_df = (
        empty_frame(staged_df.sparkSession, RESOLVED_REJECTS_SCHEMA)
        if resolved_df is None
        else resolved_df
    )
    sales_df = warehouse.follow(warehouse["sales"], ["dates"])
    corrected_df = sales_df.selectExpr("source_row_id AS row_id", "full_date").join(
        resolved_df, "row_id", "left_semi"
    )
    staged_month = trunc(parse_field("sale_date"), "month").alias("sale_month")
    staged_metrics_df = staged_df.join(corrected_df, "row_id", "left").select(
        coalesce(trunc("full_date", "month"), staged_month).alias("sale_month"),
        lit(1).alias("staged_rows"),
        parse_field("sale_quantity").alias("staged_quantity"),
        parse_field("sale_total_price").alias("staged_total"),
    )
    fact_metrics_df = sales_df.selectExpr(
        "trunc(full_date, 'month') AS sale_month",
        "1 AS fact_rows",
        "quantity AS fact_quantity",
        "total_price AS fact_total",
    )
    reject_metrics_df = rejects_df.join(resolved_df, "row_id", "left_anti").select(
        staged_month, lit(1).alias("rejected_rows")
    )
    metrics = [
        "staged_rows",
        "fact_rows",
        "rejected_rows",
        "staged_quantity",
        "fact_quantity",
        "staged_total",
        "fact_total",
    ]
    return (
        staged_metrics_df.unionByName(fact_metrics_df, allowMissingColumns=True)
        .unionByName(reject_metrics_df, allowMissingColumns=True)
        .groupBy("sale_month")
        .agg(*(zeroifnull(F.sum(metric)).alias(metric) for metric in metrics))
    )


def reconcile_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the staged rows, unless already loaded in `out_dir`, and reconcile the fact table against them."""
    folder = resolve_output_folder(spark, out_dir, "warehouse")
    warehouse = build_warehouse(spark, data_dir, folder)
    store = TableStore(spark, folder)
    rejects_df = store.read(REJECTS, REJECTS_SCHEMA)
    resolved_df = store.read(RESOLVED_REJECTS, RESOLVED_REJECTS_SCHEMA)
    return reconcile(read_staging(spark, data_dir), warehouse, rejects_df, resolved_df)


def price_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored sales whose total differs from quantity times unit price, dropping exact duplicates."""
    return (
        open_warehouse(spark, data_dir)["sales"]
        .selectExpr(
            "sales_fact_id",
            "source_row_id",
            "product_id",
            "total_price",
            "CAST(quantity * unit_price AS decimal(26,2)) AS expected_total",
            "CAST(total_price - quantity * unit_price AS decimal(26,2)) AS difference",
        )
        .filter("difference != 0")
        .distinct()
    )

"""Fact table maintenance jobs. Each writes to a new directory and leaves the source table unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, month, year

from tillhouse.model import SALES
from tillhouse.operators.clustering import cluster_by_z_order
from tillhouse.operators.first_row import first_row_per_key
from tillhouse.reports.star import totals
from tillhouse.sources.warehouse import open_warehouse
from tillhouse.sources.workspace import resolve_output_folder, write_table


def fact_grain_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the fact table by source row, keeping the lowest fact id, then write and return the result.

    This removes duplicates from retried writes and repeated loads. Sales with no source row are deduplicated by id.
    """
    sales = open_warehouse(spark, data_dir)["sales"]
    with_fallback_key = sales.withColumn(
        "unsourced_id", expr("if(source_row_id IS NULL, sales_fact_id, NULL)")
    )
    deduplicated = first_row_per_key(
        with_fallback_key, ["source_row_id", "unsourced_id"], ["sales_fact_id"]
    )
    return write_table(
        deduplicated.select(SALES.columns),
        resolve_output_folder(spark, out_dir, "repaired_sales"),
    )


def fact_partitioned_rewrite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the fact table partitioned by year and month, and return a summary of each written partition.

    Partitioning enables pruning by date. Within each partition, rows are Z-ordered by customer and product,
    so that file statistics enable data skipping on both. Sales without a date share one partition.
    """
    warehouse = open_warehouse(spark, data_dir)
    dates = warehouse["dates"].select("date_id", "full_date")
    months = dates.select(
        "date_id", year("full_date").alias("year"), month("full_date").alias("month")
    )
    partition_columns = ["year", "month"]
    # Use the scan position as a tiebreaker, so that large groups of exact duplicates can span several files.
    sales = (
        warehouse["sales"]
        .withColumn("place", monotonically_increasing_id())
        .join(months, "date_id", "left")
    )
    clustered = cluster_by_z_order(
        sales, partition_columns, "customer_id", "product_id", "place"
    ).select(SALES.columns + partition_columns)
    written = write_table(
        clustered,
        resolve_output_folder(spark, out_dir, "sales_by_month"),
        partition_columns,
    )
    return (
        written.join(dates, "date_id", "left")
        .groupBy(*partition_columns)
        .agg(
            *totals(),
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date")
        )
    )

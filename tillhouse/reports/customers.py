"""Sales by customer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from tillhouse.reports.star import filter_members_and_sales, get_purchases, totals
from tillhouse.sources.warehouse import open_warehouse


def sales_by_customer(
    spark: SparkSession, data_dir: str, customer_ids: Sequence[int] | None = None
) -> DataFrame:
    """Summarize purchase history per customer, optionally filtered by business id. Includes customers with no sales."""
    warehouse = open_warehouse(spark, data_dir)
    customers_df, sales_df = filter_members_and_sales(
        warehouse, "customers", customer_ids
    )
    history_df = (
        warehouse.follow(sales_df, ["dates"])
        .groupBy("customer_id")
        .agg(
            *totals(),
            count_distinct("product_id").alias("products"),
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
        )
    )
    customers_df = customers_df.select(
        "customer_id", "source_customer_id", "country_name"
    )
    return customers_df.join(history_df, "customer_id", "left").fillna(
        0, ["sale_rows", "products"]
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by the month of first purchase."""
    warehouse = open_warehouse(spark, data_dir)
    # After deduplication, each partition of both windows has at most one row per calendar month.
    activity_df = (
        get_purchases(warehouse)
        .select("customer_id", "sale_month")
        .distinct()
        .join(warehouse["customers"], "customer_id", "left_semi")
        .withColumn(
            "cohort_month", F.min("sale_month").over(Window.partitionBy("customer_id"))
        )
    )
    return (
        activity_df.groupBy(
            "cohort_month",
            expr("int(months_between(sale_month, cohort_month)) AS months_since"),
        )
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def pet_segment_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product segment's share of sales by pet type; `lift` above 1 means it exceeds the overall share."""
    warehouse = open_warehouse(spark, data_dir)
    sales_df = warehouse["sales"]
    with_segment_df = warehouse.follow_through(sales_df, "products", "pet_segment")
    enriched_df = warehouse.follow_through(with_segment_df, "customers", "pet_type")
    totals_df = (
        enriched_df.groupBy("pet_type", "pet_segment").agg(*totals()).drop("quantity")
    )
    type_total, segment_total = (
        F.sum("sale_rows").over(Window.partitionBy(key))
        for key in ("pet_type", "pet_segment")
    )
    baseline_share = segment_total / sales_df.select(count("*")).scalar()
    shares_df = totals_df.withColumn("share", col("sale_rows") / type_total)
    return shares_df.withColumn("lift", col("share") / baseline_share)

"""Sales by product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr, row_number, year

from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.reports.star import (
    MONEY_TYPE,
    get_dated_sales,
    filter_members_and_sales,
    get_purchases,
    totals,
)
from tillhouse.sources.warehouse import open_warehouse


def sales_by_product(
    spark: SparkSession, data_dir: str, product_ids: Sequence[int] | None = None
) -> DataFrame:
    """Compute sales, distinct customers and mean unit price for every product, optionally filtered by business id."""
    warehouse = open_warehouse(spark, data_dir)
    products, sales = filter_members_and_sales(warehouse, "products", product_ids)
    product_metrics = sales.groupBy("product_id").agg(
        *totals(),
        count_distinct("customer_id").alias("customers"),
        expr(
            "try_divide(double(sum(unit_price)), count(unit_price)) AS mean_unit_price"
        ),
    )
    products = warehouse.follow(products, ["category", "brand"])
    return (
        products.select("product_id", "product_name", "rating", "category", "brand")
        .join(product_metrics, "product_id", "left")
        .fillna(0, ["sale_rows", "customers"])
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the `top` products by revenue for each category and year, with the category's total revenue.

    Each task keeps only its local top N before the shuffle, so a large category is never sorted in a single task.
    """
    warehouse = open_warehouse(spark, data_dir)
    products = warehouse.resolved("products", "category").select(
        "product_id", "product_name", "category"
    )
    yearly_sales = (
        get_dated_sales(warehouse)
        .filter("total_price IS NOT NULL")
        .groupBy(year("full_date").alias("year"), "product_id")
        .agg(F.sum("total_price").alias("revenue"))
        .join(products, "product_id")
    )
    group_cols = ["year", "category"]
    rank_window = Window.partitionBy(*group_cols).orderBy(desc("revenue"), "product_id")
    top_products = yearly_sales.withColumn(
        "rank", row_number().over(rank_window)
    ).filter(col("rank") <= top)
    category_totals = yearly_sales.groupBy(*group_cols).agg(
        F.sum("revenue").cast(MONEY_TYPE).alias("category_revenue")
    )
    return join_aggregate(
        top_products, category_totals, group_cols, nulls_match=True
    ).select(
        *group_cols, "rank", "product_id", "product_name", "revenue", "category_revenue"
    )


def sales_outside_product_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products sold before their release or after their expiry, with the maximum gap in days."""
    warehouse = open_warehouse(spark, data_dir)
    product_dates = warehouse["products"].select(
        "product_id", "release_date", "expiry_date"
    )
    # Pass the id through stack() so the aggregation doesn't reuse the join's partitioning,
    # which lets AQE split skewed partitions.
    violations_expr = """stack(2, product_id, 'before_release', datediff(release_date, full_date),
                           product_id, 'after_expiry', datediff(full_date, expiry_date))"""
    return (
        get_purchases(warehouse)
        .join(product_dates, "product_id")
        .selectExpr(
            "quantity",
            "total_price",
            f"{violations_expr} AS (product_id, problem, days)",
        )
        .filter("days > 0")
        .groupBy("product_id", "problem")
        .agg(*totals(), F.max("days").alias("max_days"))
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_baskets` baskets, with their lift.

    A basket is everything one customer bought in one store on one day. Basket size is not capped.
    """
    basket_cols = ["customer_id", "store_id", "date_id"]
    purchases = (
        open_warehouse(spark, data_dir)["sales"]
        .filter("quantity > 0")
        .dropna(subset=[*basket_cols, "product_id"])
    )
    return find_frequent_pairs(
        purchases, basket_cols, "product_id", min_baskets
    ).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "pair_baskets",
        "a_baskets",
        "b_baskets",
        "lift",
    )

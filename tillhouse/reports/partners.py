"""Sales by seller and by supplier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from tillhouse.operators.numbering import rank_descending
from tillhouse.reports.star import get_dated_sales, sum_revenue
from tillhouse.sources.warehouse import open_warehouse


def seller_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by monthly revenue within their country. Ties share a rank."""
    warehouse = open_warehouse(spark, data_dir)
    monthly_sales = (
        get_dated_sales(warehouse)
        .filter("total_price IS NOT NULL")
        .groupBy("sale_month", "seller_id")
        .agg(
            count("*").alias("sale_rows"),
            F.sum("total_price").alias("revenue"),
            count_distinct("customer_id").alias("customers"),
        )
        .join(warehouse["sellers"], "seller_id")
        .select(
            "sale_month",
            "seller_id",
            "country_name",
            "sale_rows",
            "revenue",
            "customers",
        )
    )
    return rank_descending(
        monthly_sales, "revenue", "rank", within=["sale_month", "country_name"]
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, return count, product count, mean product rating and export count per supplier."""
    warehouse = open_warehouse(spark, data_dir)
    suppliers = warehouse["suppliers"].select(
        "supplier_id", "supplier_name", "country_name"
    )
    sales = warehouse["sales"].join(
        suppliers.selectExpr("supplier_id", "country_name AS origin"), "supplier_id"
    )
    product_totals = (
        warehouse.follow_through(sales, "stores", "cities")
        .groupBy("supplier_id", "product_id")
        .agg(
            count("*").alias("sale_rows"),
            count_if(col("quantity") < 0).alias("return_rows"),
            F.sum("total_price").alias("revenue"),
            count_if(col("country_name") != col("origin")).alias("export_rows"),
        )
    )
    supplier_metrics = (
        product_totals.join(
            warehouse["products"].selectExpr("product_id", "rating", "1 AS known"),
            "product_id",
            "left",
        )
        .groupBy("supplier_id")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            F.sum("return_rows").alias("return_rows"),
            sum_revenue(),
            count("known").alias("products"),
            expr("try_divide(double(sum(rating)), count(rating)) AS mean_rating"),
            F.sum("export_rows").alias("export_rows"),
        )
    )
    return suppliers.join(supplier_metrics, "supplier_id")

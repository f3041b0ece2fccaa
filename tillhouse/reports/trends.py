"""Sales over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, zeroifnull

from tillhouse.reports.star import MONEY_TYPE, get_dated_sales, sum_revenue, totals
from tillhouse.sources.warehouse import open_warehouse


def sales_by_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2022, 10, 1),
    end_date: date = date(2023, 3, 31),
) -> DataFrame:
    """Compute daily sales and running revenue from `start_date` to `end_date`, inclusive.

    The date id range is first collected from the date dimension. As a literal predicate it is pushed down to the
    fact table scan, which then skips the files of other months.
    """
    warehouse = open_warehouse(spark, data_dir)
    dates = warehouse["dates"].filter(col("full_date").between(start_date, end_date))
    min_date_id, max_date_id = dates.agg(F.min("date_id"), F.max("date_id")).first()
    daily_sales = (
        warehouse["sales"]
        .filter(col("date_id").between(min_date_id, max_date_id))
        .join(dates.select("date_id", "full_date"), "date_id")
        .groupBy("full_date")
        .agg(*totals(), count_distinct("store_id").alias("stores"))
    )
    # The unpartitioned window is safe: its input is one row per day, regardless of sales volume.
    running_revenue = F.sum("revenue").over(Window.orderBy("full_date"))
    return daily_sales.withColumn(
        "running_revenue", zeroifnull(running_revenue).cast(MONEY_TYPE)
    )


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per category, with month-over-month and year-over-year comparisons."""
    warehouse = open_warehouse(spark, data_dir)
    product_revenue = (
        get_dated_sales(warehouse)
        .filter("total_price IS NOT NULL")
        .groupBy("product_id", "sale_month")
        .agg(F.sum("total_price").alias("revenue"))
    )
    enriched = warehouse.follow_through(product_revenue, "products", "category")
    month_window = Window.partitionBy("category").orderBy(
        expr("year(sale_month) * 12 + month(sale_month)")
    )
    return (
        enriched.groupBy("category", "sale_month")
        .agg(sum_revenue())
        .withColumns(
            {
                "previous_month": F.max("revenue").over(
                    month_window.rangeBetween(-1, -1)
                ),
                "previous_year": F.max("revenue").over(
                    month_window.rangeBetween(-12, -12)
                ),
            }
        )
        .selectExpr(
            "*",
            "if(previous_month > 0, double(revenue) / double(previous_month), NULL) AS month_ratio",
            "if(previous_year > 0, double(revenue) / double(previous_year), NULL) AS year_ratio",
        )
    )

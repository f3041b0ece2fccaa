"""Approximate sales metrics from mergeable sketches, whose size doesn't grow with group size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    month,
    percentile_approx,
    year,
)

from tillhouse.profiling.sketches import HLL_PRECISION
from tillhouse.reports.star import get_dated_sales, compute_subtotals
from tillhouse.sources.warehouse import open_warehouse
from tillhouse.sources.workspace import resolve_output_folder, write_table

PERCENTILES = (25, 50, 75, 90, 99)
# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def estimate_customers_by_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers per category by month, by year and overall, using only the monthly sketches.

    Sketches from several runs may be passed together; a customer who appears in more than one is counted once.
    """
    keys = ["category", "year", "month"]
    measures = [
        F.sum("sale_rows").alias("sale_rows"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate"),
    ]
    return compute_subtotals(
        sketches_df,
        {"month": keys, "year": keys[:2], "all": keys[:1]},
        "level",
        measures,
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch of customers per category and month, and estimate distinct counts for all periods."""
    warehouse = open_warehouse(spark, data_dir)
    sketches_df = (
        warehouse.follow_through(
            get_dated_sales(warehouse).filter("customer_id IS NOT NULL"),
            "products",
            "category",
        )
        .groupBy(
            "category",
            year("full_date").alias("year"),
            month("full_date").alias("month"),
        )
        .agg(
            count("*").alias("sale_rows"),
            hll_sketch_agg("customer_id", HLL_PRECISION).alias("customers"),
        )
    )
    return estimate_customers_by_period(
        write_table(
            sketches_df, resolve_output_folder(spark, out_dir, "monthly_customers")
        )
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 90th and 99th percentiles of the sale total in each category."""
    warehouse = open_warehouse(spark, data_dir)
    sales_df = warehouse.follow_through(
        warehouse["sales"].filter("total_price IS NOT NULL"), "products", "category"
    )
    # The sketch stores doubles, which represent integer cents exactly, so each estimate is an actual sale total.
    cents = expr("bigint(total_price * 100)")
    quantiles = percentile_approx(
        cents, [percent / 100 for percent in PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        sales_df.groupBy("category")
        .agg(
            count("*").alias("sale_rows"),
            map_from_arrays(lit(list(PERCENTILES)), quantiles).alias("found"),
        )
        .selectExpr("category", "sale_rows", "explode(found) AS (percent, cents)")
        .selectExpr(
            "category",
            "percent",
            "sale_rows",
            "CAST(cents * 0.01 AS decimal(14,2)) AS estimate",
        )
    )

"""Sales rollups over the model's hierarchies: calendar, geography and product attributes."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, when

from tillhouse.operators.joins import join_aggregate
from tillhouse.plans import extract
from tillhouse.reports.star import compute_subtotals, sum_totals, totals
from tillhouse.sources.inputs import read_staging
from tillhouse.sources.warehouse import open_warehouse

CUBE_ATTRIBUTES = ("category", "brand", "material", "pet_segment")


def sales_by_category_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and customers by product category and store country, directly from the staged feed.

    Applies the model's rules without writing its tables: a product's category comes from its first row,
    and the country is null when the city is missing. Only 10 of the 51 columns are read.
    """
    staged = read_staging(spark, data_dir)
    products = extract.extract_entities(staged, "products", ["category_id"]).select(
        "source_product_id", "category"
    )
    sales = join_aggregate(extract.sales(staged), products, ["source_product_id"])
    country = when(col("city_name").isNotNull(), col("country_name")).alias(
        "country_name"
    )
    return sales.groupBy("category", country).agg(
        *totals(), count_distinct("source_customer_id").alias("customers")
    )


def sales_rollup_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and distinct customers by month, quarter and year, with a grand total."""
    warehouse = open_warehouse(spark, data_dir)
    hierarchy = ["year", "quarter", "month"]
    customer_totals = (
        warehouse.follow(warehouse["sales"], ["dates"])
        .groupBy(*hierarchy, "customer_id")
        .agg(*totals())
    )
    levels = {
        "month": hierarchy,
        "quarter": hierarchy[:2],
        "year": hierarchy[:1],
        "all": [],
    }
    customer_count = count_distinct("customer_id").alias("customers")
    return compute_subtotals(
        customer_totals, levels, "level", [*sum_totals(), customer_count]
    )


def sales_rollup_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and store counts by store city, state and country, with a grand total."""
    warehouse = open_warehouse(spark, data_dir)
    hierarchy = ["country_name", "state_province", "city_name"]
    store_totals = warehouse["sales"].groupBy("store_id").agg(*totals())
    enriched = warehouse.follow_through(store_totals, "stores", "cities")
    levels = {
        "city": hierarchy,
        "state": hierarchy[:2],
        "country": hierarchy[:1],
        "all": [],
    }
    return compute_subtotals(
        enriched, levels, "level", [*sum_totals(), count("store_id").alias("stores")]
    )


def product_attribute_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over category, brand, material and pet segment; `grouped_by` names the grouping set."""
    warehouse = open_warehouse(spark, data_dir)
    product_totals = warehouse["sales"].groupBy("product_id").agg(*totals())
    levels = {
        ",".join(subset): subset
        for size in range(len(CUBE_ATTRIBUTES), -1, -1)
        for subset in combinations(CUBE_ATTRIBUTES, size)
    }
    enriched = warehouse.follow_through(product_totals, "products", *CUBE_ATTRIBUTES)
    return compute_subtotals(enriched, levels, "grouped_by", sum_totals())

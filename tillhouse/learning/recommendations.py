"""Product recommendations based on popularity among customers with the same pet type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    date_sub,
    desc,
    explode,
    expr,
    lit,
    row_number,
    when,
)

from tillhouse.operators.numbering import add_exclusive_prefix_sum
from tillhouse.reports.star import get_purchases
from tillhouse.sources.warehouse import open_warehouse
from tillhouse.sources.workspace import checkpoint

HELD_OUT_DAYS = 90

# The audience that includes every customer. Other audiences are keyed by pet type id.
_GLOBAL_AUDIENCE = "everyone"
# Rankings are joined to customers by page, so no single row or join key holds an entire ranking.
_PAGE_SIZE = 8
# Page numbers are generated in batches to bound array size, regardless of a customer's purchase count.
_PAGES_PER_BATCH = 4096


def product_recommendations(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Recommend the `top` unpurchased products per customer, holding out the last 90 days for evaluation.

    The integer part of `score` counts the product's buyers with the same pet type. The fractional part increases
    with its total buyer count: it breaks ties, and is the only signal when the pet type is unknown.
    """
    warehouse = open_warehouse(spark, data_dir)
    purchases = checkpoint(
        get_purchases(warehouse)
        .groupBy("customer_id", "product_id")
        .agg(
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
        )
        .join(warehouse["products"], "product_id", "left_semi")
        .join(
            warehouse["customers"].selectExpr(
                "customer_id", "string(pet_type_id) AS pet"
            ),
            "customer_id",
        )
    )
    cutoff = purchases.select(date_sub(F.max("last_date"), HELD_OUT_DAYS)).scalar()
    return recommend(purchases.filter(col("first_date") <= cutoff), top)


def recommend(purchases: DataFrame, top: int) -> DataFrame:
    """Return the `top` unpurchased products for each customer in `purchases` (`customer_id`, `pet`, `product_id`).

    Products are ranked once per audience to avoid a customer-product cross join. For a customer who bought n
    products, the first n + `top` entries of their audiences' rankings always contain the exact result.
    """
    audiences = explode(array_compact(array("pet", lit(_GLOBAL_AUDIENCE)))).alias(
        "audience"
    )
    candidate_pages = (
        purchases.groupBy("customer_id", "pet")
        .agg(expr(f"(count(*) + {top} - 1) DIV {_PAGE_SIZE} AS last_page"))
        .select("customer_id", "last_page", audiences)
        .selectExpr(
            "*", f"explode(sequence(0L, last_page, {_PAGES_PER_BATCH})) AS first_page"
        )
        .selectExpr(
            "customer_id",
            "audience",
            f"explode(sequence(first_page, least(first_page + {_PAGES_PER_BATCH - 1}, last_page))) AS page",
        )
    )
    score_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "product_id"
    )
    return (
        candidate_pages.join(
            _rank_products_by_audience(purchases.select("product_id", audiences)),
            ["audience", "page"],
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .select(
            "customer_id",
            row_number().over(score_window).alias("rank"),
            "product_id",
            "score",
        )
        .filter(col("rank") <= top)
    )


def _rank_products_by_audience(purchases: DataFrame) -> DataFrame:
    """Rank the products bought by each audience, returning each product's score and page number."""
    buyer_counts = checkpoint(
        purchases.groupBy("audience", "product_id").agg(count("*").alias("buyers"))
    )
    is_global = col("audience") == _GLOBAL_AUDIENCE
    global_popularity = buyer_counts.filter(is_global).selectExpr(
        "product_id", "buyers / (buyers + 1) AS fraction"
    )
    score = when(is_global, 0).otherwise(col("buyers")) + col("fraction")
    scored = buyer_counts.join(global_popularity, "product_id").withColumns(
        {"score": score, "one": lit(1)}
    )
    ranked = add_exclusive_prefix_sum(
        scored, [desc("score"), "product_id"], "one", "ahead", within=["audience"]
    )
    return ranked.selectExpr(
        "audience", f"ahead DIV {_PAGE_SIZE} AS page", "product_id", "score"
    )

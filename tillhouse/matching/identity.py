"""Identity resolution for stores and households that the load assigns multiple ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, lower

from tillhouse.functions.keys import store_key
from tillhouse.functions.parsing import cleaned, parse_field
from tillhouse.operators.components import cluster_by_shared_tokens
from tillhouse.operators.frames import project_without_pushdown
from tillhouse.sources.inputs import read_staging
from tillhouse.sources.workspace import checkpoint


def store_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster store keys that are transitively linked by a shared phone number or email address.

    A store gets a new key with each new phone number, address or typo. Each cluster is identified by its minimum key.
    """
    contacts = checkpoint(
        read_staging(spark, data_dir)
        .groupBy(
            store_key().alias("node"),
            concat(lit("phone:"), cleaned("store_phone")).alias("phone"),
            concat(lit("email:"), lower(cleaned("store_email"))).alias("email"),
        )
        .count()
    )
    clusters = cluster_by_shared_tokens(
        contacts.selectExpr("node", "explode(array(phone, email)) AS token")
    )
    row_counts = contacts.groupBy("node").agg(F.sum("count").alias("row_count"))
    return clusters.join(row_counts, "node").selectExpr(
        "node AS store_key", "cluster AS cluster_key", "cluster_size", "row_count"
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that are transitively linked by any email address they ever shared, ignoring case."""
    customer_emails = project_without_pushdown(
        read_staging(spark, data_dir),
        [],
        {
            "node": parse_field("sale_customer_id"),
            "token": lower(cleaned("customer_email")),
        },
    )
    clusters = cluster_by_shared_tokens(
        checkpoint(customer_emails.filter("node IS NOT NULL").distinct())
    )
    return clusters.selectExpr(
        "node AS source_customer_id", "cluster AS cluster_id", "cluster_size"
    )

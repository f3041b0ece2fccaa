"""Streaming aggregations that incrementally update records and totals from `feed_batches`.

Rows are delivered at least once and may arrive out of order. Late data is never dropped, so these streams set no
watermark; their state holds one entry per row ID or customer, distributed across the state store's partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    min_by,
    struct,
    to_date,
    try_divide,
)

from tillhouse.feed import SALE_FIELDS
from tillhouse.functions.parsing import cleaned, is_loadable, parse_field
from tillhouse.model import UNKNOWN
from tillhouse.operators.first_row import first_row_per_key
from tillhouse.operators.frames import project_without_pushdown
from tillhouse.reports.star import sum_totals, totals
from tillhouse.sources.inputs import stream_input
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import open_warehouse
from tillhouse.sources.workspace import (
    ScratchSpace,
    resolve_output_folder,
    checkpoint_to_parquet,
)
from tillhouse.streaming.runner import VersionedTable, deduplicate_stream, run_stream

# A row is late if it is staged more than this many days after the sale.
LATE_AFTER_DAYS = 7
# Limits how many previous versions a micro-batch reads when it updates totals.
SNAPSHOT_INTERVAL = 8

_CUSTOMER_RECORD = {
    "first_name": "customer_first_name",
    "last_name": "customer_last_name",
    "email": "customer_email",
    "postal_code": "customer_postal_code",
    "country_name": "customer_country",
    "pet_type": "customer_pet_type",
}


def _typed_sale_fields(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    return project_without_pushdown(
        df, passthrough_columns, {field: parse_field(field) for field in SALE_FIELDS}
    )


def _run_streaming_aggregate(
    agg_df: DataFrame, table_name: str, out_dir: str | None, every: str | None
) -> DataFrame:
    """Run a streaming aggregation keyed by its first column, and return the latest record for each key."""
    store = TableStore(
        agg_df.sparkSession,
        resolve_output_folder(agg_df.sparkSession, out_dir, table_name),
    )
    schema = ", ".join(f"{column} {sql_type}" for column, sql_type in agg_df.dtypes)
    table = VersionedTable(store, table_name, schema, agg_df.columns[:1])
    run_stream(agg_df, store, table.write, every)
    return table.current()


def stream_first_seen_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return each customer's attributes from their row with the lowest row ID, regardless of arrival order."""
    customer_struct = struct(
        *(cleaned(field).alias(name) for name, field in _CUSTOMER_RECORD.items())
    )
    derived_columns = {
        "source_customer_id": parse_field("sale_customer_id"),
        "record": customer_struct,
    }
    customers_df = (
        project_without_pushdown(
            stream_input(spark, data_dir, "feed_batches"), ["row_id"], derived_columns
        )
        .filter("source_customer_id IS NOT NULL")
        .groupBy("source_customer_id")
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            min_by("record", "row_id").alias("record"),
        )
        .select("source_customer_id", "first_row_id", "last_row_id", "record.*")
    )
    return _run_streaming_aggregate(customers_df, "customers", out_dir, every)


def stream_reject_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count delivered, distinct, rejected and late rows per staging date."""
    deliveries_df = stream_input(spark, data_dir, "feed_batches").withColumn(
        "staged_day", to_date("staged_at")
    )
    flagged_df = _typed_sale_fields(deliveries_df, "row_id", "staged_day").select(
        "row_id",
        "staged_day",
        (~is_loadable()).alias("rejected"),
        (datediff("staged_day", "sale_date") > LATE_AFTER_DAYS).alias("late"),
    )
    # Union the deduplicated rows with all deliveries (marked by a null row ID), so one aggregation counts both.
    metrics_df = (
        deduplicate_stream(flagged_df)
        .unionByName(deliveries_df.select("staged_day"), allowMissingColumns=True)
        .groupBy("staged_day")
        .agg(
            count_if(col("row_id").isNull()).alias("deliveries"),
            count("row_id").alias("distinct_rows"),
            count_if("rejected").alias("rejected_rows"),
            count_if("late").alias("late_rows"),
        )
        .withColumn("reject_share", try_divide("rejected_rows", "distinct_rows"))
    )
    return _run_streaming_aggregate(metrics_df, "daily_arrivals", out_dir, every)


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate sales by date and product category. Late-arriving rows update the totals for their sale date.

    Deduplication is the only stateful streaming operation. Each micro-batch pre-aggregates sales by product before
    joining to the categories, so that best sellers do not skew the join. Categories come from a snapshot of the
    warehouse taken when the stream starts; unmatched products get `Unknown`.
    """
    store = TableStore(spark, resolve_output_folder(spark, out_dir, "daily_revenue"))
    schema = "sale_date date, category string, sale_rows bigint, quantity bigint, revenue decimal(24,2)"
    table = VersionedTable(
        store, "daily_revenue", schema, ["sale_date", "category"], SNAPSHOT_INTERVAL
    )
    products_df = open_warehouse(spark, data_dir).resolved("products", "category")
    products_df = products_df.selectExpr(
        "source_product_id AS sale_product_id", "product_id", "category"
    )
    categories_df = checkpoint_to_parquet(
        first_row_per_key(products_df, ["sale_product_id"], ["product_id"])
    )

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(spark) as scratch:
            product_totals_df = scratch.table(
                batch_df.groupBy("sale_date", "sale_product_id").agg(*totals())
            )
            delta_df = product_totals_df.join(
                categories_df, "sale_product_id", "left"
            ).fillna(UNKNOWN, ["category"])
            prior_df = table.current(before=batch_id).join(
                delta_df, list(table.key), "left_semi"
            )
            updated_df = (
                prior_df.unionByName(delta_df.select(prior_df.columns))
                .groupBy(*table.key)
                .agg(*sum_totals())
            )
            table.write(updated_df, batch_id)

    sales_df = (
        _typed_sale_fields(stream_input(spark, data_dir, "feed_batches"), "row_id")
        .filter(is_loadable())
        .selectExpr(
            "row_id",
            "sale_date",
            "sale_product_id",
            "sale_quantity AS quantity",
            "sale_total_price AS total_price",
        )
    )
    run_stream(deduplicate_stream(sales_df), store, upsert_totals, every)
    return table.current()

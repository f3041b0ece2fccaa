"""Lookup of individual sales by customer or product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.model import id_column
from tillhouse.operators.frames import union_all
from tillhouse.reports.star import filter_members_and_sales
from tillhouse.sources.warehouse import open_warehouse
from tillhouse.sources.workspace import checkpoint_to_parquet

_DISPLAY_COLUMNS = {
    "customers": ["source_customer_id"],
    "products": ["source_product_id", "product_name"],
    "dates": ["full_date"],
}


def member_sales_lookup(
    spark: SparkSession,
    data_dir: str,
    customer_ids: Sequence[int] = (2, 4, 17),
    product_ids: Sequence[int] = (1, 4, 12),
) -> DataFrame:
    """Return the sales for the given customer and product business ids; `row_count` counts identical rows.

    The id filters are pushed down to the scan, which skips most rows if the fact table has been clustered by a load
    or by `fact_partitioned_rewrite`.
    """
    warehouse = open_warehouse(spark, data_dir)
    ids_by_entity = {"customer": customer_ids, "product": product_ids}
    sales_df = union_all(
        filter_members_and_sales(warehouse, f"{entity}s", ids)[1].withColumn(
            "entity", lit(entity)
        )
        for entity, ids in ids_by_entity.items()
    )
    sales_df = matched_df = checkpoint_to_parquet(
        sales_df.groupBy(sales_df.columns).agg(count("*").alias("row_count"))
    )
    for role, columns in _DISPLAY_COLUMNS.items():
        # Semi-join against the few matched sales to filter a large dimension during its scan.
        members_df = (
            warehouse[role]
            .join(matched_df, id_column(role), "left_semi")
            .select(id_column(role), *columns)
        )
        sales_df = sales_df.join(members_df, id_column(role), "left")
    return sales_df.selectExpr(
        "entity",
        "sales_fact_id",
        "source_row_id",
        "source_customer_id",
        "source_product_id",
        "product_name",
        "full_date AS sale_date",
        "quantity",
        "total_price",
        "unit_price",
        "row_count",
    )

"""Dimension usage reports: unused members and sales that resolve to default values."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    when,
)

from tillhouse.model import LOOKUPS, TABLES, id_column
from tillhouse.operators.frames import union_all
from tillhouse.quality.constraints import get_all_members, get_outgoing_references
from tillhouse.sources.warehouse import open_warehouse
from tillhouse.sources.workspace import checkpoint_to_parquet

_MEMBER_KEY = ["role", "member_id"]


def unused_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension and lookup rows that no sale references, directly or transitively."""
    warehouse = open_warehouse(spark, data_dir)

    def get_direct_references(role: str, df: DataFrame) -> DataFrame:
        return (
            get_outgoing_references(warehouse, role, df).select(_MEMBER_KEY).distinct()
        )

    def get_indirect_references(role: str, references_df: DataFrame) -> DataFrame:
        ids_df = references_df.filter(col("role") == role).select(
            col("member_id").alias(id_column(role))
        )
        return get_direct_references(
            role, warehouse[role].join(ids_df, id_column(role), "left_semi")
        )

    direct_refs_df = checkpoint_to_parquet(
        get_direct_references("sales", warehouse["sales"])
    )
    city_refs_df = get_indirect_references("stores", direct_refs_df)
    lookup_ref_dfs = [
        get_indirect_references("customers", direct_refs_df),
        get_indirect_references("products", direct_refs_df),
        get_indirect_references("cities", city_refs_df),
    ]
    used_df = union_all([direct_refs_df, city_refs_df, *lookup_ref_dfs])
    return (
        get_all_members(warehouse)
        .join(used_df, _MEMBER_KEY, "left_anti")
        .select("table_name", "member_id")
    )


def default_member_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each attribute with a default, summarize sales by whether the value is known, default or unresolved.

    The fact table is pre-aggregated by product, store and supplier in one scan before joining the dimensions.
    """
    warehouse = open_warehouse(spark, data_dir)
    defaults = {
        role: {
            attr.parent or attr.name: attr.default
            for attr in TABLES[role].attributes
            if attr.default
        }
        for role in ("products", "stores", "suppliers")
    }
    stack_args = ", ".join(f"'{role}', {id_column(role)}" for role in defaults)
    totals_df = (
        warehouse["sales"]
        .selectExpr(
            f"stack({len(defaults)}, {stack_args}) AS (role, member_id)", "total_price"
        )
        .groupBy(_MEMBER_KEY)
        .agg(count("*").alias("sale_rows"), F.sum("total_price").alias("revenue"))
    )
    members_df = union_all(
        warehouse.follow(
            warehouse[role], [name for name in values if name in LOOKUPS]
        ).select(
            lit(role).alias("role"),
            col(id_column(role)).alias("member_id"),
            array(*(col(name) == default for name, default in values.items())).alias(
                "is_default"
            ),
        )
        for role, values in defaults.items()
    )
    attr_names = coalesce(
        *(
            when(col("role") == role, lit(list(values)))
            for role, values in defaults.items()
        )
    )
    state = expr(
        "CASE is_default[place] WHEN true THEN 'default' WHEN false THEN 'known' ELSE 'unresolved' END"
    )
    return (
        totals_df.join(members_df, _MEMBER_KEY, "left")
        .select("*", posexplode(attr_names).alias("place", "attribute"))
        .groupBy("attribute", state.alias("state"))
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            F.sum("revenue").cast("decimal(24,2)").alias("revenue"),
        )
        .withColumn(
            "row_share",
            col("sale_rows") / F.sum("sale_rows").over(Window.partitionBy("attribute")),
        )
    )

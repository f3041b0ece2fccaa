"""Merge the duplicate dimension members that `check_unique_keys` detects."""

from collections.abc import Sequence
from concurrent.futures import Future
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct

from tillhouse.functions.keys import date_key
from tillhouse.model import DIMENSIONS, Table
from tillhouse.operators.concurrency import side_by_side
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import join_aggregate
from tillhouse.plans.copies import publish_copy
from tillhouse.quality.constraints import UNIQUE_KEYS
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import Warehouse, open_warehouse
from tillhouse.sources.workspace import resolve_output_folder, checkpoint_to_parquet


def deduplicate_members(
    spark: SparkSession, source: Warehouse
) -> tuple[Warehouse, DataFrame]:
    """Return `source` deduplicated by natural key, and a mapping from each merged member to its survivor.

    Parents are merged first, since that can create duplicates among their children: two cities with the same name
    become duplicates when their countries are merged. The mappings are checkpointed to Parquet so that Spark has
    size statistics and, if they are small, can remap the fact table's foreign keys without a shuffle.
    """
    merge_futures: dict[Table, Future[DataFrame]] = {}

    def remap_foreign_keys(table: Table, columns: Sequence[str]) -> DataFrame:
        df = source.read(table)
        for foreign_key in (ref for ref in table.references if ref.name in columns):
            id_mapping = (
                merge_futures[source.layout.by_role[foreign_key.parent]]
                .result()
                .filter(col("role") == foreign_key.parent)
            )
            df = df.join(
                id_mapping.selectExpr(
                    f"member_id AS {foreign_key.name}", "merged_into"
                ),
                foreign_key.name,
                "left",
            )
            df = df.withColumn(
                foreign_key.name, coalesce("merged_into", foreign_key.name)
            ).drop("merged_into")
        return df.selectExpr(*columns)

    def find_merges(table: Table) -> DataFrame:
        return checkpoint_to_parquet(
            _map_duplicates_to_survivors(
                source, table, remap_foreign_keys(table, [table.id, *table.natural_key])
            )
        )

    def read_deduplicated(table: Table) -> DataFrame:
        df = remap_foreign_keys(table, table.columns)
        if table not in merge_futures:
            return df
        return df.join(
            merge_futures[table].result().selectExpr(f"member_id AS {table.id}"),
            table.id,
            "left_anti",
        )

    with side_by_side(spark) as submit:
        for table in source.layout.tables(DIMENSIONS):
            merge_futures[table] = submit(find_merges, table)
    return Warehouse(source.layout, cache(read_deduplicated)), union_all(
        map(Future.result, merge_futures.values())
    ).drop("role")


def _map_duplicates_to_survivors(
    source: Warehouse, table: Table, df: DataFrame
) -> DataFrame:
    """Map each duplicate in `df` to the lowest id for its natural key; dates prefer the id matching their yyyymmdd."""
    is_date_dimension = table == source.layout.by_role["dates"]
    precedence = (
        struct(col(table.id) != date_key("full_date"), table.id)
        if is_date_dimension
        else table.id
    )
    key_groups = df.groupBy(*table.natural_key).agg(
        min_by(table.id, precedence).alias("merged_into"), count("*").alias("entries")
    )
    return (
        join_aggregate(df, key_groups.filter("entries > 1"), table.natural_key)
        .filter(f"{table.id} != merged_into")
        .select(lit(table.name), source.role_column(table), table.id, "merged_into")
        .toDF("table_name", "role", "member_id", "merged_into")
    )


def duplicate_member_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a copy of the warehouse deduplicated by natural key, and return the ids of the merged members.

    Foreign keys to a merged member are remapped to its `merged_into` id, so no sale is lost or split between
    duplicates. Members with a null in their key and orphaned foreign keys are left unchanged. `out_dir` must be new.
    """
    deduplicated, id_mapping = deduplicate_members(
        spark, open_warehouse(spark, data_dir)
    )
    publish_copy(
        TableStore(spark, resolve_output_folder(spark, out_dir, "warehouse")),
        deduplicated,
        [UNIQUE_KEYS],
    )
    return id_mapping

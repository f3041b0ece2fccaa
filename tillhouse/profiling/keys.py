"""Profile how reliably the feed's keys identify their entities."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from tillhouse.feed import BUSINESS_IDS, ENTITY_FIELDS, FIELDS, STORE_FIELDS
from tillhouse.functions.keys import fingerprint, pack_columns, store_key
from tillhouse.functions.parsing import cleaned, parse_field
from tillhouse.operators.frames import project_without_pushdown, union_all
from tillhouse.sources.inputs import read_staging
from tillhouse.sources.workspace import checkpoint, checkpoint_to_parquet


def _get_rows_with_valid_id(staged_df: DataFrame, entity: str) -> DataFrame:
    """Return the rows with a parseable `entity` id: `source_id`, its raw `spelling` and the cleaned attributes."""
    id_field = BUSINESS_IDS[entity]
    fields = ENTITY_FIELDS[entity]
    parsed_df = project_without_pushdown(
        staged_df, ["row_id", id_field, *fields], {"source_id": parse_field(id_field)}
    )
    return parsed_df.filter("source_id IS NOT NULL").select(
        "row_id",
        "source_id",
        col(id_field).alias("spelling"),
        *(cleaned(name).alias(name) for name in fields),
    )


def key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct raw spellings and attribute combinations of each business id."""
    staged_df = read_staging(spark, data_dir)
    # Explode each row into two, one for its spelling and one for its attributes, so one aggregation counts both.
    variants_df = union_all(
        _get_rows_with_valid_id(staged_df, entity).select(
            lit(entity).alias("entity"),
            "source_id",
            "row_id",
            posexplode(array(pack_columns("spelling"), pack_columns(*fields))).alias(
                "kind", "form"
            ),
        )
        for entity, fields in ENTITY_FIELDS.items()
    )
    is_spelling = col("kind") == 0
    return (
        variants_df.groupBy("entity", "source_id", "kind", "form")
        .agg(count("*").alias("rows"), F.min("row_id").alias("row_id"))
        .groupBy("entity", "source_id")
        .agg(
            F.sum(when(is_spelling, col("rows"))).alias("row_count"),
            count_if(is_spelling).alias("spellings"),
            count_if(~is_spelling).alias("variants"),
            F.min("row_id").alias("first_row_id"),
        )
    )


def first_row_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-attribute data loss from deduplicating each member to its first row.

    `lost` counts members whose first value is null but populated in a later row; `outdated` counts those whose first
    value differs from the latest non-null one.
    """
    staged_df = read_staging(spark, data_dir)
    stats_dfs = []
    for entity, fields in ENTITY_FIELDS.items():
        latest_values = [
            expr(f"max_by({name}, if({name} IS NULL, NULL, row_id)) AS {name}")
            for name in fields
        ]
        members_df = _get_rows_with_valid_id(staged_df, entity).groupBy("source_id")
        members_df = members_df.agg(
            min_by(struct(*fields), "row_id").alias("first"), *latest_values
        )
        field_stats_sql = ", ".join(
            f"""struct('{name}' AS column_name, '{entity}' AS entity, count(*) AS members,
                       count_if(first.{name} IS NULL AND {name} IS NOT NULL) AS lost,
                       count_if(first.{name} != {name}) AS outdated)"""
            for name in fields
        )
        stats_dfs.append(members_df.selectExpr(f"array({field_stats_sql}) AS figures"))
    return union_all(stats_dfs).select(inline("figures"))


def repeated_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows that duplicate an earlier row in all 50 fields and would be double-counted in the fact table.

    Rows are compared by SHA-256 digest, so the text is read once and never shuffled.
    """
    digests_df = checkpoint(
        read_staging(spark, data_dir).select(
            "row_id", fingerprint(*FIELDS).alias("digest")
        )
    )
    groups_df = digests_df.groupBy("digest").agg(
        F.min("row_id").alias("first_row_id"), count("*").alias("group_size")
    )
    duplicates_df = digests_df.join(
        checkpoint_to_parquet(groups_df.filter("group_size > 1")), "digest"
    )
    return duplicates_df.filter("row_id > first_row_id").drop("digest")


def store_key_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store keys that cover several attribute combinations (`collision`) or share one with another key (`split`).

    Both occur because the key omits a null name or location. An attribute combination has at most four keys, and
    vice versa, so the window partitions are tiny.
    """
    store_attributes = struct(*(cleaned(field).alias(field) for field in STORE_FIELDS))
    pairs_df = (
        read_staging(spark, data_dir)
        .groupBy(store_key().alias("store_key"), store_attributes.alias("description"))
        .agg(count("*").alias("rows"), F.min("row_id").alias("row_id"))
        .withColumn("keys", count("*").over(Window.partitionBy("description")))
    )
    keys_df = pairs_df.groupBy("store_key").agg(
        expr(
            "array(if(count(*) > 1, 'collision', NULL), if(max(keys) > 1, 'split', NULL)) AS anomalies"
        ),
        F.sum("rows").alias("row_count"),
        F.min("row_id").alias("first_row_id"),
    )
    return keys_df.selectExpr(
        "store_key",
        "explode(array_compact(anomalies)) AS anomaly",
        "row_count",
        "first_row_id",
    )

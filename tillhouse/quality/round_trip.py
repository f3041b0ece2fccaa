"""Round-trip validation: compare sales read back from the warehouse with their staged source rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when, xxhash64

from tillhouse.feed import FIELD_TYPES, LOADED_FIELDS
from tillhouse.model import TABLES, get_parent_roles
from tillhouse.operators.frames import union_all
from tillhouse.plans.build import build_warehouse
from tillhouse.plans.derived import clean_and_cast_rows
from tillhouse.reports.wide import widen_sales
from tillhouse.sources.inputs import read_staging
from tillhouse.sources.warehouse import Warehouse

# Per-field default that the warehouse stores when the feed value is missing.
_DEFAULTS = {
    attr.field: attr.default
    for table in TABLES.values()
    for attr in table.attributes
    if attr.default
}
_DEFAULTS["store_state"] = ""


def count_round_trip_outcomes(staged_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the count and lowest row id of loadable rows for each field and round-trip outcome.

    Sales are denormalized one dimension at a time, so no attribute is carried through the other dimensions' joins.
    """
    source_df = clean_and_cast_rows(staged_df).filter("loadable")
    outcome_dfs, remaining = [], list(LOADED_FIELDS)
    for role in get_parent_roles("sales"):
        target_df = widen_sales(warehouse, [role])
        outcome_dfs.append(
            _compare_fields(
                source_df,
                target_df,
                [field for field in remaining if field in target_df.columns],
            )
        )
        remaining = [field for field in remaining if field not in target_df.columns]
    return (
        union_all(outcome_dfs)
        .groupBy("place", "outcome")
        .agg(count("*").alias("sale_rows"), F.min("row_id").alias("first_row_id"))
        .select(
            lit(list(LOADED_FIELDS))[col("place")].alias("column_name"),
            "outcome",
            "sale_rows",
            "first_row_id",
        )
    )


def _compare_fields(
    source_df: DataFrame, target_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Compare each source row with its sale and return one (`row_id`, `place`, `outcome`) row per field."""
    expected_df = source_df.select(
        "row_id", *(_to_comparable(field).alias(f"was_{field}") for field in fields)
    )
    actual_df = target_df.select(
        "source_row_id",
        *(_to_comparable(field).alias(f"now_{field}") for field in fields),
    )
    no_sale = when(col("source_row_id").isNull(), "no_sale")
    outcomes = [
        struct(
            lit(LOADED_FIELDS.index(field)).alias("place"),
            no_sale.otherwise(
                _classify_outcome(col(f"was_{field}"), col(f"now_{field}"))
            ).alias("outcome"),
        )
        for field in fields
    ]
    # Force a sort-merge join: Spark estimates these narrow rows as small and might otherwise broadcast all sales.
    joined_df = expected_df.join(
        actual_df.hint("merge"), col("row_id") == col("source_row_id"), "left"
    )
    return joined_df.select("row_id", inline(array(*outcomes)))


def _to_comparable(field: str) -> Column:
    """Return numbers and dates unchanged, and strings as 64-bit hashes, since they only need an equality check."""
    value = col(field)
    if field in FIELD_TYPES:
        return value
    return when(
        value != _DEFAULTS[field] if field in _DEFAULTS else value.isNotNull(),
        xxhash64(value),
    )


def _classify_outcome(expected: Column, actual: Column) -> Column:
    mismatch_type = (
        when(expected.isNull(), "filled_in")
        .when(actual.isNull(), "lost")
        .otherwise("replaced")
    )
    return when(expected.eqNullSafe(actual), "same").otherwise(mismatch_type)


def round_trip_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the staged rows, denormalize each sale, and compare it with its source row field by field.

    Each value is classified as `same`, `filled_in`, `lost` or `replaced`; defaults are treated as null. A dimension
    member is built from its first source row, so attributes that vary between rows will differ. Dates, ids and
    measures must always match, and no loadable row may have the outcome `no_sale`.
    """
    return count_round_trip_outcomes(
        read_staging(spark, data_dir), build_warehouse(spark, data_dir, out_dir)
    )

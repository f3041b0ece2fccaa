"""Tables derived from the staged feed that aren't part of the dimensional model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from tillhouse.feed import BUSINESS_IDS, FIELD_TYPES, LOADED_FIELDS
from tillhouse.functions.keys import store_key, supplier_key
from tillhouse.functions.parsing import cleaned, is_loadable, parse_field
from tillhouse.operators.balance import repartition_if_skewed
from tillhouse.operators.frames import project_without_pushdown
from tillhouse.operators.numbering import add_row_number
from tillhouse.operators.runs import find_value_runs
from tillhouse.sources.inputs import read_staging
from tillhouse.sources.workspace import resolve_output_folder, write_table


def clean_and_cast_rows(staged: DataFrame) -> DataFrame:
    """Clean and cast every staged row, adding store and supplier keys and a `loadable` flag.

    Unparseable values become null; no defaults are applied.
    """
    hash_keys = {"store_key": store_key(), "supplier_key": supplier_key()}
    parsed = staged.withColumns(
        {field: parse_field(field) for field in FIELD_TYPES} | hash_keys
    )
    # A single projection over all fields would generate a method too large for the JVM to compile.
    flagged = project_without_pushdown(
        parsed, ["row_id", *LOADED_FIELDS, *hash_keys], {"loadable": is_loadable()}
    )
    return flagged.withColumns(
        {field: cleaned(field) for field in LOADED_FIELDS if field not in FIELD_TYPES}
    )


def typed_sales_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the staging table as a typed wide table that can be queried without joins."""
    staged = repartition_if_skewed(read_staging(spark, data_dir), "row_id")
    return write_table(
        clean_and_cast_rows(staged), resolve_output_folder(spark, out_dir, "typed_feed")
    )


def surrogate_key_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate ids that an initial load assigns to the five large dimensions.

    Ids are consecutive from 1 in natural key order. Business ids sort numerically and hashes lexicographically.
    """
    null_bigint = lit(None).cast("bigint")
    null_string = lit(None).cast("string")
    natural_keys = [
        (name, parse_field(field), null_string) for name, field in BUSINESS_IDS.items()
    ]
    natural_keys += [
        ("store", null_bigint, store_key()),
        ("supplier", null_bigint, supplier_key()),
    ]
    key_structs = [
        struct(
            lit(name).alias("dimension"),
            numeric_key.alias("number"),
            text_key.alias("text"),
        )
        for name, numeric_key, text_key in natural_keys
    ]
    members = (
        read_staging(spark, data_dir)
        .select(inline(array(*key_structs)))
        .filter("number IS NOT NULL OR text IS NOT NULL")
        .distinct()
    )
    members_with_ids = add_row_number(
        members, ["number", "text"], "surrogate_id", within="dimension"
    )
    return members_with_ids.selectExpr(
        "dimension", "nvl(string(number), text) AS natural_key", "surrogate_id"
    )


def customer_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each customer's email, postal code and country, with row id validity ranges.

    The dimension keeps only version 1. Reverting to earlier values starts a new version.
    """
    tracked_attributes = {
        "email": cleaned("customer_email"),
        "postal_code": cleaned("customer_postal_code"),
        "country_name": cleaned("customer_country"),
    }
    key_col = "source_customer_id"
    customer_rows = project_without_pushdown(
        read_staging(spark, data_dir),
        ["row_id"],
        {key_col: parse_field("sale_customer_id"), **tracked_attributes},
    )
    return find_value_runs(
        customer_rows.filter(f"{key_col} IS NOT NULL"),
        key_col,
        "row_id",
        list(tracked_attributes),
    ).selectExpr(
        key_col,
        "run AS version",
        *tracked_attributes,
        "row_count",
        "start AS from_row_id",
        "end AS to_row_id",
    )

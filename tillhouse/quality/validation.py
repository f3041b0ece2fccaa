"""Validation of staged data: invalid values that fail a strict load, and rows that a lenient load rejects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from tillhouse.feed import BUSINESS_IDS, FIELD_TYPES, FIELDS, SALE_FIELDS, TEXT_SCHEMA
from tillhouse.functions.parsing import cleaned, parse_field
from tillhouse.operators.frames import project_without_pushdown
from tillhouse.quality.verdict import Verdict
from tillhouse.sources.inputs import read_staging
from tillhouse.sources.store import TableStore
from tillhouse.sources.workspace import resolve_output_folder, write_table

REQUIRED_MEASURES = ("sale_quantity", "sale_total_price")

REJECTS = "rejects"
REJECTS_SCHEMA = f"row_id bigint, column_name string, raw_value string, reason string, failed_fields int, {TEXT_SCHEMA}"
# Rejects that were later corrected, redelivered with the same row id and loaded as sales.
RESOLVED_REJECTS = "resolved_rejects"
RESOLVED_REJECTS_SCHEMA = "row_id bigint"


def _get_validation_error(field: str) -> Column:
    is_empty = cleaned(field).isNull()
    error = when(~is_empty & parse_field(field).isNull(), "unreadable")
    if field in REQUIRED_MEASURES:
        return error.when(is_empty, "missing")
    if field in BUSINESS_IDS.values():
        # A null id just means the row has no sale. A blank id is an error: the POS system tried to send a number.
        return error.when(is_empty & col(field).isNotNull(), "blank_key")
    return error


def find_invalid_values(staged_df: DataFrame) -> DataFrame:
    """Return one row per unparseable value, missing required measure or blank business id."""
    checked_df = project_without_pushdown(
        staged_df,
        ["row_id", *FIELD_TYPES],
        {f"_{field}": _get_validation_error(field) for field in FIELD_TYPES},
    )
    stack_args = ", ".join(f"'{field}', _{field}, {field}" for field in FIELD_TYPES)
    return (
        checked_df.filter(coalesce(*(f"_{field}" for field in FIELD_TYPES)).isNotNull())
        .selectExpr(
            "row_id",
            f"stack({len(FIELD_TYPES)}, {stack_args}) AS (column_name, problem, raw_value)",
        )
        .filter("problem IS NOT NULL")
    )


def validate_strict_load(staged_df: DataFrame) -> Verdict:
    """Check whether `staged_df` is valid for a strict load."""
    return Verdict.on("strict load", find_invalid_values(staged_df))


def find_first_invalid_values(records_df: DataFrame) -> DataFrame:
    """Return the `bad_record` and `bad_column` of the first invalid value per `file_id` in the parsed records."""
    invalid_df = find_invalid_values(
        records_df.withColumn("row_id", struct("file_id", "record_no"))
    )
    sort_key = struct(
        "row_id.record_no", array_position(lit(list(FIELDS)), col("column_name"))
    )
    return invalid_df.groupBy("row_id.file_id").agg(
        F.min("row_id.record_no").cast("bigint").alias("bad_record"),
        min_by("column_name", sort_key).alias("bad_column"),
    )


def typed_sale_fields() -> dict[str, Column]:
    """Return each sale field's parsed value as `_<field>`. Staged rows that have these columns aren't parsed again."""
    return {f"_{field}": parse_field(field) for field in SALE_FIELDS}


def has_typed_sale_fields(staged_df: DataFrame) -> bool:
    return {f"_{field}" for field in SALE_FIELDS} <= set(staged_df.columns)


def with_sale_values(staged_df: DataFrame) -> DataFrame:
    """Add each parsed sale field as `_<field>`, an `is_sale` flag, and a `reject` struct for invalid rows.

    The struct contains all raw fields, the first failing field and the rejection reason.
    """
    null_checks = {field: f"_{field} IS NULL" for field in SALE_FIELDS}
    name_cases = " ".join(
        f"WHEN {condition} THEN '{field}'" for field, condition in null_checks.items()
    )
    value_cases = " ".join(
        f"WHEN {condition} THEN {field}" for field, condition in null_checks.items()
    )
    reject_exprs = [
        "row_id",
        f"CASE {name_cases} END AS column_name",
        f"CASE {value_cases} END AS raw_value",
        f"if(trim(CASE {value_cases} END) != '', 'unreadable', 'missing') AS reason",
        f"{' + '.join(f'int({condition})' for condition in null_checks.values())} AS failed_fields",
        *FIELDS,
    ]
    parsed_df = (
        staged_df
        if has_typed_sale_fields(staged_df)
        else project_without_pushdown(staged_df, staged_df.columns, typed_sale_fields())
    )
    return parsed_df.withColumn(
        "is_sale", ~expr(" OR ".join(null_checks.values()))
    ).withColumn(
        "reject", expr(f"if(is_sale, NULL, struct({', '.join(reject_exprs)}))")
    )


def rejected_rows(staged_df: DataFrame) -> DataFrame:
    """Return the rows that can't be loaded as sales, in the reject table's schema."""
    return with_sale_values(staged_df).filter("NOT is_sale").select("reject.*")


def get_unresolved_rejects(store: TableStore) -> DataFrame:
    """Return the stored rejects, excluding those later loaded as sales."""
    return store.read(REJECTS, REJECTS_SCHEMA).join(
        store.read(RESOLVED_REJECTS, RESOLVED_REJECTS_SCHEMA), "row_id", "left_anti"
    )


def strict_load_validation(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Return every staged value that would fail a strict load. With `enforce`, raise if any is found."""
    staged_df = read_staging(spark, data_dir)
    if enforce:
        validate_strict_load(staged_df).require()
    return find_invalid_values(staged_df)


def fact_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the staged rows rejected from the fact table, including raw fields, and return the rejection reasons."""
    rejects_df = rejected_rows(read_staging(spark, data_dir))
    return write_table(rejects_df, resolve_output_folder(spark, out_dir, REJECTS)).drop(
        *FIELDS
    )

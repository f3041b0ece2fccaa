"""Recover rejected rows whose values are valid but not in the format the load expects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    nvl2,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
)

from tillhouse.feed import FIELD_TYPES, FIELDS, SALE_FIELDS
from tillhouse.functions.parsing import parse_field
from tillhouse.operators.frames import project_without_pushdown
from tillhouse.quality.validation import rejected_rows
from tillhouse.sources.inputs import read_staging, table_path
from tillhouse.sources.workspace import resolve_output_folder, write_table

# Unambiguous alternative formats, such as #7, 7.0, 2 pcs, $1,299.00 and 2024-05-07.
LENIENT_INTEGER_PATTERN = r"\A#?([+-]?[0-9]+)(?:\.0+| pcs?)?\z"
LENIENT_AMOUNT_PATTERN = (
    r"\A\$?([+-]?(?:[0-9]+(?:\.[0-9]+)?|[0-9]{1,3}(?:,[0-9]{3})+\.[0-9]+))\z"
)
ISO_DATE_PATTERN = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z"


def correct_rejected_rows(staged: DataFrame) -> DataFrame:
    """Return the rejected rows that parse after normalization, keeping each original sale field as `raw_<field>`."""
    raw_columns = {f"raw_{field}": col(field) for field in SALE_FIELDS}
    corrections = {
        field: nvl2(parse_field(field), field, _normalize_format(field))
        for field in SALE_FIELDS
    }
    passthrough_fields = [field for field in FIELDS if field not in SALE_FIELDS]
    corrected = project_without_pushdown(
        rejected_rows(staged),
        ["row_id", *passthrough_fields],
        raw_columns | corrections,
    )
    for field in SALE_FIELDS:
        corrected = corrected.filter(parse_field(field).isNotNull())
    return corrected.select("row_id", *FIELDS, *raw_columns)


def _normalize_format(field: str) -> Column:
    if FIELD_TYPES[field] == "date":
        return regexp_replace(trim(field), ISO_DATE_PATTERN, "$2/$3/$1")
    pattern = (
        LENIENT_AMOUNT_PATTERN
        if FIELD_TYPES[field].startswith("decimal")
        else LENIENT_INTEGER_PATTERN
    )
    return replace(regexp_extract(trim(field), pattern, 1), lit(","))


def reject_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Correct the rows rejected only for their formatting, and return each correction for review.

    Rows with a missing value, an invalid date or an ambiguous value such as `1,299` stay rejected. Corrected rows
    keep their row ids and are written to the `feed_rows` table in `out_dir`. Load that directory into the
    warehouse to insert their sales and mark their rejects as resolved.
    """
    output_path = table_path(
        resolve_output_folder(spark, out_dir, "recovered"), "feed_rows"
    )
    recovered = write_table(
        correct_rejected_rows(read_staging(spark, data_dir)), output_path
    )
    stack_args = ", ".join(f"'{field}', raw_{field}, {field}" for field in SALE_FIELDS)
    stack_expr = f"stack({len(SALE_FIELDS)}, {stack_args}) AS (column_name, raw_value, corrected_value)"
    return recovered.selectExpr("row_id", stack_expr).filter(
        "raw_value != corrected_value"
    )

"""Column-level profiling of the raw feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    explode,
    expr,
    row_number,
    when,
)

from tillhouse.feed import FIELDS
from tillhouse.functions.parsing import DECIMAL_FORMAT, parse_as
from tillhouse.operators.frames import project_without_pushdown
from tillhouse.profiling.cells import (
    get_field_name,
    unpivot_non_null_fields,
    fill_missing_field_stats,
    unpivot_raw_fields,
    value_counts,
)
from tillhouse.sources.inputs import read_input, read_staging

# Minimum percentage of a field's non-empty values that must parse as a type for that type to be suggested.
TYPE_FIT_PERCENT = 95


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's null, blank and padded row counts, exact distinct count, and min and max length."""
    value_stats_df = (
        unpivot_raw_fields(read_staging(spark, data_dir))
        .selectExpr("field", "trim(raw) AS value", "octet_length(raw) AS bytes")
        .withColumn("padding", expr("bytes - octet_length(value)"))
        .groupBy("field", "value")
        .agg(
            count("*").alias("rows"),
            expr("count_if(padding > 0) AS padded"),
            F.min("padding").alias("least_padding"),
            F.max("padding").alias("most_padding"),
        )
    )
    stats_df = value_stats_df.groupBy("field").agg(
        expr("sum(rows) AS row_count"),
        expr("sum(if(value IS NULL, rows, 0)) AS null_rows"),
        expr("sum(if(value = '', rows, 0)) AS blank_rows"),
        expr("sum(if(value != '', padded, 0)) AS padded_rows"),
        expr("count_if(value != '') AS distinct_values"),
        expr("min(length(value) + least_padding) AS min_length"),
        expr("max(length(value) + most_padding) AS max_length"),
    )
    return fill_missing_field_stats(
        stats_df,
        ["row_count", "null_rows", "blank_rows", "padded_rows", "distinct_values"],
    )


def column_top_values(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the `top` most frequent values of each field, to help identify lookups, placeholders and hot keys."""
    staged_df = read_staging(spark, data_dir)
    frequency_window = Window.partitionBy("field").orderBy(desc("rows"), "value")
    ranked_df = value_counts(staged_df).withColumn(
        "rank", row_number().over(frequency_window)
    )
    return ranked_df.filter(col("rank") <= top).select(
        get_field_name("field").alias("column_name"),
        "rank",
        "value",
        col("rows").alias("row_count"),
        (col("rows") / staged_df.select(count("*")).scalar()).alias("row_share"),
    )


def count_type_matches(counts_df: DataFrame) -> DataFrame:
    """Count each field's rows matching each type, given `value_counts` output. Each distinct value is tested once."""
    parsed_df = project_without_pushdown(
        counts_df,
        ["field", "rows"],
        {
            "digits": when(
                col("value").rlike(DECIMAL_FORMAT),
                expr(r"split(ltrim('+-', value), r'\.')"),
            ),
            "is_date": parse_as("value", "date").isNotNull(),
        },
    )
    stats_df = parsed_df.groupBy("field").agg(
        expr("sum(rows) AS filled_rows"),
        expr("sum(if(size(digits) = 1, rows, 0)) AS integer_rows"),
        expr("sum(if(digits IS NOT NULL, rows, 0)) AS decimal_rows"),
        expr("sum(if(is_date, rows, 0)) AS date_rows"),
        expr("max(length(digits[0])) AS max_whole_digits"),
        expr("max(if(size(digits) = 1, 0, length(digits[1]))) AS max_scale"),
    )
    when_clauses = " ".join(
        f"WHEN {data_type}_rows * 100 >= filled_rows * {TYPE_FIT_PERCENT} THEN '{data_type}'"
        for data_type in ("integer", "decimal", "date")
    )
    return fill_missing_field_stats(
        stats_df, ["filled_rows", "integer_rows", "decimal_rows", "date_rows"]
    ).withColumn(
        "suggested_type",
        expr(f"CASE WHEN filled_rows = 0 THEN 'text' {when_clauses} ELSE 'text' END"),
    )


def column_type_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a type and precision for each string field, as a basis for the table schemas."""
    return count_type_matches(value_counts(read_staging(spark, data_dir)))


def compute_value_overlap(cells_df: DataFrame) -> DataFrame:
    """Compute the shared distinct values and containment for each ordered pair of overlapping fields in `cells_df`.

    Each value is reduced to a bitmask of the fields that contain it, and identical masks are counted. Field pairs
    are generated only from the distinct masks, which avoids a self-join on the values.
    """
    mask_counts_df = (
        cells_df.groupBy("value")
        .agg(expr("bit_or(shiftleft(1L, field)) AS mask"))
        .groupBy("mask")
        .count()
    )
    overlap_df = (
        mask_counts_df.selectExpr(
            "count",
            f"filter(sequence(0, {len(FIELDS) - 1}), i -> getbit(mask, i) = 1) AS fields",
        )
        .withColumn("field", explode("fields"))
        .withColumn("other", explode("fields"))
        .groupBy("field", "other")
        .agg(F.sum("count").alias("shared_values"))
        .withColumn(
            "distinct_values", F.max("shared_values").over(Window.partitionBy("field"))
        )
    )
    return overlap_df.filter("field != other").select(
        get_field_name("field").alias("column_name"),
        get_field_name("other").alias("other_column"),
        "distinct_values",
        "shared_values",
        expr("shared_values / distinct_values AS containment"),
    )


def column_value_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields with overlapping values, such as the four country fields, that could share a lookup table."""
    return compute_value_overlap(unpivot_non_null_fields(read_staging(spark, data_dir)))


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch with the staged feed, reporting missing and previously unseen values per field.

    The staged feed is unioned in as a baseline batch, and missing values are treated as empty strings. In both
    windows, a partition holds at most one row per batch.
    """
    batches_df = (
        read_input(spark, data_dir, "feed_batches").drop("staged_at").distinct()
    )
    cell_exprs = ["field", "nvl(trim(raw), '') AS value"]
    stats_df = (
        unpivot_raw_fields(batches_df, "batch_id", scans=1)
        .selectExpr(*cell_exprs, "batch_id", "false AS is_baseline")
        .union(
            unpivot_raw_fields(read_staging(spark, data_dir)).selectExpr(
                *cell_exprs, "0L", "true"
            )
        )
        .groupBy("field", "value", "batch_id", "is_baseline")
        .count()
        .withColumn(
            "known", bool_or("is_baseline").over(Window.partitionBy("value", "field"))
        )
        .groupBy("batch_id", "is_baseline", "field")
        .agg(
            expr("sum(count) AS batch_rows"),
            expr("sum(if(value = '', count, 0)) AS missing_rows"),
            expr("count_if(value != '') AS distinct_values"),
            expr("count_if(value != '' AND NOT known) AS new_values"),
        )
        .withColumn("missing_share", expr("missing_rows / batch_rows"))
    )
    baseline_missing_share = F.max(when(col("is_baseline"), col("missing_share"))).over(
        Window.partitionBy("field")
    )
    return (
        stats_df.withColumns(
            {
                "column_name": get_field_name("field"),
                "baseline_missing_share": baseline_missing_share,
            }
        )
        .filter("NOT is_baseline")
        .select(
            "batch_id",
            "column_name",
            "batch_rows",
            "missing_rows",
            "missing_share",
            "baseline_missing_share",
            "distinct_values",
            "new_values",
        )
    )

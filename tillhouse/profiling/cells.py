"""Unpivot the wide feed to one row per cell, so that a single aggregation can profile all 50 fields.

Fields are identified by index until the final step, because integers are cheaper to hash and shuffle than names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from tillhouse.feed import FIELDS
from tillhouse.operators.frames import union_all

# Parquet is columnar, so several narrow scans read no more data than one wide scan. Each task then has fewer
# distinct values to aggregate before the shuffle, and even a single file is processed in parallel.
_NUM_SCANS = 7


def trim_fields(df: DataFrame, *id_columns: str) -> DataFrame:
    """Select `id_columns`, followed by all feed fields trimmed. Missing values are null or empty strings."""
    return df.selectExpr(
        *id_columns, *(f"trim({field}) AS {field}" for field in FIELDS)
    )


def unpivot_raw_fields(
    df: DataFrame, *id_columns: str, scans: int = _NUM_SCANS
) -> DataFrame:
    """Unpivot to one row (`id_columns`, `field`, `raw`) per cell. `df` is evaluated `scans` times."""
    stack_args = [f"{index}, {field}" for index, field in enumerate(FIELDS)]
    args_per_scan = [stack_args[offset::scans] for offset in range(scans)]
    return union_all(
        df.selectExpr(
            *id_columns, f"stack({len(args)}, {', '.join(args)}) AS (field, raw)"
        )
        for args in args_per_scan
    )


def unpivot_non_null_fields(df: DataFrame) -> DataFrame:
    """Unpivot to one row (`field`, `value`) per cell, dropping values that are null or empty after trimming."""
    return (
        unpivot_raw_fields(df)
        .selectExpr("field", "trim(raw) AS value")
        .filter("value != ''")
    )


def value_counts(df: DataFrame) -> DataFrame:
    """Count the occurrences of each non-empty value per field, returning (`field`, `value`, `rows`)."""
    return (
        unpivot_non_null_fields(df)
        .groupBy("field", "value")
        .agg(count("*").alias("rows"))
    )


def get_field_name(index_column: str) -> Column:
    return expr(f"array({', '.join(map(repr, FIELDS))})[{index_column}]")


def fill_missing_field_stats(
    stats_df: DataFrame, count_columns: list[str]
) -> DataFrame:
    """Return `stats_df` keyed by `column_name`, adding a row with `count_columns` set to 0 for each missing field."""
    fields_df = stats_df.sparkSession.range(len(FIELDS), numPartitions=1).selectExpr(
        "int(id) AS field"
    )
    all_stats_df = fields_df.join(stats_df, "field", "left").fillna(0, count_columns)
    return all_stats_df.select(
        get_field_name("field").alias("column_name"), *all_stats_df.columns[1:]
    )

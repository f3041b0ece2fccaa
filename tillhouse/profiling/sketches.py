"""Approximate feed statistics, computed in one pass with mergeable sketches. Only the sketches are shuffled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    xxhash64,
)

from tillhouse.feed import BUSINESS_IDS
from tillhouse.functions.parsing import parse_field
from tillhouse.profiling.cells import unpivot_non_null_fields, fill_missing_field_stats
from tillhouse.sources.inputs import read_staging

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14

# An id is a hot key if it accounts for this fraction of the rows. Ids below half this fraction are never reported.
HOT_KEY_FRACTION = 0.005
# The frequent-items sketch's error is under 3.5 / _MAX_TRACKED_IDS of the row count, well within that margin.
_MAX_TRACKED_IDS = 10_000


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each field's non-empty rows and estimate its cardinality, to distinguish lookups from keys."""
    sketch = hll_sketch_agg(xxhash64("value"), HLL_PRECISION)
    stats_df = (
        unpivot_non_null_fields(read_staging(spark, data_dir))
        .groupBy("field")
        .agg(
            count("*").alias("filled_rows"),
            hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )
    )
    return fill_missing_field_stats(stats_df, ["filled_rows", "distinct_estimate"])


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer, seller and product ids that are frequent enough to skew a join."""
    ids_df = read_staging(spark, data_dir).select(
        *(parse_field(name).alias(name) for name in BUSINESS_IDS.values())
    )
    top_k = round(2 / HOT_KEY_FRACTION)
    return (
        ids_df.unpivot([], None, "column_name", "id")
        .filter("id IS NOT NULL")
        .groupBy("column_name")
        .agg(
            count("*").alias("readable_rows"),
            expr(f"approx_top_k(id, {top_k}, {_MAX_TRACKED_IDS}) AS top"),
        )
        .selectExpr(
            "column_name", "readable_rows", "inline(top) AS (source_id, rows_estimate)"
        )
        .filter(col("rows_estimate") >= col("readable_rows") * HOT_KEY_FRACTION * 0.75)
        .select("column_name", "source_id", "readable_rows", "rows_estimate")
    )

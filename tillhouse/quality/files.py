"""Validation of incoming CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    nvl2,
    sha2,
    unhex,
    when,
)

from tillhouse.operators.frames import project_without_pushdown
from tillhouse.operators.joins import join_aggregate
from tillhouse.quality.validation import find_first_invalid_values
from tillhouse.sources.csv import (
    has_expected_field_count,
    is_feed_header,
    has_valid_quoting,
    parse_records,
    split_contents_into_records,
)
from tillhouse.sources.inputs import read_input
from tillhouse.sources.workspace import checkpoint

# Statuses that cause a file to be rejected. The others are 'empty' and 'ok'.
BAD_VALUE = "bad_value"
REFUSAL_REASONS = ("bad_encoding", "broken_quoting", "ragged", BAD_VALUE)


def inspect_files(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return each file's status, record count and number of records with the wrong field count.

    Fields are read by position, so a header mismatch is reported but doesn't reject the file. If the encoding
    or quoting is invalid, record boundaries are unknown and no records are counted.
    """
    text = col("text")
    is_data = col("record_no") > 0
    shape = (
        when(has_expected_field_count(text), "full")
        .when(has_valid_quoting(text), "ragged")
        .otherwise("broken")
    )
    counts_df = (
        project_without_pushdown(
            records_df, ["file_id", "record_no", "text"], {"shape": shape}
        )
        .groupBy("file_id")
        .agg(
            bool_or(text.isNull()).alias("undecodable"),
            bool_or(col("shape") == "broken").alias("broken"),
            count_if(is_data).alias("records"),
            count_if(is_data & (col("shape") == "ragged")).alias("ragged_records"),
            bool_or(~is_data & is_feed_header(text)).alias("header_matches"),
        )
    )
    return (
        files_df.drop("content")
        .join(counts_df, "file_id", "left")
        .selectExpr(
            *files_df.drop("content").columns,
            """CASE WHEN undecodable THEN 'bad_encoding' WHEN broken THEN 'broken_quoting'
                    WHEN ragged_records > 0 THEN 'ragged' WHEN records > 0 THEN 'ok' ELSE 'empty' END AS status""",
            "if(broken, NULL, nvl(records, 0)) AS records",
            "if(broken, NULL, nvl(ragged_records, 0)) AS ragged_records",
            "if(broken, NULL, nvl(header_matches, false)) AS header_matches",
        )
    )


def flag_files_with_invalid_values(
    inspected_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Mark 'ok' files containing an invalid value as `BAD_VALUE`, and add the first `bad_record` and `bad_column`."""
    errors_df = find_first_invalid_values(
        parse_records(records_df.filter("record_no > 0"))
    ).withColumn("status", lit("ok"))
    joined_df = inspected_df.join(errors_df, ["file_id", "status"], "left")
    return joined_df.withColumn("status", nvl2("bad_record", lit(BAD_VALUE), "status"))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file in `feed_files` would load, any rejection reason, and any earlier file it duplicates."""
    files_df = read_input(spark, data_dir, "feed_files")
    digests_df = checkpoint(
        files_df.select("file_id", unhex(sha2("content", 256)).alias("digest"))
    )
    originals_df = digests_df.groupBy("digest").agg(
        F.min("file_id").alias("repeat_of"), count("*").alias("copies")
    )
    duplicates_df = join_aggregate(
        digests_df, originals_df.filter("copies > 1"), ["digest"]
    ).filter("repeat_of < file_id")
    inspected_df = inspect_files(files_df, split_contents_into_records(files_df))
    return inspected_df.join(
        duplicates_df.select("file_id", "repeat_of"), "file_id", "left"
    )

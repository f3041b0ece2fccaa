"""Find string pairs within edit distance 2 by joining on blocking signatures instead of comparing all pairs.

Matching strings always share a signature, so there are no false negatives; candidates are then verified by Levenshtein
distance. Each string first gets at most 14 *coarse* signatures, each covering a third of it. Only strings in an
oversized coarse bucket get *fine* signatures, which are more numerous but cover almost the whole string.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    expr,
    length,
    levenshtein,
    monotonically_increasing_id,
    struct,
)

from tillhouse.operators.balance import get_shuffle_partitions
from tillhouse.operators.joins import join_aggregate
from tillhouse.sources.workspace import checkpoint, checkpoint_to_parquet

MAX_EDIT_DISTANCE = 2

# A coarse signature's bucket is oversized if it has more rows than this. Doesn't affect the result.
LARGE_BUCKET_THRESHOLD = 24
# Fine signatures use deletions if the shorter string of a pair is at most this long, and segments otherwise.
SHORT_TEXT_LENGTH = 64
_FINE_SEGMENTS = 12


def find_similar_pairs(
    df: DataFrame,
    block_cols: Sequence[str],
    text_col: str,
    max_short_length: int = SHORT_TEXT_LENGTH,
    crowd: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return each pair of rows with equal `block_cols` and `text_col` within edit distance 2, exactly once.

    The result has both rows as the structs `a` and `b`, in no particular order, and their `distance`.
    """
    records = checkpoint(
        df.select(
            monotonically_increasing_id().alias("id"),
            struct(*block_cols).alias("block"),
            col(text_col).alias("text"),
            length(text_col).alias("size"),
            struct(*df.columns).alias("row"),
        )
    )
    signatures = build_blocking_signatures(records, max_short_length, crowd)
    left = signatures.toDF("a_id", "signature")
    right = signatures.toDF("b_id", "signature")
    candidates = (
        left.join(right.hint("merge"), "signature")
        .filter("a_id < b_id")
        .select("a_id", "b_id")
        .distinct()
    )
    for side in ("a", "b"):
        side_records = records.selectExpr(
            f"id AS {side}_id",
            f"block AS {side}_block",
            f"text AS {side}_text",
            f"row AS {side}",
        )
        candidates = candidates.join(side_records, f"{side}_id")
    distance = levenshtein("a_text", "b_text", MAX_EDIT_DISTANCE).alias("distance")
    return (
        candidates.filter("a_block = b_block")
        .select("a", "b", distance)
        .filter("distance >= 0")
    )


def build_blocking_signatures(
    records: DataFrame,
    max_short_length: int = SHORT_TEXT_LENGTH,
    crowd: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return the distinct (`id`, `signature`) rows used to self-join `records` (`id`, `block`, `text`, `size`)."""

    def explode_signatures(df: DataFrame, signatures: Column) -> DataFrame:
        return df.select("id", explode(array_distinct(signatures)).alias("signature"))

    non_singletons = join_aggregate(
        records,
        records.groupBy("block").count().filter("count > 1"),
        ["block"],
        "left_semi",
    )
    coarse = checkpoint(
        explode_signatures(non_singletons, _segment_signatures(MAX_EDIT_DISTANCE + 1))
    )
    coarse_with_counts = checkpoint_to_parquet(
        join_aggregate(
            coarse,
            coarse.groupBy("signature").count().filter("count > 1"),
            ["signature"],
        )
    )

    # Each string explodes into hundreds of fine signatures, so AQE must not coalesce partitions by input size.
    large_bucket_records = records.join(
        coarse_with_counts.filter(col("count") > crowd), "id", "left_semi"
    )
    large_bucket_records = large_bucket_records.repartition(
        get_shuffle_partitions(records), "id"
    )
    by_deletion = explode_signatures(
        large_bucket_records.filter(
            col("size") <= max_short_length + MAX_EDIT_DISTANCE
        ),
        _deletion_signatures(),
    )
    by_segment = explode_signatures(
        large_bucket_records.filter(col("size") > max_short_length),
        _segment_signatures(_FINE_SEGMENTS),
    )
    return (
        coarse_with_counts.filter(col("count") <= crowd)
        .select("id", "signature")
        .union(by_deletion)
        .union(by_segment)
    )


def _deletion_signatures() -> Column:
    """Hash every variant of the text with up to two characters deleted. Position 0 means no deletion."""
    delete_char = (
        "if({place} = 0, {text}, overlay({text} PLACING '' FROM {place} FOR 1))".format
    )
    signature = f"xxhash64(block, {delete_char(text=delete_char(text='text', place='late'), place='early')})"
    position_signatures = (
        f"transform(sequence(0, greatest(late - 1, 0)), early -> {signature})"
    )
    return expr(f"flatten(transform(sequence(0, size), late -> {position_signatures}))")


def _segment_signatures(num_segments: int) -> Column:
    """Build a fixed number of signatures for a string of any length.

    Split the shorter string of a pair into segments. Two edits affect at most two of them. The prefix before the
    first and the suffix after the second are shared with the other string, and the middle is shifted by at most
    two positions. Each string hashes these three parts for every possible length of the shorter string.
    """
    alignments = [
        f"({length_diff}, {shift}, {first_segment}, {second_segment})"
        for second_segment in range(num_segments)
        for first_segment in range(second_segment)
        for length_diff in range(MAX_EDIT_DISTANCE + 1)
        for shift in (
            range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
            if second_segment > first_segment + 1
            else [0]
        )
        if abs(shift) + abs(length_diff - shift) <= MAX_EDIT_DISTANCE
    ]
    alignments_sql = f"CAST(array({', '.join(alignments)}) AS array<struct<extra int, shift int, early int, late int>>)"
    segment_offset = f"int((size - way.extra) * bigint({{}}) DIV {num_segments})".format
    prefix = f"left(text, {segment_offset('way.early')})"
    middle = f"substr(text, {segment_offset('way.early + 1')} + way.shift + 1, {segment_offset('way.late')} - {segment_offset('way.early + 1')})"
    suffix = f"right(text, size - way.extra - {segment_offset('way.late + 1')})"
    signature = f"xxhash64(block, size - way.extra, way.early, way.late, {prefix}, {middle}, {suffix})"
    return expr(
        f"transform(filter({alignments_sql}, way -> way.extra <= size), way -> {signature})"
    )

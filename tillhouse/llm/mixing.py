"""Mix sources according to target weights by sampling fixed-size blocks of words.

Blocks are allocated to sources with the Sainte-Lague method, and then to each source's shards in the same way, so
every shard has an integer quota. Large sources have many shards, and a task processes only one at a time. Each shard
treats its documents, in seeded order, as a circular sequence and reads its quota of consecutive blocks from a seeded
starting block, making extra passes if the source is upsampled. As a result, the sample counts of a shard's words
differ by at most one, and at most two of its documents are split.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    floor,
    least,
    lit,
    make_valid_utf8,
    pmod,
    regexp_count,
    regexp_extract_all,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.apportionment import allocate_capped_share, allocate_sainte_lague
from tillhouse.llm.columns import WHITESPACE_CHARS, PositionalFrame
from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.numbering import add_row_number
from tillhouse.sources.workspace import ScratchSpace, checkpoint_to_parquet

# Adds a `weight` column to a DataFrame that has one row per `source`, with its `source_size`.
WeightingFn = Callable[[DataFrame], DataFrame]

# Block size is reduced until the smallest target has this many blocks, keeping each source within about 1% of target.
_MIN_BLOCKS = 100


def weights_by_name(weights: Mapping[str, float], others: float = 0.0) -> WeightingFn:
    """Assign weights by source name, defaulting to `others` for unlisted sources, including the null source."""
    weight_map = create_map(*map(lit, chain.from_iterable(weights.items()))).cast(
        "map<string, double>"
    )
    return lambda sources: sources.withColumn(
        "weight", coalesce(weight_map[col("source")], lit(others))
    )


def weights_in_turn(weights: Sequence[float]) -> WeightingFn:
    """Assign `weights` round-robin to the sources sorted by code point, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight = lit([float(value) for value in weights])[
            ((col("place") - 1) % len(weights)).cast("int")
        ]
        return (
            add_row_number(sources, [asc_nulls_last("source")], "place")
            .withColumn("weight", weight)
            .drop("place")
        )

    return assign_weights


def _compute_source_quotas(
    sources: DataFrame, budget: float, max_epochs: float, block_words: int
) -> tuple[DataFrame, int]:
    """Return `sources` with a `target` word count and a `blocks` quota, along with the adjusted block size in words."""
    total_words, min_weight = sources.agg(F.sum("source_size"), F.min("weight")).first()
    if (min_weight or 0) < 0:
        raise ValueError("weights can't be negative")
    target = allocate_capped_share(
        sources,
        col("weight"),
        col("source_size") * max_epochs,
        budget * (total_words or 0),
    )
    sources = sources.withColumn("target", target)
    # Sum as decimals for determinism; a sum of doubles depends on row order.
    total_target, min_target = (
        sources.filter("target > 0")
        .selectExpr("sum(CAST(target AS decimal(30, 3)))", "min(target)")
        .first()
    )
    block_words = max(1, min(block_words, int((min_target or 0) / _MIN_BLOCKS)))
    num_blocks = round((total_target or 0) / block_words)
    # Checkpoint so the constant `mix` stays a join key. Otherwise, constant folding would produce a nested loop join.
    allocation_input = checkpoint_to_parquet(
        sources.withColumns(
            {"mix": lit(0), "votes": col("target"), "seats": lit(num_blocks)}
        )
    )
    return (
        allocate_sainte_lague(allocation_input, "mix", ["source"], "blocks").drop(
            "mix", "votes", "seats"
        ),
        block_words,
    )


def mix_sources(
    docs: DataFrame,
    weighting_fn: WeightingFn,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 1024,
    shard_words: int = 2**18,
    seed: int = 0,
) -> DataFrame:
    """Sample word spans from `docs` (`doc_id`, `source`, `text`) for a mix of `budget` times the total word count.

    The budget is split by source weight, with each source capped at `max_epochs` times its size. Any shortfall is
    redistributed to the other sources where possible. Adds or replaces `size` (the text's word count), `source_size`,
    the source's `target`, the sampled `word_spans`, and `taken` (their total word count). The last two include
    repeats from upsampling.

    A null text has no words and is never sampled. A null source is treated as a regular source. Ids may be null or
    duplicated, and each duplicate row is counted. The result is deterministic for the same rows and seed, regardless
    of partitioning. Empty input returns no rows.
    """
    frame = PositionalFrame(docs)
    with_sizes = frame.rows.withColumns(
        {
            "source": frame["source"],
            "size": zeroifnull(
                regexp_count(frame["text"], lit(f"[^{WHITESPACE_CHARS}]+"))
            ).cast("bigint"),
            "draw": xxhash64(
                lit(seed), frame["doc_id"], make_valid_utf8(frame["text"])
            ),
        }
    )

    def assign_shards(df: DataFrame, sources: DataFrame) -> DataFrame:
        shard = pmod("draw", floor(col("source_size") / shard_words) + 1)
        return join_aggregate(df, sources, ["source"], nulls_match=True).withColumn(
            "shard", shard
        )

    with ScratchSpace(docs.sparkSession) as scratch:
        doc_sizes = scratch.table(with_sizes.select("source", "size", "draw"))
        sources = scratch.table(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources, block_words = _compute_source_quotas(
            scratch.table(weighting_fn(sources)), budget, max_epochs, block_words
        )
        sources = checkpoint_to_parquet(sources)
        shards = assign_shards(doc_sizes, sources).groupBy(
            "source", "shard", col("blocks").alias("seats")
        )
        shards = allocate_sainte_lague(
            scratch.table(shards.agg(F.sum("size").alias("votes"))),
            "source",
            ["shard"],
            "quota",
        )
        first_block = pmod(
            xxhash64(lit(seed), "source", "shard"), ceil(col("votes") / block_words)
        )
        length = least(col("quota") * block_words, floor(col("votes") * max_epochs))
        sample_ranges = shards.filter("votes > 0").select(
            "source", "shard", "votes", first_block * block_words, length
        )
        sample_ranges = checkpoint_to_parquet(
            sample_ranges.toDF("source", "shard", "ring", "arc_start", "arc_length")
        )

    offset_window = (
        Window.partitionBy("source", "shard")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = assign_shards(with_sizes, sources).withColumn(
        "offset", zeroifnull(F.sum("size").over(offset_window))
    )
    overlaps = f"""
        transform(sequence(0, {math.ceil(max_epochs)}), lap -> named_struct(
            'start', greatest(0, arc_start - offset - lap * ring),
            'end', least(size, nvl(arc_start + arc_length - offset - lap * ring, 0))))"""
    mixed = (
        join_aggregate(
            with_offsets, sample_ranges, ["source", "shard"], "left", nulls_match=True
        )
        .withColumn(
            "word_spans", expr(f"filter({overlaps}, span -> span.start < span.end)")
        )
        .withColumn(
            "taken",
            expr(
                "aggregate(word_spans, 0L, (words, span) -> words + span.end - span.start)"
            ),
        )
    )
    return frame.restore(mixed, "size", "source_size", "target", "taken", "word_spans")


def build_mixed_corpus(
    docs: DataFrame, weighting_fn: WeightingFn, **options: float
) -> DataFrame:
    """Return one row of `docs` per span sampled by `mix_sources`, with `text` replaced by that span."""
    frame = PositionalFrame(docs, "doc_id", "source", "text")
    spans = mix_sources(frame.rows, weighting_fn, **options).withColumn(
        "span", explode("word_spans")
    )
    start = col("span.start")
    length = col("span.end") - col("span.start")
    words = regexp_extract_all(
        "text", lit(f"[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*"), 0
    )
    span_text = array_join(
        F.slice(words, (start + 1).cast("int"), length.cast("int")), ""
    )
    return frame.restore(
        spans.withColumn(
            "text", when(length == col("size"), col("text")).otherwise(span_text)
        )
    )

"""Exact substring deduplication across a corpus, using suffix arrays over size-bounded shards.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* (minimizer) is the minimum
hash of its byte n-grams, so identical windows share an anchor, and adjacent windows usually do too. A *fragment* is a
run of windows with the same anchor. Partitioning fragments by anchor sends every copy of a window to the same shard,
where a suffix array makes them adjacent. Hashes only partition; matching compares bytes, so the result is exact.

Two optimisations limit shuffle size and skew. A fragment with a unique anchor cannot match anything, so it skips the
shards. Shards also return unique windows rather than duplicates, so a frequent passage never fans out again.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.columns import PositionalFrame, slice_batches, with_row_udf
from tillhouse.llm.suffix_array import permuted_common_prefixes, suffix_array
from tillhouse.operators.balance import get_shuffle_partitions
from tillhouse.operators.frames import union_all
from tillhouse.sources.workspace import ScratchSpace, checkpoint_to_parquet

# Rows that match on both hashes are duplicates and get the same result, so ids need not be unique.
_KEY_COLUMNS = ["id_hash", "text_hash"]
# A fragment covers the windows starting in [`start`, `end`). `bytes` is null if no comparison is needed.
_FRAGMENTS_SCHEMA = "id_hash bigint, text_hash bigint, start bigint, end bigint, anchor bigint, bytes binary, copies bigint"
# Number of windows hashed per chunk of a long text.
_STRIDE = 2**14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return ((first ^ (first >> 29)) * _HASH_MULTIPLIER + second) * _HASH_MULTIPLIER


def _find_fragments(data: bytes, window: int, anchor_bytes: int) -> np.ndarray:
    """Return a 4 x n array of each fragment's start, end, anchor and a flag set if the anchor recurs within it."""
    fragments = [np.empty((4, 0), np.int64)]
    for offset in range(0, len(data) - window + 1, _STRIDE):
        chunk = np.frombuffer(data[offset : offset + _STRIDE + window - 1], np.uint8)
        hashes = _rolling_reduce(
            chunk.astype(np.uint64), anchor_bytes, _combine_hashes
        ).view(np.int64)
        anchors = _rolling_reduce(hashes, window - anchor_bytes + 1, np.minimum)
        is_start, matches_evicted_hash = np.ones((2, len(anchors)), bool)
        is_start[1:] = anchors[1:] != anchors[:-1]
        matches_evicted_hash[1:] = anchors[1:] == hashes[: len(anchors) - 1]
        starts = np.flatnonzero(is_start)
        # Only periodic text has long runs of one anchor. Fixed-length splits give it few distinct fragments.
        for start, end in pairwise([*starts.tolist(), len(anchors)]):
            if end - start > window:
                is_start[start:end:window] = True
        starts = np.flatnonzero(is_start)
        anchor_recurs = np.logical_or.reduceat(matches_evicted_hash & ~is_start, starts)
        fragments.append(
            [
                starts + offset,
                np.append(starts[1:], len(anchors)) + offset,
                anchors[starts],
                anchor_recurs,
            ]
        )
    return np.concatenate(fragments, axis=1)


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _flag_unique_anchor_fragments(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Flag each text's fragments whose anchor is unique in the corpus, in a bitmap `lone` of 64-bit words."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            fragments_by_text = [
                _find_fragments(data, window, anchor_bytes)
                for data in batch["bytes"].to_pylist()
            ]
            counts = np.array([fragments.shape[1] for fragments in fragments_by_text])
            _, _, anchors, anchor_recurs = np.concatenate(fragments_by_text, axis=1)
            keys = batch.select(_KEY_COLUMNS).take(
                np.arange(len(fragments_by_text)).repeat(counts)
            )
            indices = np.arange(counts.sum()) - (counts.cumsum() - counts).repeat(
                counts
            )
            yield pa.record_batch(
                [*keys.columns, indices, anchors, anchor_recurs],
                [*_KEY_COLUMNS, "number", "anchor", "recurs"],
            )

    schema = (
        "id_hash bigint, text_hash bigint, number bigint, anchor bigint, recurs bigint"
    )
    by_anchor = texts.mapInArrow(extract_anchors, schema).groupBy("anchor")
    anchor_counts = by_anchor.agg(
        F.sum(col("recurs") + 1).alias("seen"),
        *(F.min(c).alias(c) for c in [*_KEY_COLUMNS, "number"]),
    )
    bitmap_words = anchor_counts.where("seen = 1").groupBy(
        *_KEY_COLUMNS, expr("number DIV 64 AS word")
    )
    bitmap_words = bitmap_words.agg(
        expr("bit_or(shiftleft(1L, int(number % 64))) AS bits")
    )
    return bitmap_words.groupBy(*_KEY_COLUMNS).agg(
        collect_list(array("word", "bits")).alias("lone")
    )


def _split_into_fragments(
    sources: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Split `bytes`, located at offset `start` of a text, into fragments.

    Consecutive fragments flagged in `lone` are merged into one row with null bytes.
    """
    schema = to_arrow_schema(StructType.fromDDL(_FRAGMENTS_SCHEMA))

    def split_row(source: dict) -> Iterator[tuple]:
        data = source["bytes"]
        offset = source["start"]
        key = [source[name] for name in _KEY_COLUMNS]
        fragments = _find_fragments(data, window, anchor_bytes)
        bitmap = np.zeros(fragments.shape[1] // 64 + 1, "<i8")
        for word_index, bits in source.get("lone") or ():
            bitmap[word_index] = bits
        is_unique = np.unpackbits(
            bitmap.view(np.uint8), count=fragments.shape[1], bitorder="little"
        ).astype(bool)
        for run_start, run_end in zip(*_find_runs(is_unique)):
            yield *key, offset + fragments[0, run_start], offset + fragments[
                1, run_end - 1
            ], None, None, 1
        for start, end, anchor, _ in fragments[:, ~is_unique].T.tolist():
            yield *key, offset + start, offset + end, anchor, data[
                start : end + window - 1
            ], source["copies"]

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            if rows := [
                row for source in batch.to_pylist() for row in split_row(source)
            ]:
                yield pa.record_batch(
                    [*map(pa.array, zip(*rows), schema.types)], schema
                )

    return sources.mapInArrow(split_batches, _FRAGMENTS_SCHEMA)


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Deduplicate fragments and sum their `copies`. The position is only meaningful for unique fragments."""
    position_aggs = (
        F.min(name).alias(name) for name in [*_KEY_COLUMNS, "start", "end"]
    )
    return fragments.groupBy("anchor", "bytes").agg(
        *position_aggs, F.sum("copies").alias("copies")
    )


def _split_skewed_anchors(
    fragments: DataFrame,
    window: int,
    anchor_bytes: int,
    max_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Deduplicate and re-split fragments until no anchor exceeds `max_bytes`, preserving their windows.

    A frequent line gives many different fragments the same anchor. These are split again with longer, more selective
    anchors. Once an anchor is as long as the window, only duplicates share it.
    """
    balanced = []
    while True:
        fragments = scratch.table(_deduplicate_fragments(fragments))
        anchor_sizes = fragments.groupBy("anchor").agg(
            F.sum(octet_length("bytes")).alias("size")
        )
        skewed_anchors = scratch.table(
            anchor_sizes.where(col("size") > max_bytes).select("anchor")
        )
        if anchor_bytes == window or skewed_anchors.isEmpty():
            return union_all([*balanced, fragments])
        balanced.append(fragments.join(skewed_anchors, "anchor", "left_anti"))
        anchor_bytes = window - (window - anchor_bytes) // 4
        fragments = _split_into_fragments(
            fragments.join(skewed_anchors, "anchor", "left_semi"), window, anchor_bytes
        )


def _find_unique_windows(shard: pa.Table, window: int) -> pa.Table:
    """Return the runs of windows that occur exactly once among a shard's fragments."""
    # A duplicated fragment is only needed for comparison against a non-duplicated one with the same anchor.
    singletons = shard.filter(pc.equal(shard["copies"], 1))
    shard = shard.filter(pc.is_in(shard["anchor"], singletons["anchor"]))
    fragments = shard["bytes"].to_pylist()
    text = np.frombuffer(b"".join(fragments), np.uint8)
    sizes = np.array([len(fragment) for fragment in fragments], int)
    ends = sizes.cumsum()
    is_window_start = np.arange(len(text)) <= (ends - window).repeat(sizes)
    copies = (
        np.minimum(shard["copies"].to_numpy(), 2).astype(np.int8).repeat(sizes)
        * is_window_start
    )

    order = suffix_array(text)
    group_ids = (permuted_common_prefixes(text, order)[order] < window).cumsum()
    is_unique = np.empty(len(text), bool)
    is_unique[order] = (np.bincount(group_ids, copies[order]) == 1)[group_ids]

    run_starts, run_ends = _find_runs(is_unique & is_window_start)
    fragment_indices = ends.searchsorted(run_starts, side="right")
    offsets = (shard["start"].to_numpy() - ends + sizes)[fragment_indices]
    keys = shard.select(_KEY_COLUMNS).take(fragment_indices)
    return pa.table(
        [*keys.columns, run_starts + offsets, run_ends + offsets],
        [*_KEY_COLUMNS, "start", "end"],
    )


def _remove_repeated_spans(
    text: bytes | None, singles: Sequence[Sequence[int]] | None, window: int
) -> tuple[list, bytes]:
    """Return the duplicated spans and the remaining bytes, given the sorted runs of unique windows in `singles`."""
    data = text or b""
    num_windows = len(data) - window + 1
    spans, repeat_start = [], 0
    for start, end in [*(singles or ()), (num_windows, num_windows)]:
        if start > repeat_start:
            should_merge = spans and spans[-1][1] >= repeat_start
            spans.append(
                (spans.pop()[0] if should_merge else repeat_start, start + window - 1)
            )
        repeat_start = end
    edges = [0, *(edge for span in spans for edge in span), len(data)]
    return spans, b"".join(
        data[start:end] for start, end in zip(edges[::2], edges[1::2])
    )


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 2**20
) -> DataFrame:
    """Remove every repeated substring of at least `min_bytes` UTF-8 bytes from `docs` (`doc_id`, `text`).

    Adds or replaces `removed`, the maximal removed byte spans, and `kept_bytes`, the remainder. A span may end
    mid-character. All occurrences are removed, including those that overlap or are in the same text; matches never
    cross document boundaries. Null text is treated as empty, and short text is unchanged. Ids may be null or
    duplicated; a duplicate row counts as another occurrence. `shard_bytes` controls task memory (about 100 times
    its value) and does not affect the result.
    """
    if min_bytes < 2:
        raise ValueError("a passage has at least two bytes")
    frame = PositionalFrame(docs)
    anchor_bytes = max(1, min_bytes // 6)
    keyed = frame.rows.withColumns(
        {
            key: xxhash64(frame[name])
            for key, name in zip(_KEY_COLUMNS, ("doc_id", "text"))
        }
    )
    texts = keyed.select(*_KEY_COLUMNS, frame["text"].cast("binary").alias("bytes"))
    texts = texts.where(octet_length("bytes") >= min_bytes)

    with ScratchSpace(docs.sparkSession) as scratch:
        unique_flags = scratch.table(
            _flag_unique_anchor_fragments(texts, min_bytes, anchor_bytes)
        )
        sources = texts.join(unique_flags, _KEY_COLUMNS, "left").withColumns(
            {"start": lit(0), "copies": lit(1)}
        )
        all_fragments = scratch.table(
            _split_into_fragments(sources, min_bytes, anchor_bytes)
        )
        fragments = _split_skewed_anchors(
            all_fragments.where("anchor IS NOT NULL"),
            min_bytes,
            anchor_bytes,
            shard_bytes // 2,
            scratch,
        )

        (total_bytes,) = fragments.agg(F.sum(octet_length("bytes"))).first()
        num_shards = max(
            (total_bytes or 0) // shard_bytes + 1, get_shuffle_partitions(docs)
        )
        runs = all_fragments.where("anchor IS NULL").select(
            *_KEY_COLUMNS, "start", "end"
        )
        by_shard = fragments.withColumn(
            "shard", pmod(xxhash64("anchor"), lit(num_shards))
        ).groupBy("shard")
        runs = runs.union(
            by_shard.applyInArrow(
                lambda shard: _find_unique_windows(shard, min_bytes), runs.schema
            )
        )
        sorted_runs = sort_array(collect_list(array("start", "end"))).alias("singles")
        unique_runs = checkpoint_to_parquet(
            runs.groupBy(*_KEY_COLUMNS).agg(sorted_runs)
        )

    text_col = frame.alias("text")
    cleaned = with_row_udf(
        keyed.join(unique_runs, _KEY_COLUMNS, "left").withColumn(
            text_col, col(text_col).cast("binary")
        ),
        [text_col, "singles"],
        "removed array<struct<start: bigint, end: bigint>>, kept_bytes binary",
        partial(_remove_repeated_spans, window=min_bytes),
    )
    return frame.restore(
        cleaned.withColumn(text_col, col(text_col).cast("string")),
        "removed",
        "kept_bytes",
    )

"""Count occurrences of each group's most frequent value (its mode), for many groupings and columns at once.

A *cell* is a pair of values in the contingency table of two columns. The job counts rows per cell, takes the maximum
per group and sums the maxima. With a thousand column pairs, shuffling a row per cell or grouping would move many times
the input size. Instead, values are dictionary-encoded, counted per task, and shuffled as sorted, compressed arrays.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tillhouse.operators.balance import repartition_if_skewed
from tillhouse.operators.codes import (
    MISSING_CODE,
    group_indices_by_bucket,
    dictionary_encode_chunks,
    read_chunk_codes,
    squeezed,
    unsqueezed,
)
from tillhouse.operators.frames import literal_frame

# Pickle this module by value so the library doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of rows a task aggregates before the shuffle, and of partial counts it merges at a time.
_ROWS_PER_TASK = 300_000
_MERGED_COUNTS = 2**20
# Hot keys are divided into splits, sized so that about this many fit in one shard.
_SPLITS_PER_SHARD = 8

_CELLS_SCHEMA = "share bigint, keys binary, sizes array<binary>, gaps array<binary>, counts array<binary>"
_MAXIMA_SCHEMA = "grouped bigint, studied bigint, bucket bigint, filled bigint, gaps binary, counts binary"
_TOTALS_SCHEMA = (
    "grouped bigint, studied bigint, filled bigint, commonest bigint, groups bigint"
)


def compute_majority_counts(
    df: DataFrame, groupings: Mapping[str, Sequence[str]], unique: str
) -> DataFrame:
    """Compute mode counts for `groupings`, which maps each string column to group by to the string columns to profile.

    The result has one row per grouping column (`family`) and index in its list (`place`). `filled` counts the rows
    where neither column is null or empty, `groups` their groups, and `commonest` the rows matching their group's mode.

    All counts are exact. Each column pair is counted once, keyed by the column that comes first in `groupings`; put the
    higher-cardinality column first to minimize the shuffle. Keys are distributed across *shards*, whose number grows
    with the row count. All cells of a key go to one shard, except that hot keys are salted by the other column's value.
    """
    columns = list(dict.fromkeys(chain(groupings, *groupings.values())))
    pair_metadata = [
        (columns.index(group_col), columns.index(value_col), group_col, position)
        for group_col, value_cols in groupings.items()
        for position, value_col in enumerate(value_cols)
    ]
    requested = {entry[:2] for entry in pair_metadata}
    pairs = sorted({(min(pair), max(pair)) for pair in requested})
    paired_cols = {
        key: [right for left, right in pairs if left == key] for key in dict(pairs)
    }
    num_rows = max(df.count(), 1)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = cores * ceil(num_rows / cores / _ROWS_PER_TASK)
    num_shards = ceil(num_rows / _MERGED_COUNTS)
    rows_per_split = ceil(_MERGED_COUNTS / _SPLITS_PER_SHARD)

    def count_chunk(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, split_counts = zip(
            *read_chunk_codes(pa.Table.from_batches(parts), num_shards)
        )
        for left, right_cols in paired_cols.items():
            by_shard = _count_cells(
                codes[left],
                split_counts[left],
                [codes[right] for right in right_cols],
                num_shards,
            )
            yield from _to_record_batches(
                _CELLS_SCHEMA,
                [(left * num_shards + shard, *payload) for shard, *payload in by_shard],
            )

    def merge_shard(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = [chunk for part in parts for chunk in part.to_pylist()]
        left = chunks[0]["share"] // num_shards
        for right, (*codes, counts) in zip(paired_cols[left], _merge_cells(chunks)):
            by_pair = {
                pair: keys
                for pair, keys in zip([(left, right), (right, left)], codes)
                if pair in requested
            }
            maxima = [
                (*pair, *bucket)
                for pair, keys in by_pair.items()
                for bucket in _compute_bucket_maxima(keys, counts, num_shards)
            ]
            yield from _to_record_batches(_MAXIMA_SCHEMA, maxima)

    pairs_df = literal_frame(
        df.sparkSession,
        "grouped bigint, studied bigint, family string, place bigint",
        pair_metadata,
    )
    return (
        dictionary_encode_chunks(
            repartition_if_skewed(df, unique).select(*columns),
            num_tasks,
            buckets=num_shards,
            piece_rows=rows_per_split,
        )
        .applyInArrow(count_chunk, _CELLS_SCHEMA)
        .withColumn("share", col("share").cast("int"))
        .repartitionById(len(groupings) * num_shards, "share")
        .groupBy("share")
        .applyInArrow(merge_shard, _MAXIMA_SCHEMA)
        .groupBy("grouped", "studied", "bucket")
        .applyInArrow(_compute_totals, _TOTALS_SCHEMA)
        .join(broadcast(pairs_df), ["grouped", "studied"])
        .groupBy("family", "place")
        .agg(*(F.sum(name).alias(name) for name in ("filled", "commonest", "groups")))
    )


def _to_record_batches(schema: str, rows: Sequence[tuple]) -> list[pa.RecordBatch]:
    names = [column.split()[0] for column in schema.split(", ")]
    return pa.table(list(map(pa.array, zip(*rows))), names).to_batches() if rows else []


def _delta_encode(sorted_values: np.ndarray) -> bytes:
    return squeezed(np.diff(sorted_values, prepend=0))


def _delta_decode(gaps: bytes) -> np.ndarray:
    return np.cumsum(unsqueezed(gaps))


def _count_cells(
    key_codes: np.ndarray,
    split_counts: np.ndarray,
    value_arrays: Sequence[np.ndarray],
    num_shards: int,
) -> Iterator[tuple]:
    """Yield a chunk's keys by shard, with each key's row count and sorted cells for every value column.

    Missing values also count as cells, so only the splits of hot keys vary in size between columns. Sizes are
    therefore XOR-encoded against the previous column, which makes nearly all of them 0.
    """
    valid_idx = np.flatnonzero(key_codes != MISSING_CODE)
    valid_idx = valid_idx[np.argsort(key_codes[valid_idx])]
    keys, starts, row_counts = np.unique(
        key_codes[valid_idx].astype(np.int64), return_index=True, return_counts=True
    )
    split_counts = split_counts[valid_idx[starts]].astype(np.int64)
    # Assign each (key, split) a slot, ordered by shard. A key's splits go to consecutive shards.
    offsets = np.cumsum(split_counts) - split_counts
    shard_ids = (
        np.repeat(keys - offsets, split_counts) + np.arange(split_counts.sum())
    ) % num_shards
    shard_order = np.argsort(shard_ids, kind="stable")
    used_shards, bounds = np.unique(shard_ids[shard_order], return_index=True)
    slot_by_split = np.argsort(shard_order)
    row_offsets = np.repeat(offsets, row_counts)
    row_splits = np.repeat(split_counts, row_counts)
    payloads, prev_sizes = [], 0
    for value_codes in value_arrays:
        values = value_codes[valid_idx].astype(np.int64) - MISSING_CODE
        slots = slot_by_split[row_offsets + values % row_splits]
        stride = values.max(initial=0) + 1
        cells, counts = np.unique(slots * stride + values, return_counts=True)
        sizes = np.bincount(slots, minlength=len(shard_ids))
        gaps = np.minimum(cells % stride, np.diff(cells, prepend=0))
        cell_bounds = np.searchsorted(cells, bounds[1:] * stride)
        by_shard = zip(
            np.split(sizes ^ prev_sizes, bounds[1:]),
            np.split(gaps, cell_bounds),
            np.split(counts, cell_bounds),
        )
        payloads.append([tuple(map(squeezed, arrays)) for arrays in by_shard])
        prev_sizes = sizes
    for shard, shard_keys, *payload in zip(
        used_shards,
        np.split(np.repeat(keys, split_counts)[shard_order], bounds[1:]),
        *payloads,
    ):
        yield shard, _delta_encode(shard_keys), *zip(*payload)


def _decode_cells(
    chunk: Mapping, keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a chunk's non-missing cells for each value column, as (indices into `keys`, value codes, counts)."""
    key_indices = np.searchsorted(keys, _delta_decode(chunk["keys"]))
    sizes = 0
    for payload in zip(chunk["sizes"], chunk["gaps"], chunk["counts"]):
        xor_sizes, gaps, counts = map(unsqueezed, payload)
        sizes = sizes ^ xor_sizes
        bounds = np.r_[
            0, np.searchsorted(np.cumsum(counts), np.cumsum(sizes), side="right")
        ]
        prefix_sums = np.r_[0, np.cumsum(gaps)]
        cells_per_key = np.diff(bounds)
        values = prefix_sums[1:] - np.repeat(
            prefix_sums[bounds[:-1]] - MISSING_CODE, cells_per_key
        )
        is_valid = values != MISSING_CODE
        yield np.repeat(key_indices, cells_per_key)[is_valid], values[is_valid], counts[
            is_valid
        ]


def _merge_cells(
    chunks: Sequence[Mapping],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sum a shard's cell counts across chunks, yielding (key codes, value codes, counts) for each value column."""
    keys = np.unique(np.concatenate([_delta_decode(chunk["keys"]) for chunk in chunks]))
    for partials in zip(*(_decode_cells(chunk, keys) for chunk in chunks)):
        key_indices, values, counts = map(np.concatenate, zip(*partials))
        stride = values.max(initial=0) + 1
        cells = key_indices * stride + values
        order = np.argsort(cells, kind="stable")
        cells = cells[order]
        starts = np.flatnonzero(np.diff(cells, prepend=-1))
        key_indices, values = np.divmod(cells[starts], stride)
        yield keys[key_indices], values, np.add.reduceat(counts[order], starts)


def _aggregate_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct `keys` in ascending order, with the sum and maximum of their `counts`."""
    grouped = pa.table({"key": keys, "rows": counts}).group_by("key", use_threads=False)
    by_key = grouped.aggregate([("rows", "sum"), ("rows", "max")]).sort_by("key")
    return tuple(by_key[name].to_numpy() for name in ("key", "rows_sum", "rows_max"))


def _compute_bucket_maxima(
    keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> Iterator[tuple]:
    """Yield each bucket's total count and the maximum count for each of its keys.

    The lowest codes go to a dedicated bucket, so a low-cardinality column produces a single array.
    """
    keys, totals, max_counts = _aggregate_by_key(keys, counts)
    for bucket, indices in group_indices_by_bucket(
        np.where(keys < _MERGED_COUNTS // num_shards, num_shards, keys % num_shards),
        num_shards + 1,
    ):
        yield bucket, totals[indices].sum(), _delta_encode(keys[indices]), squeezed(
            max_counts[indices]
        )


def _compute_totals(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    maxima = pa.Table.from_batches(parts).to_pydict()
    keys = list(map(_delta_decode, maxima["gaps"]))
    counts = list(map(unsqueezed, maxima["counts"]))
    *_, max_counts = _aggregate_by_key(np.concatenate(keys), np.concatenate(counts))
    pair = maxima["grouped"][0], maxima["studied"][0]
    yield from _to_record_batches(
        _TOTALS_SCHEMA,
        [(*pair, sum(maxima["filled"]), max_counts.sum(), len(max_counts))],
    )

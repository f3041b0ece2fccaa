"""Distributed dictionary encoding of string columns, without row-level or cell-level joins.

Each distinct value of a column gets a unique small integer code. Rows are split into *chunks*, and only the distinct
values of each chunk are shuffled, to hash *buckets* where codes are assigned. A value's code is its frequency rank
within its bucket, times the number of buckets, plus the bucket id.
"""

import struct
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, GroupedData

from tillhouse.operators.balance import find_partition_keys
from tillhouse.sources.workspace import checkpoint

# Pickle this module by value so the library doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MISSING_CODE = -1

_CHUNK_BYTES = 192 * 2**20
_CHUNK_KEY = ("task", "chunk")
_PARTS_SCHEMA = "task int, chunk int, column int, bucket int, data binary"
_PARTS_ARROW_SCHEMA = pa.schema(
    dict.fromkeys([*_CHUNK_KEY, "column", "bucket"], pa.int32()) | {"data": pa.binary()}
)
# Sentinel bucket id for the part that holds each row's index into the chunk's distinct values.
_ROWS_BUCKET = -1
_HEADER_FORMAT = "<IB"
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "use_dictionary": False,
    "write_statistics": False,
    "store_schema": False,
}


def squeezed(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers. Bytes are grouped by significance, since high-order bytes vary little."""
    downcast = numbers.astype(np.min_scalar_type(numbers.max(initial=0)))
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T.copy()
    return struct.pack(_HEADER_FORMAT, len(downcast), downcast.itemsize) + pa.compress(
        byte_planes.tobytes(), "zstd", asbytes=True
    )


def unsqueezed(data: bytes) -> np.ndarray:
    count, itemsize = struct.unpack_from(_HEADER_FORMAT, data)
    byte_planes = np.frombuffer(
        pa.decompress(
            data[struct.calcsize(_HEADER_FORMAT) :], count * itemsize, "zstd"
        ),
        np.uint8,
    )
    return (
        np.stack(byte_planes.reshape(itemsize, count), axis=1)
        .view(f"u{itemsize}")
        .ravel()
        .astype(np.int64)
    )


def group_indices_by_bucket(
    buckets: np.ndarray, num_buckets: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct id in `buckets` in ascending order, with the indices where it occurs."""
    order = np.argsort(buckets.astype(np.min_scalar_type(num_buckets)), kind="stable")
    sizes = np.bincount(buckets)
    ends = np.cumsum(sizes)
    return (
        (bucket, order[ends[bucket] - sizes[bucket] : ends[bucket]])
        for bucket in np.flatnonzero(sizes)
    )


def dictionary_encode_chunks(
    df: DataFrame, num_tasks: int, buckets: int, piece_rows: int
) -> GroupedData:
    """Dictionary-encode `df` across `num_tasks` tasks and return one group per chunk, for `read_chunk_codes`.

    Each value also gets a *split count*: its total row count divided by `piece_rows`, rounded up, at most `buckets`.
    """
    task_keys = find_partition_keys(df.sparkSession, num_tasks)
    split_df = df.coalesce(len(task_keys)).mapInArrow(
        partial(_split_chunks, task_keys, buckets), _PARTS_SCHEMA
    )
    # Checkpoint the chunks so their row indices and dictionaries stay consistent if an executor is lost.
    parts_df = checkpoint(split_df, bucket_by="task", buckets=num_tasks)
    grouped_values = parts_df.where(f"bucket != {_ROWS_BUCKET}").groupBy(
        "column", "bucket"
    )
    ranks_df = grouped_values.applyInArrow(
        lambda parts: _rank_values(parts, buckets, piece_rows), _PARTS_SCHEMA
    )
    # The row indices are already bucketed by task, so Spark skips their shuffle and shuffles only the ranks.
    indices_df = parts_df.where(f"bucket = {_ROWS_BUCKET}").repartition(
        num_tasks, "task"
    )
    return indices_df.union(ranks_df.repartition(num_tasks, "task")).groupBy(
        *_CHUNK_KEY
    )


def read_chunk_codes(chunk: pa.Table, buckets: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield per-row codes and split counts for each column of a chunk. Null and empty strings get `MISSING_CODE`."""
    for column in np.unique(chunk["column"]):
        index_part, *rank_parts = (
            chunk.filter(pc.equal(chunk["column"], column))
            .sort_by("bucket")
            .to_pylist()
        )
        codes, split_counts = [[MISSING_CODE]], [[1]]
        for part in rank_parts:
            ranks, bucket_split_counts = np.split(unsqueezed(part["data"]), 2)
            codes.append(ranks * buckets + part["bucket"])
            split_counts.append(bucket_split_counts)
        indices, lookups = unsqueezed(index_part["data"]), map(
            np.concatenate, (codes, split_counts)
        )
        yield tuple(
            lookup.astype(np.min_scalar_type(-lookup.max(initial=0) - 1))[indices]
            for lookup in lookups
        )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[list[pa.DictionaryArray]]]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(
            [column.cast(pa.binary()).dictionary_encode() for column in batch.columns]
        )
        buffered_bytes += sum(column.nbytes for column in buffer[-1])
        if buffered_bytes >= _CHUNK_BYTES:
            yield buffer
            buffer.clear()
            buffered_bytes = 0
    if buffer:
        yield buffer


def _split_chunks(
    task_keys: list[int], buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    task_key = task_keys[TaskContext.get().partitionId()]
    for chunk_id, chunk in enumerate(_chunk_batches(batches)):
        for column in range(len(chunk[0])):
            encoded = pa.chunked_array(
                [batch[column] for batch in chunk]
            ).combine_chunks()
            parts = [
                (task_key, chunk_id, column, *part)
                for part in _split_column(encoded, buckets)
            ]
            yield pa.record_batch(list(zip(*parts)), schema=_PARTS_ARROW_SCHEMA)


def _split_column(
    encoded: pa.DictionaryArray, buckets: int
) -> Iterator[tuple[int, bytes]]:
    """Yield each bucket's distinct values and counts, then each row's 1-based index into them (0 if missing)."""
    indices = encoded.indices.fill_null(len(encoded.dictionary)).to_numpy()
    counts = np.bincount(indices, minlength=len(encoded.dictionary) + 1)[:-1]
    non_empty = np.flatnonzero(pc.binary_length(encoded.dictionary))
    by_count = non_empty[np.argsort(-counts[non_empty], kind="stable")]
    hashes = pd.util.hash_array(
        encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    positions = np.zeros(len(counts) + 1, np.int64)
    offset = 0
    for bucket, bucket_indices in group_indices_by_bucket(
        (hashes % buckets).astype(np.int64)[by_count], buckets
    ):
        entries = by_count[bucket_indices]
        positions[entries] = offset + 1 + np.arange(len(entries))
        offset += len(entries)
        values = pa.table(
            {"value": encoded.dictionary.take(entries), "rows": counts[entries]}
        )
        sink = pa.BufferOutputStream()
        pq.write_table(values, sink, **_PARQUET_WRITE_OPTIONS)
        yield bucket, sink.getvalue().to_pybytes()
    yield _ROWS_BUCKET, squeezed(positions[indices])


def _rank_values(parts: pa.Table, buckets: int, piece_rows: int) -> pa.Table:
    """Return frequency ranks and split counts for each chunk's values in one bucket. Deterministic on task retry."""
    parts = parts.sort_by([(name, "ascending") for name in _CHUNK_KEY])
    files = (
        pq.ParquetFile(data.as_buffer(), binary_type=pa.large_binary())
        for data in parts["data"]
    )
    tables = [file.read(use_threads=False) for file in files]
    values = pa.concat_tables(tables)
    indices = np.concatenate(
        [array.indices for array in values["value"].dictionary_encode().chunks]
    )
    counts = np.bincount(indices, values["rows"].to_numpy())
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    split_counts = np.minimum(np.ceil(counts / piece_rows), buckets).astype(np.int64)
    results = (
        np.r_[ranks[idx], split_counts[idx]]
        for idx in np.split(indices, np.cumsum(list(map(len, tables)))[:-1])
    )
    return parts.drop_columns("data").append_column(
        "data", pa.array(map(squeezed, results), pa.binary())
    )

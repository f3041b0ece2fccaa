"""Run streaming queries that checkpoint to their output folder, so that they can resume after a restart."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.operators.first_row import first_row_per_key
from tillhouse.sources.store import TableStore

_SNAPSHOT_SUFFIX = "-snapshot"


def run_stream(
    stream_df: DataFrame,
    store: TableStore,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> None:
    """Pass each micro-batch of `stream_df` and its batch ID to `write_batch`, which must be idempotent.

    Without `every`, the query processes all available data and returns. With a trigger interval such as
    "5 minutes", it runs until stopped.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{store.root}/_stream"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer.foreachBatch(write_batch).start().awaitTermination()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate `stream_df` by `row_id`.

    On its own, `dropDuplicates` shuffles every duplicate to the state store. Deduplicating within each Arrow batch
    first prevents a frequently redelivered row from causing task skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["row_id"], return_index=True)
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        ["row_id"]
    )


class VersionedTable:
    """A merge-on-read table. Each micro-batch appends its changed records; reads return the latest version per key.

    With `snapshot_every` set to N, every Nth version is a full snapshot, and reads skip the versions before it.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = 0,
    ):
        self.store = store
        self.name = name
        self.schema = schema
        self.key = key
        self.snapshot_every = snapshot_every

    def write(self, updates_df: DataFrame, version: int) -> None:
        is_snapshot = bool(self.snapshot_every) and version % self.snapshot_every == 0
        load = self._load(version) + _SNAPSHOT_SUFFIX * is_snapshot
        if self.store.is_committed(load, self.name):
            # Force evaluation: a replayed micro-batch commits its state only if all of its rows are recomputed.
            updates_df.write.format("noop").mode("append").save()
        versioned_df = updates_df.withColumn("version", lit(version).cast("bigint"))
        if is_snapshot:
            versioned_df = self._latest(
                versioned_df.unionByName(self._versions(before=version))
            )
        self.store.append(load, self.name, versioned_df)

    def current(self, before: int | None = None) -> DataFrame:
        """Return the latest record for each key, considering only versions older than `before` if it is set."""
        return self._latest(self._versions(before)).drop("version")

    def _load(self, version: int) -> str:
        return f"{self.name}-{version:010d}"

    def _versions(self, before: int | None) -> DataFrame:
        loads = [
            load
            for load in self.store.loads_of(self.name)
            if before is None or load < self._load(before)
        ]
        latest_snapshot = max(
            (load for load in loads if load.endswith(_SNAPSHOT_SUFFIX)), default=""
        )
        loads_to_read = [load for load in loads if load >= latest_snapshot]
        return self.store.read_loads(
            self.name, f"{self.schema}, version bigint", loads_to_read
        )

    def _latest(self, versioned_df: DataFrame) -> DataFrame:
        return first_row_per_key(
            versioned_df.withColumn("age", -col("version")), self.key, ["age"]
        ).drop("age")

"""Append-only Parquet tables, with each load following the write-audit-publish pattern.

    <root>/_attempts/<random>        in-progress write; never read
    <root>/_pending/<load>/<table>   committed: complete and durable across restarts
    <root>/<table>/load=<load>       published: visible to readers of the table directory
    <root>/_finished/<load>          marker for a load whose tables are all published
    <root>/_replaced/<load>/<table>  small partition superseded by compaction; never read

Each step is a single directory rename, so readers never see a partially written table and nothing is overwritten.
This requires a file system with atomic renames, and a single writer per root at a time.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterable
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import empty_frame
from tillhouse.sources.files import FileSystemClient

log = logging.getLogger(__name__)

# Once a tier has this many partitions below the target size, they are compacted into one partition of the next tier.
PARTS_PER_TIER = 6
_TARGET_PART_BYTES = 2**30
_COMPACTED_PREFIX = "packed-"


class UnfinishedLoadError(RuntimeError):
    """Raised when another load has committed tables, and therefore allocated ids, without publishing them."""


class TableStore:
    """Manages the tables under one root directory. Each load adds at most one partition per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystemClient(spark, root)
        self.root = self.files.absolute(root)

    def begin(self, load: str) -> None:
        """Start or resume `load`."""
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", load, re.ASCII):
            raise ValueError(
                f"a load's name may hold letters, digits, '_', '.' and '-', not {load!r}"
            )
        if blocking_loads := [name for name in self.unfinished_loads() if name != load]:
            raise UnfinishedLoadError(
                f"{self.root} has an unfinished load: rerun or abandon {blocking_loads[0]}"
            )
        self.files.make_folder(f"{self.root}/_pending/{load}")

    def abandon(self, load: str) -> None:
        """Abort an unfinished load so that others can run. Its partitions are moved to `_abandoned`."""
        if load not in self.files.names_in(f"{self.root}/_pending"):
            raise UnfinishedLoadError(
                f"{load} is not among the unfinished loads: {self.unfinished_loads()}"
            )
        if any(
            self.files.exists(self._published(load, table))
            for table in self.table_names()
        ):
            raise UnfinishedLoadError(
                f"{load} is partly published and can only be finished"
            )
        self.files.rename(
            f"{self.root}/_pending/{load}",
            f"{self.root}/_abandoned/{load}-{uuid.uuid4().hex}",
        )

    def unfinished_loads(self) -> list[str]:
        """List the loads that have committed but unpublished tables."""
        pending_dir = f"{self.root}/_pending"
        return [
            load
            for load in self.files.names_in(pending_dir)
            if self.files.names_in(f"{pending_dir}/{load}")
        ]

    def is_committed(self, load: str, table: str) -> bool:
        return self._part(load, table) is not None

    def is_finished(self, load: str) -> bool:
        return self.files.exists(f"{self.root}/_finished/{load}")

    def has_finished_loads(self) -> bool:
        return self.files.exists(f"{self.root}/_finished")

    def commit(self, load: str, table: str, df: DataFrame) -> None:
        """Write the load's partition of `table`, unless an earlier run already committed it."""
        if self.is_committed(load, table):
            return
        attempt_dir = f"{self.root}/_attempts/{uuid.uuid4().hex}"
        df.write.parquet(attempt_dir)
        self.files.rename(attempt_dir, self._pending(load, table))
        log.info("%s committed %s", load, table)

    def publish(self, load: str, tables: Iterable[str]) -> None:
        """Make the load's partitions visible to readers, in the given order, and mark the load as finished."""
        for table in tables:
            if not self.files.exists(self._published(load, table)):
                self.files.rename(
                    self._pending(load, table), self._published(load, table)
                )
        self.files.rename(
            f"{self.root}/_pending/{load}", f"{self.root}/_finished/{load}"
        )
        log.info("%s is published in %s", load, self.root)

    def append(self, load: str, table: str, df: DataFrame) -> None:
        """Commit and publish a single-table load that needs no audit. Idempotent."""
        if not self.is_finished(load):
            self.begin(load)
            self.commit(load, table, df)
            self.publish(load, [table])

    def compact(
        self,
        table: str,
        schema: str,
        prefix: str,
        apply_layout: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Compact the small partitions of loads whose names start with `prefix`, using `apply_layout` before writing.

        Compaction is tiered, so both the partition count and write amplification grow logarithmically with the
        number of loads. A compacted partition records the ones it replaces, so one rename swaps them atomically.
        """
        for tier in count():
            for load in self._replaced(table).intersection(self._parts_of(table)):
                self.files.rename(
                    self._published(load, table),
                    f"{self.root}/_replaced/{load}/{table}",
                )
            loads = [
                load
                for load in self.loads_of(table)
                if load.startswith(f"{_COMPACTED_PREFIX}{tier}-" if tier else prefix)
            ]
            small_loads = [
                load
                for load in loads
                if self.files.size_of(self._published(load, table)) < _TARGET_PART_BYTES
            ]
            if len(small_loads) < PARTS_PER_TIER:
                return
            attempt_dir = f"{self.root}/_attempts/{uuid.uuid4().hex}"
            apply_layout(self.read_loads(table, schema, small_loads)).write.parquet(
                attempt_dir
            )
            for load in small_loads:
                self.files.make_folder(f"{attempt_dir}/_replaces/{load}")
            self.files.rename(
                attempt_dir,
                self._published(
                    f"{_COMPACTED_PREFIX}{tier + 1}-{uuid.uuid4().hex}", table
                ),
            )

    def table_names(self) -> list[str]:
        """List the tables that have published partitions."""
        return [
            name
            for name in self.files.names_in(self.root)
            if not name.startswith(("_", "."))
        ]

    def loads_of(self, table: str) -> list[str]:
        """List the loads with a published partition of `table`, excluding those replaced by compaction."""
        return sorted(set(self._parts_of(table)) - self._replaced(table))

    def holds(self, table: str) -> bool:
        """Return whether any load has published a partition of `table`."""
        return self.files.exists(f"{self.root}/{table}")

    def size_of(self, table: str) -> int:
        """Return the total size in bytes of the published partitions of `table`. The table must exist."""
        return self.files.size_of(f"{self.root}/{table}")

    def read(
        self, table: str, schema: str, without_load: str | None = None
    ) -> DataFrame:
        """Read the published rows of `table` using `schema`, optionally excluding one load."""
        return self.read_loads(
            table,
            schema,
            (load for load in self.loads_of(table) if load != without_load),
        )

    def read_loads(self, table: str, schema: str, loads: Iterable[str]) -> DataFrame:
        """Read the rows that `loads` published to `table`."""
        paths = [self._published(load, table) for load in loads]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_frame(self.spark, schema)
        )

    def read_part(self, load: str, table: str, schema: str) -> DataFrame:
        """Read the rows that `load` committed to `table`, whether or not they are published."""
        path = self._part(load, table)
        if path is None:
            raise FileNotFoundError(
                f"load {load} hasn't committed {table} in {self.root}"
            )
        return self.spark.read.schema(schema).parquet(path)

    def _parts_of(self, table: str) -> list[str]:
        entries = self.files.names_in(f"{self.root}/{table}")
        return [
            entry.removeprefix("load=")
            for entry in entries
            if entry.startswith("load=")
        ]

    def _replaced(self, table: str) -> set[str]:
        compacted_paths = (
            self._published(load, table)
            for load in self._parts_of(table)
            if load.startswith(_COMPACTED_PREFIX)
        )
        return {
            load
            for path in compacted_paths
            for load in self.files.names_in(f"{path}/_replaces")
        }

    def _pending(self, load: str, table: str) -> str:
        return f"{self.root}/_pending/{load}/{table}"

    def _published(self, load: str, table: str) -> str:
        return f"{self.root}/{table}/load={load}"

    def _part(self, load: str, table: str) -> str | None:
        candidate_paths = (self._pending(load, table), self._published(load, table))
        return next(filter(self.files.exists, candidate_paths), None)

"""Exact deduplication with stateful streaming, using only built-in Spark functions.

One stream appends the digest, id and locator (file and row) of every new document to a ledger table. A second
aggregates the ledger into on-disk state with no expiry, storing the surviving document's id and locator and a count
for each digest. Rows that share a digest are duplicate candidates. Only their texts are fetched, by locator, and they
are confirmed as duplicates by a byte-for-byte comparison.

Texts are compared after collapsing each run of whitespace to one space; null is treated as an empty string. Among
duplicates, the row with the smallest `doc_id` survives, regardless of arrival order. Null ids sort last, and exactly
one row survives when ids tie. Empty input returns no rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    nullif,
    raise_error,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.columns import WHITESPACE_CHARS, PositionalFrame
from tillhouse.operators.joins import join_aggregate
from tillhouse.sources.files import FileSystemClient
from tillhouse.sources.inputs import stream_parquet
from tillhouse.sources.workspace import ScratchSpace, checkpoint_to_parquet, settings

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Share one memory limit across all partitions on an executor, and disable disk preallocation.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted filesystem, Hadoop writes its own checksums, and the default manager spawns several processes per rename.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
_LOCATOR_COLUMNS = ["file", "row"]


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _normalise_whitespace(text: Column) -> Column:
    # The pattern skips single spaces, since replacing them would be a no-op.
    return regexp_replace(
        coalesce(text, lit("")),
        rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<!\x20))",
        " ",
    )


def _row_locator(df: DataFrame) -> list[Column]:
    """Return the `file` and `row` locator columns. File paths are hashed to keep the state and join keys small."""
    metadata = df.metadataColumn("_metadata")
    return [
        xxhash64(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("row"),
    ]


def _survivor_agg() -> Column:
    """Return the aggregate expression that selects the surviving row of a duplicate group."""
    return F.min(
        struct(isnull("doc_id").alias("has_no_id"), "doc_id", *_LOCATOR_COLUMNS)
    ).alias("keeper")


class DedupStream:
    """Incrementally deduplicate the Parquet files at `path`. Files may be added, but existing ones must not change.

    The ledger, state and checkpoints are stored in `state_dir`, so later runs hash only new files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        state_dir: str,
        id_column: str = "doc_id",
        text_column: str = "text",
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._path = path
        self._state_dir = state_dir
        self._id_column = id_column
        self._text_column = text_column
        self._schema = spark.read.parquet(path).select(id_column, text_column).schema
        input_stream = stream_parquet(spark, path, self._schema)
        self._entries = input_stream.select(
            digest(_normalise_whitespace(col(text_column))).alias("digest"),
            col(id_column).alias("doc_id"),
            input_stream.metadataColumn("_metadata")["file_path"].alias("path"),
            *_row_locator(input_stream),
        )
        self._ledger = f"{state_dir}/ledger"

    def update(self) -> DataFrame:
        """Process new files and return the deduplication result for every row seen so far.

        Each row has its `digest`, `doc_id`, `path`, `file` and `row`, plus `keep_id` (the surviving row's id),
        `group_size`, and `kept` (whether this row is the survivor).
        """
        is_mounted = (
            FileSystemClient(self._spark, self._state_dir)
            .absolute(self._state_dir)
            .startswith("file:")
        )
        conf = _ROCKSDB_STATE_CONF | (_MOUNTED_CHECKPOINT_CONF if is_mounted else {})
        with settings(self._spark, conf), ScratchSpace(self._spark) as scratch:
            self._advance()
            ledger = self._spark.read.schema(self._entries.schema).parquet(self._ledger)
            candidates = ledger.drop("path").join(
                scratch.table(self._hits(ledger)), "digest"
            )
            verified = checkpoint_to_parquet(self._verified(candidates, scratch))
        is_survivor = (col("keeper.file") == col("file")) & (
            col("keeper.row") == col("row")
        )
        return ledger.join(verified, _LOCATOR_COLUMNS, "left").select(
            *ledger.columns,
            coalesce("keeper.doc_id", "doc_id").alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            coalesce(is_survivor, lit(True)).alias("kept"),
        )

    def _advance(self) -> None:
        FileSystemClient(self._spark, self._ledger).make_folder(self._ledger)
        ledger_writer = self._entries.writeStream.format("parquet").option(
            "path", self._ledger
        )
        ledger_writer.trigger(availableNow=True).start(
            checkpointLocation=f"{self._state_dir}/files"
        ).awaitTermination()

        # Partial aggregation runs before the shuffle, so a heavily duplicated text sends only one row per task.
        ledger = stream_parquet(self._spark, self._ledger, self._entries.schema)
        state_writer = (
            ledger.groupBy("digest")
            .agg(_survivor_agg(), count("*"))
            .writeStream.format("noop")
            .outputMode("update")
        )
        state_writer.trigger(availableNow=True).start(
            checkpointLocation=f"{self._state_dir}/digests"
        ).awaitTermination()

    def _hits(self, ledger: DataFrame) -> DataFrame:
        """Return each `digest` counted more than once in the state store, with its `keeper`."""
        if ledger.isEmpty():
            return ledger.groupBy("digest").agg(_survivor_agg())
        state = self._spark.read.format("statestore").load(f"{self._state_dir}/digests")
        return (
            state.select("key.*", "value.*")
            .toDF("digest", "keeper", "seen")
            .filter("seen > 1")
            .drop("seen")
        )

    def _verified(self, candidates: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return each candidate's `keeper` and `group_size`, regrouping by text when digests collide."""
        docs = self._spark.read.schema(self._schema).parquet(self._path)
        stored = docs.select(
            *_row_locator(docs),
            col(self._text_column).alias("text"),
            lit(True).alias("found"),
        )
        missing_error = raise_error(
            concat(
                lit("a file was changed or removed after it was deduplicated: "), "file"
            )
        )
        text = when(col("found"), _normalise_whitespace(col("text"))).otherwise(
            missing_error
        )
        fetched = scratch.table(
            candidates.join(stored, _LOCATOR_COLUMNS, "left").select(
                *candidates.columns, text.alias("text")
            )
        )

        survivors = fetched.filter(
            "keeper.file = file AND keeper.row = row"
        ).selectExpr("digest", "text AS original")
        variant = nullif("text", "original").alias("variant")
        # Force a sort-merge join: compressed file sizes understate the text size and could trigger a broadcast.
        compared = fetched.join(survivors.hint("merge"), "digest").select(
            "digest", "doc_id", *_LOCATOR_COLUMNS, variant
        )
        compared = scratch.table(compared)
        groups = compared.groupBy("digest", "variant").agg(
            _survivor_agg(), count("*").alias("group_size")
        )
        grouped = join_aggregate(
            compared, groups, ["digest", "variant"], nulls_match=True
        )
        return grouped.select(*_LOCATOR_COLUMNS, "keeper", "group_size")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Remove exact duplicates from `docs`, preserving all columns. Requires `doc_id` and `text`.

    The input is first staged in shared storage so that every row has a locator.
    """
    spark = docs.sparkSession
    frame = PositionalFrame(docs)
    scratch = ScratchSpace(spark).keep_until_exit()
    staged = scratch.table(frame.rows, path := scratch.path())
    with ScratchSpace(spark) as state:
        results = DedupStream(
            spark, path, state.path(), frame.alias("doc_id"), frame.alias("text")
        ).update()
        duplicates = scratch.table(results.filter("NOT kept").select(*_LOCATOR_COLUMNS))
    return frame.restore(
        staged.select("*", *_row_locator(staged)).join(
            duplicates, _LOCATOR_COLUMNS, "left_anti"
        )
    )

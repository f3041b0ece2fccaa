"""Load delivered CSV files into a single all-string staging table, atomically per file.

Malformed files are rejected. In `strict` mode, files containing any invalid value are also rejected. A rejected file
adds no rows and does not block other files.
"""

import logging
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    expr,
    greatest,
    lit,
    regexp_replace,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.feed import FIELDS, TEXT_SCHEMA
from tillhouse.operators.balance import repartition_if_skewed
from tillhouse.operators.concurrency import side_by_side
from tillhouse.operators.first_row import first_row_per_key
from tillhouse.operators.id_sets import summarize_ids
from tillhouse.operators.joins import filter_new_records
from tillhouse.operators.numbering import (
    add_row_number,
    sort_into_partitions,
    add_exclusive_prefix_sum,
)
from tillhouse.quality.files import (
    BAD_VALUE,
    REFUSAL_REASONS,
    inspect_files,
    flag_files_with_invalid_values,
)
from tillhouse.quality.verdict import Verdict
from tillhouse.sources.csv import (
    list_files,
    parse_records,
    split_contents_into_records,
    read_records_from_paths,
)
from tillhouse.sources.inputs import STAGING, read_input
from tillhouse.sources.store import TableStore
from tillhouse.sources.workspace import (
    checkpoint,
    resolve_output_folder,
    checkpoint_to_parquet,
)

log = logging.getLogger(__name__)

STAGED_SCHEMA = f"file_id bigint, record_no bigint, row_id bigint, {TEXT_SCHEMA}"

# Tracks every processed file. Row ids for an accepted file start at `rows_before` + 1.
LEDGER = "delivered_files"
LEDGER_SCHEMA = (
    "file_id bigint, file_name string, status string, records bigint, ragged_records bigint, "
    "header_matches boolean, rows_before bigint, bad_record bigint, bad_column string, size bigint, modified timestamp"
)

# Content is stored only for files ingested from a table; other files remain at their source path.
REFUSED = "refused_files"
REFUSED_SCHEMA = "file_id bigint, file_name string, reason string, content string"

# Publish the ledger last so that a file is marked as processed only once its rows are readable.
_STAGING_TABLES = (STAGING, REFUSED, LEDGER)
_LOAD_PREFIX = "files-"

_RECORDS_PER_CHUNK = 2_000


def stage_contents(
    store: TableStore, files_df: DataFrame, strict: bool = False, above: int = 0
) -> DataFrame:
    """Stage the files in `files_df` (`file_id`, `file_name`, `content`) whose id has not been processed yet.

    New row ids are greater than `above`. Returns the ledger entries for all input files, new or already processed.
    """
    id_summary = summarize_ids(files_df, "file_id")
    if load_name := _begin_load(store, id_summary.digest, strict):
        new_files_df = repartition_if_skewed(files_df, "file_id")
        # New ids are usually higher than existing ones, so the anti-join and its shuffle of content can be skipped.
        finalized_df = _get_finalized_entries(store, strict).filter(
            col("file_id").between(id_summary.lowest, id_summary.highest)
        )
        if not finalized_df.isEmpty():
            new_files_df = filter_new_records(new_files_df, finalized_df, ["file_id"])
        _stage_records(
            store,
            load_name,
            new_files_df,
            split_contents_into_records(new_files_df),
            strict,
            above,
        )
    return get_latest_ledger_entries(store).join(files_df, "file_id", "left_semi")


def stage_paths(
    store: TableStore, paths: Sequence[str], strict: bool = False
) -> DataFrame:
    """Stage the files at `paths` whose path has not been processed yet, in natural sort order: a.csv, a (2).csv, ...

    A rejected file is reprocessed if it has changed. Returns the ledger entries for all files at `paths`.
    """
    listing_df = list_files(store.spark, paths)
    if load_name := _begin_load(
        store,
        summarize_ids(listing_df.select(xxhash64("*").alias("file")), "file").digest,
        strict,
    ):
        stem = regexp_replace(url_decode("file_name"), r"\.[^./]*\z", "")
        # Zero-pad each run of digits to a fixed width so that lexicographic order matches numeric order.
        sort_key = regexp_replace(
            regexp_replace(stem, r"(\d+)", "0" * 20 + "$1"), r"0*(\d{20})", "$1"
        )
        finalized_df = _get_finalized_entries(store, strict)
        pending_df = filter_new_records(
            listing_df,
            finalized_df.filter(~col("status").isin(*REFUSAL_REASONS)),
            ["file_name"],
        )
        numbered_df = add_row_number(
            filter_new_records(pending_df, finalized_df, listing_df.columns),
            [sort_key, "file_name"],
            "number",
        )
        max_file_id = _ledger(store).select(zeroifnull(F.max("file_id"))).scalar()
        files_df = checkpoint_to_parquet(
            numbered_df.withColumn("file_id", col("number") + max_file_id).drop(
                "number"
            )
        )
        metadata_df = files_df.withColumn("content", lit(None).cast("string"))
        _stage_records(
            store,
            load_name,
            metadata_df,
            read_records_from_paths(files_df, paths),
            strict,
        )
    return get_latest_ledger_entries(store, "file_name").join(
        listing_df, "file_name", "left_semi"
    )


def get_latest_ledger_entries(store: TableStore, key: str = "file_id") -> DataFrame:
    """Return the latest ledger entry for each processed file. Accepted files are never reprocessed."""
    sort_columns = {
        "is_refused": col("status").isin(*REFUSAL_REASONS),
        "age": bitwise_not("file_id"),
    }
    return first_row_per_key(
        _ledger(store).withColumns(sort_columns), [key], list(sort_columns)
    ).drop(*sort_columns)


def report_refusals(ledger_df: DataFrame, enforce: bool) -> Verdict:
    """Log each rejected file in `ledger_df`. Any rejection fails the check, which raises if `enforce` is set."""
    rejected_df = ledger_df.filter(col("status").isin(*REFUSAL_REASONS))
    verdict = Verdict.on(
        "CSV files",
        rejected_df.select(
            "file_id", "file_name", "status", "bad_record", "bad_column"
        ),
    )
    for file in () if verdict.passed else verdict.findings.toLocalIterator():
        error_location = (
            f" in {file.bad_column} of record {file.bad_record}"
            if file.bad_column
            else ""
        )
        log.warning(
            "refused %s: %s%s", unquote(file.file_name), file.status, error_location
        )
    if enforce:
        verdict.require()
    return verdict


def compact_ledger(store: TableStore) -> None:
    """Compact the ledger's small parts, since every subsequent load reads them."""
    store.compact(
        LEDGER,
        LEDGER_SCHEMA,
        _LOAD_PREFIX,
        lambda df: sort_into_partitions(df, ["file_id"]),
    )


def _ledger(store: TableStore) -> DataFrame:
    return store.read(LEDGER, LEDGER_SCHEMA)


def _get_finalized_entries(store: TableStore, strict: bool) -> DataFrame:
    """Return the entries that reprocessing would not change. A non-strict load retries strict-only rejections."""
    return (
        _ledger(store) if strict else _ledger(store).filter(col("status") != BAD_VALUE)
    )


def _begin_load(store: TableStore, digest: str, strict: bool) -> str | None:
    """Start the load for the files identified by `digest` and return its name, or None if it has already finished.

    Other interrupted staging loads are published if all their tables were committed, and abandoned otherwise.
    """
    load_name = _LOAD_PREFIX + digest + "-strict" * strict
    if store.is_finished(load_name):
        return None
    for unfinished_load in store.unfinished_loads():
        if unfinished_load.startswith(_LOAD_PREFIX) and unfinished_load != load_name:
            if all(
                store.is_committed(unfinished_load, table) for table in _STAGING_TABLES
            ):
                store.publish(unfinished_load, _STAGING_TABLES)
            else:
                store.abandon(unfinished_load)
    store.begin(load_name)
    return load_name


def _stage_records(
    store: TableStore,
    load_name: str,
    files_df: DataFrame,
    records_df: DataFrame,
    strict: bool,
    above: int = 0,
) -> None:
    """Validate, count and load each file's records. Assigning row ids sorts only the per-file counts."""
    accepted_rows = when(col("status") == "ok", col("records")).otherwise(0)
    if not store.is_committed(load_name, LEDGER):
        max_row_id_df = _ledger(store).select(
            greatest(F.max(col("rows_before") + accepted_rows), lit(above))
        )
        inspected_df = inspect_files(files_df, records_df)
        if strict:
            inspected_df = flag_files_with_invalid_values(inspected_df, records_df)
        inspected_df = checkpoint(
            inspected_df.withColumn("accepted_rows", accepted_rows)
        )
        offsets_df = add_exclusive_prefix_sum(
            inspected_df, ["file_id"], "accepted_rows", "rows_before"
        ).drop("accepted_rows")
        store.commit(
            load_name,
            LEDGER,
            offsets_df.withColumn(
                "rows_before", col("rows_before") + max_row_id_df.scalar()
            ),
        )
    ledger_df = store.read_part(load_name, LEDGER, LEDGER_SCHEMA)

    accepted_df = ledger_df.filter("status = 'ok'").select("file_id", "rows_before")
    numbered_df = (
        records_df.filter("record_no > 0")
        .join(accepted_df, "file_id")
        .selectExpr(
            "file_id",
            "bigint(record_no) AS record_no",
            "rows_before + record_no AS row_id",
            "text",
        )
    )
    if _has_dominant_file(ledger_df):
        numbered_df = numbered_df.repartition(
            "file_id", expr(f"record_no DIV {_RECORDS_PER_CHUNK}")
        )
    reasons_df = ledger_df.filter(col("status").isin(*REFUSAL_REASONS)).selectExpr(
        "file_id", "status AS reason"
    )
    rejected_df = files_df.join(reasons_df, "file_id").select(
        "file_id", "file_name", "reason", "content"
    )
    with side_by_side(store.spark) as submit:
        submit(store.commit, load_name, STAGING, parse_records(numbered_df))
        submit(store.commit, load_name, REFUSED, rejected_df)
    store.publish(load_name, _STAGING_TABLES)


def _has_dominant_file(ledger_df: DataFrame) -> bool:
    """Return whether a file exceeds both one chunk and one core's share of the records, causing a straggler task."""
    max_records, total_records = ledger_df.selectExpr(
        "nvl(max(records), 0)", "nvl(sum(records), 0)"
    ).first()
    return max_records > max(
        _RECORDS_PER_CHUNK,
        total_records / ledger_df.sparkSession.sparkContext.defaultParallelism,
    )


def csv_to_staging_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage `feed_files` and return the written table.

    Row ids are consecutive from 1, ordered by file id and then record position. A file with malformed quoting or a
    record with the wrong field count is written to `refused_files` with the reason, and adds no rows.
    """
    store = TableStore(spark, resolve_output_folder(spark, out_dir, "staging"))
    stage_contents(store, read_input(spark, data_dir, "feed_files"))
    return store.read(STAGING, STAGED_SCHEMA).select("row_id", "file_id", *FIELDS)

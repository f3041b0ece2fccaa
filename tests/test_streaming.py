"""Tests for streaming jobs with incremental, out-of-order input and interruptions during a micro-batch."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, connect_duckdb, collect_sorted_rows
from tests.failures import list_data_files, stopped_before
from tests.tables import (
    LOADABLE_RECORD,
    SCHEMAS,
    add_parquet_file,
    csv_text,
    delivered,
    make_df,
    write_tables,
)
from tests.traffic import measure_rows_read
from tillhouse.equivalent_sql import equivalent_sql
from tillhouse.plans.ids import SOURCE_ROWS, ids_in_use
from tillhouse.plans.load import WarehouseLoad
from tillhouse.plans.merge import import_tables
from tillhouse.plans.staging import LEDGER
from tillhouse.quality.constraints import check_warehouse
from tillhouse.quality.validation import RESOLVED_REJECTS
from tillhouse.quality.verdict import CheckFailedError
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import open_warehouse
from tillhouse.streaming.figures import (
    stream_daily_revenue,
    stream_first_seen_customers,
    stream_reject_monitor,
)
from tillhouse.streaming.loads import (
    stream_file_ingest,
    stream_strict_merge,
    stream_warehouse_load,
)
from tillhouse.streaming.runner import VersionedTable


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def deliver_in_halves(source_dir: str, table: str, target_dir: Path):
    """Write `table` to `target_dir` in two random halves, yielding the directory path after each."""
    rows = read_table_rows(source_dir, table)
    random.Random(1).shuffle(rows)
    write_tables(
        target_dir,
        **{
            name: read_table_rows(source_dir, name)
            for name in ("wh_products", "wh_lookups")
        },
    )
    for batch in (rows[::2], rows[1::2]):
        add_parquet_file(target_dir, table, batch)
        yield str(target_dir)


@pytest.mark.parametrize("step", ["_pending", "_finished"])
@pytest.mark.parametrize(
    "job", [stream_first_seen_customers, stream_daily_revenue, stream_reject_monitor]
)
def test_metrics_are_unaffected_by_arrival_order_or_interruptions(
    spark, awkward, tmp_path, job, step
):
    out_dir = str(tmp_path / "out")
    for data_dir in deliver_in_halves(awkward, "feed_batches", tmp_path / "in"):
        with stopped_before(step):
            job(spark, data_dir, out_dir)
        result_df = job(spark, data_dir, out_dir)
    assert_matches_sql(result_df, equivalent_sql(job.__name__), awkward)


def test_each_file_is_staged_exactly_once(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr("tillhouse.sources.store.PARTS_PER_TIER", 2)
    out_dir = str(tmp_path / "out")
    for data_dir, step in zip(
        deliver_in_halves(awkward, "feed_files", tmp_path / "in"),
        ["/staging", "_finished"],
    ):
        with stopped_before(step):
            stream_file_ingest(spark, data_dir, out_dir)
        staged_df = stream_file_ingest(spark, data_dir, out_dir)
    expected_sql = (
        f"SELECT * EXCLUDE (row_id) FROM ({equivalent_sql('stream_file_ingest')})"
    )
    assert_matches_sql(staged_df.drop("row_id"), expected_sql, awkward)
    assert collect_sorted_rows(staged_df, "row_id") == [
        (row_id,) for row_id in range(1, staged_df.count() + 1)
    ]
    assert staged_df.selectExpr(
        "file_id", "row_id - record_no"
    ).distinct().count() == len({*collect_sorted_rows(staged_df, "file_id")})
    assert len(TableStore(spark, out_dir).loads_of(LEDGER)) == 1


def test_each_sale_is_loaded_exactly_once_and_ids_are_stable(spark, awkward, tmp_path):
    out_dir = str(tmp_path / "out")
    customer_snapshots = []
    deliveries = deliver_in_halves(awkward, "feed_batches", tmp_path / "in")
    for data_dir, step in zip(deliveries, ["f_sales/load=", "/d_stores"]):
        with stopped_before(step):
            stream_warehouse_load(spark, data_dir, out_dir)
        sales_df = stream_warehouse_load(spark, data_dir, out_dir)
        customer_snapshots.append(
            set(collect_sorted_rows(open_warehouse(spark, out_dir)["customers"]))
        )
    assert_matches_sql(sales_df, equivalent_sql("stream_warehouse_load"), awkward)
    assert customer_snapshots[0] <= customer_snapshots[1]
    assert all(result.passed for result in check_warehouse(spark, out_dir))

    written_files = list_data_files(out_dir)
    stream_warehouse_load(spark, data_dir, out_dir)
    assert list_data_files(out_dir) == written_files


def test_micro_batch_is_read_once_and_not_copied(spark, tmp_path):
    row_count = 5_000
    add_parquet_file(tmp_path, "feed_batches", map(delivered, range(row_count)))
    # The audit reads back the written sales, which doubles the number of rows read.
    assert (
        row_count
        < measure_rows_read(spark, lambda: stream_warehouse_load(spark, str(tmp_path)))
        < 2.5 * row_count
    )


def test_streaming_load_matches_batch_load_for_edge_case_rows(
    spark, awkward, store, tmp_path
):
    # The blank and malformed rows are synthetic. The malformed row is later redelivered with corrected values.
    blank_row, malformed_row = delivered(
        -1, **dict.fromkeys(LOADABLE_RECORD)
    ), delivered(-2, sale_customer_id="#7")
    first_batch = [
        *read_table_rows(awkward, "feed_batches"),
        blank_row,
        blank_row,
        malformed_row,
    ]
    stream_store = TableStore(spark, str(tmp_path / "streamed"))
    for rows in (
        first_batch,
        [
            *first_batch[:5],
            delivered(-2, sale_customer_id=" 007", sale_date="05/07/1999"),
        ],
    ):
        add_parquet_file(tmp_path, "feed_batches", rows)
        stream_warehouse_load(spark, str(tmp_path), stream_store.root)
        WarehouseLoad(store, make_df(spark, "feed_rows", rows), redelivered=True).run()
    assert stream_store.table_names() == store.table_names() and store.holds(
        RESOLVED_REJECTS
    )
    for table in store.table_names():
        actual_df, expected_df = (
            spark.read.parquet(f"{table_store.root}/{table}").drop("load")
            for table_store in (stream_store, store)
        )
        assert (actual_df.dtypes, collect_sorted_rows(actual_df)) == (
            expected_df.dtypes,
            collect_sorted_rows(expected_df),
        ), table


def test_valid_files_are_merged_exactly_once_and_rejected_files_are_logged(
    spark, small, tmp_path, caplog
):
    files = read_table_rows(small, "feed_files")
    out_dir = str(tmp_path / "out")
    data_dir = write_tables(
        tmp_path,
        **{
            name: read_table_rows(small, name)
            for name in SCHEMAS
            if name.startswith("wh_")
        },
    )
    for batch, step in (
        (files[1::2], "/wh_stores"),
        (files[::2], "delivered_files/load="),
    ):
        add_parquet_file(tmp_path, "feed_files", batch)
        with stopped_before(step):
            stream_strict_merge(spark, data_dir, out_dir)
        sales_df = stream_strict_merge(spark, data_dir, out_dir)
    expected_sql = f"SELECT * EXCLUDE (source_row_id) FROM ({equivalent_sql('stream_strict_merge')})"
    assert_matches_sql(sales_df.drop("source_row_id"), expected_sql, small)
    assert sales_df.select("source_row_id").distinct().count() == sales_df.count() > 0

    with pytest.raises(CheckFailedError):
        stream_strict_merge(spark, data_dir, out_dir, enforce=True)
    rejected_files = connect_duckdb(small).sql(
        f"SELECT file_name FROM ({equivalent_sql('strict_csv_load')}) WHERE status != 'loaded'"
    )
    assert all(
        f"refused {name}" in caplog.text for (name,) in rejected_files.fetchall()
    )


def write_feed_file_and_sales(folder: Path, row_ids) -> str:
    """Write a synthetic feed file with one sale, and a warehouse sale for each of `row_ids`."""
    sales = [
        {"sales_fact_id": fact_id, "source_row_id": row_id}
        for fact_id, row_id in enumerate(row_ids)
    ]
    return write_tables(
        folder,
        feed_files=[(1, "till.csv", csv_text([LOADABLE_RECORD]))],
        wh_sales=sales,
    )


def test_merge_scans_existing_sales_only_to_copy_them_and_find_max_ids(spark, tmp_path):
    existing_count, appended_sales = 20_000, []
    data_dir = write_feed_file_and_sales(tmp_path, range(existing_count))
    rows_read = measure_rows_read(
        spark,
        lambda: appended_sales.extend(stream_strict_merge(spark, data_dir).collect()),
    )
    assert [sale.source_row_id for sale in appended_sales] == [existing_count]
    assert existing_count < rows_read < 2.5 * existing_count


@pytest.mark.parametrize(
    ("row_ids", "next_row_id"),
    [([], 1), ([None], 1), ([-9, None, -5, -5], -4), ([3, 2**62 + 1], 2**62 + 2)],
)
def test_merge_continues_from_max_existing_row_id_in_edge_cases(
    spark, tmp_path, row_ids, next_row_id
):
    sales_df = stream_strict_merge(spark, write_feed_file_and_sales(tmp_path, row_ids))
    assert collect_sorted_rows(sales_df, "source_row_id") == [(next_row_id,)]


def test_merge_resumes_on_imported_tables_without_row_id_high_water_mark(
    spark, store, tmp_path, monkeypatch
):
    def get_ids_without_source_rows(*args, **kwargs):
        return ids_in_use(*args, **kwargs).filter(f"table_name != '{SOURCE_ROWS}'")

    data_dir = write_feed_file_and_sales(tmp_path / "in", [7])
    monkeypatch.setattr("tillhouse.plans.merge.ids_in_use", get_ids_without_source_rows)
    import_tables(store, data_dir)
    assert collect_sorted_rows(
        stream_strict_merge(spark, data_dir, store.root), "source_row_id"
    ) == [(8,)]


def test_merge_rejects_output_folder_with_different_fact_table(spark, store, tmp_path):
    import_tables(store, write_feed_file_and_sales(tmp_path / "other", [8]), ["sales"])
    with pytest.raises(FileNotFoundError, match="wh_sales"):
        stream_strict_merge(
            spark, write_feed_file_and_sales(tmp_path / "in", [7]), store.root
        )


def test_versioned_table_reads_bounded_number_of_files_regardless_of_batch_count(
    spark, store
):
    table = VersionedTable(
        store, "totals", "key int, total int", ["key"], snapshot_every=4
    )
    expected = {}
    for version in range(32):
        upserts = {version % 5: version, 100 + version: 0}
        table.write(make_df(spark, table.schema, upserts.items()).coalesce(1), version)
        assert len(table.current().inputFiles()) <= 4
        expected |= upserts
    assert dict(collect_sorted_rows(table.current())) == expected
    assert dict(collect_sorted_rows(table.current(before=8)))[3] == 3


def test_streaming_load_compacts_warehouse_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillhouse.sources.store.PARTS_PER_TIER", 2)
    monkeypatch.setattr("tillhouse.plans.load.LARGE_TABLE", 0)
    store = TableStore(spark, str(tmp_path / "out"))
    for i in range(4):
        add_parquet_file(
            tmp_path,
            "feed_batches",
            [delivered(row_id, sale_seller_id=f"{row_id}") for row_id in (0, i)],
        )
        sales_df = stream_warehouse_load(spark, str(tmp_path), store.root)
    assert collect_sorted_rows(sales_df, "source_row_id", "source_seller_id") == [
        (i, i) for i in range(4)
    ]
    assert {len(store.loads_of(table)) for table in store.table_names()} == {1}


def test_invalid_value_fails_stream_in_strict_mode_but_not_in_lenient_mode(
    spark, tmp_path
):
    add_parquet_file(
        tmp_path, "feed_batches", [delivered(1), delivered(2, sale_quantity="two")]
    )
    out_dir = str(tmp_path / "out")
    with pytest.raises(Exception, match=f"{CheckFailedError.__name__}: strict load"):
        stream_warehouse_load(spark, str(tmp_path), out_dir, strict=True)
    assert not list_data_files(out_dir)
    assert collect_sorted_rows(
        stream_warehouse_load(spark, str(tmp_path), out_dir), "source_row_id"
    ) == [(1,)]


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, feed_batches=[delivered(5)])
    store = TableStore(spark, str(tmp_path / "out"))

    def await_batches(count: int) -> None:
        deadline = time.monotonic() + 120
        while len(store.files.names_in(f"{store.root}/_finished")) < count:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_first_seen_customers,
            spark,
            data_dir,
            store.root,
            every="200 milliseconds",
        )
        try:
            await_batches(1)
            add_parquet_file(tmp_path / "later", "feed_batches", [delivered(3)])
            next(tmp_path.glob("later/*/*")).rename(
                tmp_path / "feed_batches.parquet/later.parquet"
            )
            await_batches(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(future.result(), "first_row_id", "last_row_id") == [
        (3, 5)
    ]

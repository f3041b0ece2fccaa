"""Tests for loading CSV files into the staging table. The malformed files are synthetic test data."""

import gzip
import os
import random
from itertools import product
from pathlib import Path

import pytest

from tests.awkward import MISSING, TEXTS
from tests.compare import assert_same_rows, connect_duckdb, collect_sorted_rows
from tests.failures import list_data_files, stopped_before
from tests.sessions import new_session_with_conf
from tests.tables import LOADABLE_RECORD, csv_text, make_df
from tests.traffic import measure_shuffle_bytes
from tillhouse.equivalent_sql import equivalent_sql
from tillhouse.feed import FIELDS
from tillhouse.plans.csv_load import load_csv_files
from tillhouse.plans.staging import (
    REFUSED,
    REFUSED_SCHEMA,
    STAGED_SCHEMA,
    stage_contents,
    stage_paths,
)
from tillhouse.quality.verdict import CheckFailedError
from tillhouse.sources.files import FileSystemClient
from tillhouse.sources.inputs import STAGING
from tillhouse.sources.store import TableStore

EDGE_CASE_TEXTS = [
    *MISSING,
    *TEXTS,
    *'",\n\r#\x00\ufeff\uffff\u2028',
    '""',
    "a\rb",
    '\\"',
]


def staged_rows(store: TableStore, *columns: str) -> list[tuple]:
    return collect_sorted_rows(store.read(STAGING, STAGED_SCHEMA), *columns)


def make_feed_csv(*ids: str) -> str:
    return csv_text([LOADABLE_RECORD | {"id": record_id} for record_id in ids])


def write_feed_files(folder: Path, files: dict[str, str]) -> list[str]:
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(
            gzip.compress(content.encode())
            if name.endswith(".gz")
            else content.encode()
        )
    return [str(folder)]


@pytest.fixture
def small_blocks(spark, tmp_path, monkeypatch) -> TableStore:
    monkeypatch.setattr("tillhouse.sources.csv._BLOCK_LINES", 7)
    return TableStore(
        new_session_with_conf(spark, {"spark.sql.files.maxPartitionBytes": "1500"}),
        str(tmp_path / "store"),
    )


@pytest.mark.parametrize("source", ["table", "compressed files", "blocks"])
def test_csv_round_trip_preserves_edge_case_text(small_blocks, tmp_path, source):
    rng = random.Random(1)
    records = [
        {field: rng.choice(EDGE_CASE_TEXTS) for field in FIELDS} for _ in range(30)
    ]
    records += [dict.fromkeys(FIELDS, text) for text in EDGE_CASE_TEXTS]
    records.append(
        LOADABLE_RECORD | {"product_description": 'a "long", long\nline ' * 500}
    )
    files = {
        "a.csv": csv_text(records),
        "b.csv": csv_text(records, "\r\n").removesuffix("\r\n"),
    }
    if source == "table":
        file_rows = [(file_id, *file) for file_id, file in enumerate(files.items())]
        stage_contents(
            small_blocks, make_df(small_blocks.spark, "feed_files", file_rows)
        )
    else:
        suffix = ".gz" if source == "compressed files" else ""
        stage_paths(
            small_blocks,
            write_feed_files(
                tmp_path / "in", {name + suffix: text for name, text in files.items()}
            ),
        )
    expected = [
        (row_id, *record.values()) for row_id, record in enumerate(records * 2, 1)
    ]
    assert staged_rows(small_blocks, "row_id", *FIELDS) == expected


@pytest.mark.parametrize(
    ("block_bytes", "suffix"), [(331, ""), (2**27, ""), (331, ".gz")]
)
def test_malformed_files_yield_same_rows_and_rejections_from_disk_and_table(
    spark, tmp_path, block_bytes, suffix
):
    rng = random.Random(2)
    file_endings = ["", "\r", "\n", "\r\n", "\r\r", "\r\r\n", "\n\r"]
    contents = ["\ufeff", "\n\r", "\r"]
    for line_ending, last_field, file_ending in product(
        ["\n", "\r\n"], ["x", '"y"', '"\r\n\r"'], file_endings
    ):
        base_csv = (
            csv_text([LOADABLE_RECORD] * 2, line_ending).removesuffix(line_ending)
            + last_field
            + file_ending
        )
        offset = rng.choice([0, rng.randrange(len(base_csv))])
        contents += (
            base_csv,
            base_csv[:offset]
            + rng.choice(['"', '""', "\r", "\n", ",", "\ufeff"])
            + base_csv[offset:],
        )
    session = new_session_with_conf(
        spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}
    )
    disk_store = TableStore(session, str(tmp_path / "disk"))
    table_store = TableStore(spark, str(tmp_path / "table"))
    files = [
        (file_id, f"{file_id}.csv{suffix}", content)
        for file_id, content in enumerate(contents, 1)
    ]
    ledgers = (
        stage_paths(
            disk_store,
            write_feed_files(tmp_path / "in", dict(file[1:] for file in files)),
        ),
        stage_contents(table_store, make_df(spark, "feed_files", files)),
    )
    assert_same_rows(
        *(
            collect_sorted_rows(
                ledger_df, "file_id", "status", "records", "header_matches"
            )
            for ledger_df in ledgers
        )
    )
    assert staged_rows(disk_store) == staged_rows(table_store)
    assert ("x\r",) in staged_rows(disk_store, FIELDS[-1])


def test_files_on_disk_are_validated_like_files_in_a_table(
    small_blocks, awkward, tmp_path
):
    files = (
        connect_duckdb(awkward)
        .sql("SELECT format('{}.csv', file_id + 1000), content FROM feed_files")
        .fetchall()
    )
    stage_paths(small_blocks, write_feed_files(tmp_path / "in", dict(files)))
    accepted = connect_duckdb(awkward).sql(
        f"SELECT * EXCLUDE (file_id) FROM ({equivalent_sql('csv_to_staging_load')})"
    )
    assert_same_rows(staged_rows(small_blocks, "row_id", *FIELDS), accepted.fetchall())
    statuses_sql = f"SELECT status FROM ({equivalent_sql('csv_file_audit')}) WHERE status NOT IN ('ok', 'empty')"
    reasons = collect_sorted_rows(small_blocks.read(REFUSED, REFUSED_SCHEMA), "reason")
    assert_same_rows(reasons, connect_duckdb(awkward).sql(statuses_sql).fetchall())


def test_lines_are_numbered_without_shuffling_their_text(spark, tmp_path):
    rng = random.Random(3)
    ids = [rng.randbytes(500).hex() for _ in range(1500)]
    conf = {
        "spark.sql.files.maxPartitionBytes": "300k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    # Give a few records enough lines to cross an Arrow batch boundary.
    ids[::400] = ['a "quoted"\nline ' * 50] * 4
    store = TableStore(new_session_with_conf(spark, conf), str(tmp_path / "store"))
    paths = write_feed_files(tmp_path / "in", {"a.csv": make_feed_csv(*ids)})
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: stage_paths(store, paths))
        < sum(map(len, ids)) / 10
    )
    assert staged_rows(store, "row_id", "id") == list(enumerate(ids, 1))


def test_rejects_non_utf8_file(store, tmp_path):
    paths = write_feed_files(tmp_path / "in", {"a.csv": make_feed_csv("ёж")})
    (tmp_path / "in" / "b.csv").write_bytes(
        make_feed_csv("plain", "ёж").encode("cp1251")
    )
    stage_paths(store, paths)
    assert staged_rows(store, "id") == [("ёж",)]
    assert collect_sorted_rows(
        store.read(REFUSED, REFUSED_SCHEMA), "file_id", "reason"
    ) == [(2, "bad_encoding")]


def test_loads_files_in_natural_order_and_appends_late_arrivals(store, tmp_path):
    names = [
        "till.csv",
        "till (1).csv",
        "till (2).csv.gz",
        "till (10).csv",
        "касса.csv",
    ]
    paths = write_feed_files(
        tmp_path / "in", {name: make_feed_csv(name) for name in reversed(names)}
    )
    stage_paths(store, paths)
    write_feed_files(tmp_path / "in", {"a late one.csv": make_feed_csv("late")})
    stage_paths(store, paths)
    written_files = list_data_files(store.root)
    stage_paths(store, paths)
    assert staged_rows(store, "row_id", "id") == list(enumerate([*names, "late"], 1))
    assert list_data_files(store.root) == written_files


def test_does_not_reread_already_staged_files(store, tmp_path):
    stage_paths(
        store, write_feed_files(tmp_path / "in", {"old.csv.gz": make_feed_csv("old")})
    )
    (tmp_path / "in" / "old.csv.gz").write_bytes(b"reading this would fail")
    os.utime(tmp_path / "in" / "old.csv.gz", (1, 1))
    stage_paths(
        store, write_feed_files(tmp_path / "in", {"new.csv": make_feed_csv("new")})
    )
    assert staged_rows(store, "row_id", "id") == [(1, "old"), (2, "new")]


def test_staging_fails_when_jvm_locale_could_omit_files_from_listing(
    store, tmp_path, monkeypatch
):
    monkeypatch.setattr(FileSystemClient, "sees_all_names", lambda self: False)
    with pytest.raises(RuntimeError, match="UTF-8 locale"):
        stage_paths(
            store, write_feed_files(tmp_path / "in", {"касса.csv": make_feed_csv("1")})
        )


def test_large_file_is_parsed_in_parallel_and_preserves_row_order(cluster, tmp_path):
    store = TableStore(cluster, str(tmp_path))
    ids = list(map(str, range(9_000)))
    stage_contents(
        store, make_df(cluster, "feed_files", [(1, "large", make_feed_csv(*ids))])
    )
    assert staged_rows(store, "row_id", "id") == list(enumerate(ids, 1))
    assert len(list_data_files(store.root, "staging/*")) > 2


def test_rejected_file_is_quarantined_with_reason_and_consumes_no_row_ids(spark, store):
    ragged_csv = make_feed_csv("lost") + "1,2\n"
    truncated_csv = make_feed_csv("lost") + '"no end'
    files = [
        (1, "a", make_feed_csv("a")),
        (2, "b", ragged_csv),
        (3, "c", truncated_csv),
        (4, "d", make_feed_csv("d")),
    ]
    stage_contents(store, make_df(spark, "feed_files", files))
    assert staged_rows(store, "row_id", "file_id", "id") == [(1, 1, "a"), (2, 4, "d")]
    expected_rejects = [
        (2, "b", "ragged", ragged_csv),
        (3, "c", "broken_quoting", truncated_csv),
    ]
    assert collect_sorted_rows(store.read(REFUSED, REFUSED_SCHEMA)) == expected_rejects


@pytest.mark.parametrize("files_before_the_stop", [1, 2])
@pytest.mark.parametrize("step", ["/staging", "delivered_files/load=", "_finished"])
def test_staging_resumes_after_interruption_even_if_new_files_arrived(
    spark, store, step, files_before_the_stop
):
    files = [(1, "a", make_feed_csv("a", "b")), (2, "b", make_feed_csv("c"))]
    with stopped_before(step):
        stage_contents(
            store, make_df(spark, "feed_files", files[:files_before_the_stop])
        )
    stage_contents(store, make_df(spark, "feed_files", files))
    assert staged_rows(store, "row_id", "id") == [(1, "a"), (2, "b"), (3, "c")]


def test_interrupted_warehouse_load_completes_before_new_files_are_staged(
    store, tmp_path
):
    with stopped_before("/f_sales"):
        load_csv_files(
            store, write_feed_files(tmp_path / "in", {"b.csv": make_feed_csv("1", "2")})
        )
    warehouse = load_csv_files(
        store, write_feed_files(tmp_path / "in", {"a.csv": make_feed_csv("3")})
    )
    assert collect_sorted_rows(
        warehouse["sales"], "sales_fact_id", "source_row_id"
    ) == [(1, 1), (2, 2), (3, 3)]


def test_strict_load_fails_until_rejected_files_are_corrected(store, tmp_path):
    invalid_csv = csv_text(
        [
            LOADABLE_RECORD,
            LOADABLE_RECORD | {"product_weight": "heavy", "customer_age": "old"},
        ]
    )
    paths = write_feed_files(
        tmp_path / "in",
        {
            "a.csv": make_feed_csv("a"),
            "b.csv": make_feed_csv("lost") + "1,2\n",
            "c.csv": invalid_csv,
        },
    )
    for _ in range(2):
        with pytest.raises(
            CheckFailedError, match="'bad_record': 2, 'bad_column': 'customer_age'"
        ) as exc_info:
            load_csv_files(store, paths, strict=True)
        assert "b.csv', 'status': 'ragged'" in str(exc_info.value)
        assert staged_rows(store, "id") == [("a",)]
    corrected_paths = write_feed_files(
        tmp_path / "in", {"b.csv": make_feed_csv("b"), "c.csv": make_feed_csv("c")}
    )
    assert collect_sorted_rows(
        load_csv_files(store, corrected_paths, strict=True)["sales"], "source_row_id"
    ) == [(1,), (2,), (3,)]
    assert staged_rows(store, "row_id", "id") == [(1, "a"), (2, "b"), (3, "c")]


def test_file_rejected_in_strict_mode_does_not_block_others_and_loads_in_lenient_mode(
    spark, store
):
    files = [
        (1, "a", csv_text([LOADABLE_RECORD | {"id": "a", "customer_age": "old"}])),
        (2, "b", make_feed_csv("b")),
    ]
    runs = [
        (files[:1], True, ["bad_value"]),
        (files[1:], True, ["ok"]),
        (files, False, ["ok", "ok"]),
    ]
    for input_files, strict, expected_statuses in runs:
        ledger_df = stage_contents(
            store, make_df(spark, "feed_files", input_files), strict
        )
        assert [
            status for (status,) in collect_sorted_rows(ledger_df, "status")
        ] == expected_statuses
    assert staged_rows(store, "row_id", "id") == [(1, "b"), (2, "a")]

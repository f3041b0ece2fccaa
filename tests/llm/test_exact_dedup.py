"""Tests for exact deduplication: parity with a reference group-by, restarts and hash collisions."""

import json
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    add_documents,
    assert_columns_preserved,
    assert_matches_equivalent_sql,
    digest,
    documents,
    with_clashing_columns,
)
from tillhouse.llm.exact_dedup import DedupStream, drop_exact_duplicates
from tillhouse.llm.queries import exact_duplicates

LONG = "long text " * 100_000
ROWS = list(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            "a b",
            "a\tb",
            "a \r\n b",
            " a b",
            "A b",
            "a\xa0b",
            LONG,
            LONG,
            LONG + ".",
        ]
    )
)


def expected(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, min(ids), len(ids), doc_id == min(ids), digest(text))
        for text, ids in groups.items()
        for doc_id in ids
    ]


def test_sample_matches_equivalent_sql(spark, small):
    assert_matches_equivalent_sql(spark, exact_duplicates, small, "documents")


def test_new_files_are_deduplicated_against_persisted_state_keeping_smallest_id(
    cluster, tmp_path
):
    state_dir = tmp_path / "state"
    new_rows = [(-1, "a  b"), (100, None), (101, "new")]
    first_run = exact_duplicates(cluster, add_documents(tmp_path, ROWS), str(state_dir))
    assert_same_rows(collect_sorted_rows(first_run), expected(ROWS))
    second_run = exact_duplicates(
        cluster, add_documents(tmp_path, new_rows), str(state_dir)
    )
    assert_same_rows(collect_sorted_rows(second_run), expected(ROWS + new_rows))

    offset_metadata = json.loads(
        (state_dir / "digests/offsets/1").read_text().splitlines()[1]
    )
    assert (
        "RocksDB"
        in offset_metadata["conf"]["spark.sql.streaming.stateStore.providerClass"]
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(second_run))


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path):
    path = f"{add_documents(tmp_path, ROWS)}/documents.parquet"
    result = DedupStream(
        spark, path, str(tmp_path / "state"), digest=lambda text: length(text) % 2
    ).update()
    actual = collect_sorted_rows(result, "doc_id", "keep_id", "group_size", "kept")
    assert_same_rows(actual, [row[:4] for row in expected(ROWS)])


def test_raises_when_processed_file_is_removed(spark, tmp_path):
    state_dir = str(tmp_path / "state")
    exact_duplicates(spark, add_documents(tmp_path, [(1, "same")]), state_dir)
    add_documents(tmp_path, [(2, "same")])
    (tmp_path / "documents.parquet/part 0.parquet").rename(
        tmp_path / "elsewhere.parquet"
    )
    with pytest.raises(Exception, match="changed or removed"):
        exact_duplicates(spark, str(tmp_path), state_dir)


def test_removes_duplicates_preferring_non_null_ids(spark):
    rows = [
        (2, "x"),
        (2, "x"),
        (None, "x"),
        (None, "y"),
        (None, "y"),
        (3, None),
        (4, ""),
        (2, "z"),
    ]
    deduped_df = drop_exact_duplicates(with_clashing_columns(documents(spark, rows)))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "y"),
        (2, "x"),
        (2, "z"),
        (3, None),
    ]
    assert_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert exact_duplicates(spark, add_documents(tmp_path, [])).count() == 0
    assert drop_exact_duplicates(documents(spark, [])).count() == 0

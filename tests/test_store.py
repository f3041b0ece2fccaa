"""Tests for committing and publishing table partitions."""

from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from tests.compare import collect_sorted_rows
from tests.failures import list_data_files, stopped_before
from tillhouse.sources.store import PARTS_PER_TIER, UnfinishedLoadError
from tillhouse.sources.workspace import (
    ScratchSpace,
    resolve_output_folder,
    settings,
    get_shared_folder,
    write_table,
)

SCHEMA = "id bigint"


def test_partition_is_visible_to_readers_only_after_publish(spark, store):
    store.begin("first")
    store.commit("first", "numbers", spark.range(2))
    assert collect_sorted_rows(store.read("numbers", SCHEMA)) == []
    assert collect_sorted_rows(store.read_part("first", "numbers", SCHEMA)) == [
        (0,),
        (1,),
    ]
    store.publish("first", ["numbers"])
    assert collect_sorted_rows(store.read("numbers", SCHEMA)) == [(0,), (1,)]
    assert collect_sorted_rows(spark.read.parquet(f"{store.root}/numbers")) == [
        (0, "first"),
        (1, "first"),
    ]


def test_failed_write_commits_nothing(spark, store):
    store.begin("first")
    with pytest.raises(Exception, match="half way"):
        store.commit(
            "first",
            "numbers",
            spark.range(8).selectExpr("if(id < 7, id, raise_error('half way')) AS id"),
        )
    assert not store.is_committed("first", "numbers")


def test_append_is_idempotent_per_load(spark, store):
    for load_name, first_id in (("first", 0), ("first", 5), ("second", 7)):
        store.append(load_name, "numbers", spark.range(first_id, first_id + 1))
    assert collect_sorted_rows(store.read("numbers", SCHEMA)) == [(0,), (7,)]
    assert collect_sorted_rows(store.read("numbers", SCHEMA, without_load="first")) == [
        (7,)
    ]
    assert (store.table_names(), store.loads_of("numbers")) == (
        ["numbers"],
        ["first", "second"],
    )


def test_unfinished_load_blocks_other_loads_until_abandoned(spark, store):
    store.begin("first")
    store.commit("first", "numbers", spark.range(1))
    with pytest.raises(UnfinishedLoadError, match="first"):
        store.begin("second")
    store.abandon("first")
    store.append("second", "numbers", spark.range(3, 4))
    assert collect_sorted_rows(store.read("numbers", SCHEMA)) == [(3,)]


def test_partially_published_load_can_be_completed_but_not_abandoned(spark, store):
    store.begin("first")
    for table in ("parents", "children"):
        store.commit("first", table, spark.range(1))
    with stopped_before("children/load="):
        store.publish("first", ["parents", "children"])
    with pytest.raises(UnfinishedLoadError):
        store.abandon("first")
    store.publish("first", ["parents", "children"])
    assert store.is_finished("first")


def test_compaction_bounds_partition_count_and_preserves_rows_even_if_interrupted(
    spark, store
):
    store.append("other", "numbers", spark.range(-1, 0))
    for i in range(40):
        store.append(f"small-{i}", "numbers", spark.range(i, i + 1, numPartitions=1))
        if i == PARTS_PER_TIER - 1:
            with stopped_before("_replaced/"):
                store.compact("numbers", SCHEMA, "small-", lambda df: df.coalesce(1))
            assert store.read("numbers", SCHEMA).count() == i + 2
        store.compact("numbers", SCHEMA, "small-", lambda df: df.coalesce(1))
        assert len(store.loads_of("numbers")) < 2 * PARTS_PER_TIER
    assert "other" in store.loads_of("numbers")
    assert collect_sorted_rows(spark.read.parquet(f"{store.root}/numbers"), "id") == [
        (i,) for i in range(-1, 40)
    ]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchSpace(spark) as scratch:
        assert scratch.table(spark.range(3), path := scratch.path()).count() == 3
    assert not list_data_files(path)


def test_settings_are_restored_when_last_overlapping_context_exits(spark):
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(settings(spark, {"tillhouse.example": "on"}))
    for stack, expected in ((first, "on"), (second, None)):
        stack.close()
        assert spark.conf.get("tillhouse.example", None) == expected


def test_rejects_path_traversal_in_load_name(store):
    with pytest.raises(ValueError, match="name"):
        store.begin("../elsewhere")


def test_existing_folder_is_never_overwritten(spark, tmp_path):
    write_table(spark.range(1), str(tmp_path / "table"))
    with pytest.raises(Exception, match="already exists"):
        write_table(spark.range(2), str(tmp_path / "table"))


def test_output_defaults_to_shared_folder(spark):
    assert resolve_output_folder(spark, None, "result").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_must_be_configured_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))

"""Scalability tests: jobs must prune their scans and split skewed keys across tasks."""

import re
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, spark_partition_id

from tests.compare import get_physical_plan, collect_sorted_rows
from tests.sessions import SCALED_DOWN_CONF, new_session_with_conf
from tests.traffic import measure_shuffle_bytes
from tillhouse.model import DIMENSIONS, SALES
from tillhouse.operators.balance import repartition_if_skewed, find_partition_keys
from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.majorities import compute_majority_counts
from tillhouse.plans.build import fact_sales
from tillhouse.plans.load import WarehouseLoad
from tillhouse.plans.maintenance import fact_partitioned_rewrite
from tillhouse.profiling.dependencies import column_dependencies
from tillhouse.reports.customers import sales_by_customer
from tillhouse.reports.products import (
    sales_by_product,
    sales_outside_product_life,
    top_products_per_category,
)
from tillhouse.reports.rollups import sales_by_category_country
from tillhouse.reports.trends import sales_by_date_range
from tillhouse.reports.wide import denormalize_sales
from tillhouse.sources.inputs import read_staging
from tillhouse.sources.store import TableStore


@pytest.fixture(scope="module")
def scaled_down(spark):
    return new_session_with_conf(spark, SCALED_DOWN_CONF)


def get_skew_join_keys(df) -> set[str]:
    """Execute `df` and return the keys of the joins whose skewed partitions were split by AQE."""
    df.toArrow()
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", get_physical_plan(df)))


def test_join_aggregate_splits_skewed_key(scaled_down):
    df = scaled_down.range(100_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    agg_df = df.groupBy("key").agg(F.min("id").alias("first"))
    assert get_skew_join_keys(df.join(agg_df, "key")) == set()
    assert get_skew_join_keys(join_aggregate(df, agg_df, ["key"])) == {"key"}


def test_fact_load_uses_skew_join_for_walk_in_customer(scaled_down, large, tmp_path):
    store = TableStore(scaled_down, str(tmp_path))
    load = WarehouseLoad(store, read_staging(scaled_down, large))
    load.commit(DIMENSIONS)
    skew_keys_by_table = {}
    with patch.object(
        store,
        "commit",
        lambda _, table, rows: skew_keys_by_table.update(
            {table: get_skew_join_keys(rows)}
        ),
    ):
        load.commit()
    assert "source_customer_id" in skew_keys_by_table[SALES.name]


def test_denormalization_uses_skew_join_for_walk_in_customer(scaled_down, large):
    assert "customer_id" in get_skew_join_keys(denormalize_sales(scaled_down, large))


def test_joining_small_dimensions_does_not_shuffle_fact_table(spark, small):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        denormalize_sales(spark, small)
    )


def test_best_seller_uses_skew_join_despite_aggregation_by_product(scaled_down, large):
    assert "product_id" in get_skew_join_keys(
        sales_outside_product_life(scaled_down, large)
    )


@pytest.mark.parametrize(
    ("row_group_size", "is_shuffled"), [(100_000, True), (1_000, False)]
)
def test_repartitions_only_unsplittable_files(
    spark, tmp_path, row_group_size, is_shuffled
):
    pq.write_table(
        pa.table({"id": range(100_000)}),
        tmp_path / "ids.parquet",
        row_group_size=row_group_size,
    )
    session = new_session_with_conf(spark, {"spark.sql.files.maxPartitionBytes": "50k"})
    balanced_df = repartition_if_skewed(
        session.read.parquet(str(tmp_path / "ids.parquet")), "id"
    )
    assert ("Exchange" in get_physical_plan(balanced_df), balanced_df.count()) == (
        is_shuffled,
        100_000,
    )


@pytest.mark.parametrize(
    ("job", "folder"), [(fact_sales, "f_sales"), (fact_partitioned_rewrite, "")]
)
def test_fact_table_layout_lets_filters_skip_most_row_groups(
    spark, large, tmp_path, job, folder
):
    job(
        new_session_with_conf(spark, {"parquet.block.row.count.limit": "16"}),
        large,
        str(tmp_path / "out"),
    )
    files = list(map(pq.ParquetFile, (tmp_path / "out" / folder).rglob("*.parquet")))
    row_groups = [
        file.metadata.row_group(i) for file in files for i in range(file.num_row_groups)
    ]
    for column in ("date_id", "customer_id", "product_id"):
        filter_values = np.concatenate(
            [file.read([column])[column].drop_null() for file in files]
        )[::50]
        column_stats = (
            row_group.column(SALES.columns.index(column)).statistics
            for row_group in row_groups
        )
        is_scanned = [
            (stats.min <= filter_values) & (filter_values <= stats.max)
            for stats in column_stats
            if stats.has_min_max
        ]
        assert np.mean(is_scanned) < 0.35, column


@pytest.mark.parametrize(
    ("job", "column"),
    [(sales_by_customer, "customer_id"), (sales_by_product, "product_id")],
)
def test_member_filter_is_pushed_down_to_fact_scan(
    scaled_down, small, monkeypatch, job, column
):
    filtered_df = job(scaled_down, small, [1, 4, -9])
    assert re.search(
        rf"wh_sales.*PushedFilters: \[In\({column},", get_physical_plan(filtered_df)
    )
    assert len(collect_sorted_rows(filtered_df)) >= 2 and set(
        collect_sorted_rows(filtered_df)
    ) < set(collect_sorted_rows(job(scaled_down, small)))
    assert job(scaled_down, small, []).count() == 0
    monkeypatch.setattr("tillhouse.reports.star._IDS_IN_A_FILTER", 1)
    assert collect_sorted_rows(
        job(scaled_down, small, [4, 1, 1])
    ) == collect_sorted_rows(filtered_df)


def test_feed_scans_prune_unused_columns(scaled_down, small):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(sales_by_category_country(scaled_down, small)),
    )
    assert sorted(len(schema.split(",")) for schema in read_schemas) == [3, 8]


def test_column_dependencies_shuffle_less_than_input_text_size(spark, large):
    (text_bytes,) = (
        read_staging(spark, large)
        .drop("row_id")
        .selectExpr("sum(octet_length(concat_ws('', *)))")
        .first()
    )
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: column_dependencies(spark, large).collect()
        )
        < text_bytes
    )


def test_majority_counts_shuffle_size_does_not_grow_with_split_count(
    spark, monkeypatch
):
    labels = [f"label_{i}" for i in range(10)]
    label_exprs = (
        f"string(pmod(xxhash64(id, '{label}'), 16)) AS {label}" for label in labels
    )
    df = spark.range(400_000, numPartitions=8).selectExpr(
        "id", "string(pmod(xxhash64(id), 20000)) AS key", *label_exprs
    )

    def measure_majority_shuffle(num_splits: int) -> int:
        monkeypatch.setattr(
            "tillhouse.operators.majorities._MERGED_COUNTS", 400_000 // num_splits
        )
        return measure_shuffle_bytes(
            spark, lambda: compute_majority_counts(df, {"key": labels}, "id").collect()
        )

    assert measure_majority_shuffle(num_splits=10) < 1.2 * measure_majority_shuffle(
        num_splits=1
    )


def test_majority_counts_aggregate_before_shuffle(spark):
    row_count = 400_000
    labels = [f"label_{i}" for i in range(10)]
    label_exprs = (
        f"string(pmod(xxhash64(id, '{label}'), 16)) AS {label}" for label in labels
    )
    df = spark.range(row_count, numPartitions=8).selectExpr("id", *label_exprs)
    tables_before = spark.catalog.listTables()
    # Each row holds five incompressible bytes of random labels, so shuffling the rows would exceed this limit.
    assert (
        0
        < measure_shuffle_bytes(
            spark,
            lambda: compute_majority_counts(df, {labels[0]: labels}, "id").collect(),
        )
        < row_count
    )
    assert spark.catalog.listTables() == tables_before


@pytest.mark.parametrize("partitions", [1, 6, 50])
def test_partition_keys_hash_to_distinct_partitions(spark, partitions):
    keys_df = spark.range(1).select(
        explode(lit(find_partition_keys(spark, partitions))).alias("key")
    )
    partition_ids_df = keys_df.repartition(partitions, "key").select(
        spark_partition_id()
    )
    assert sorted(
        partition_id for (partition_id,) in partition_ids_df.collect()
    ) == list(range(partitions))


def test_date_range_is_pushed_down_to_fact_scan(scaled_down, small):
    assert "GreaterThanOrEqual(date_id," in get_physical_plan(
        sales_by_date_range(scaled_down, small)
    )


def test_top_products_applies_window_group_limit_before_shuffle(scaled_down, small):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        get_physical_plan(top_products_per_category(scaled_down, small)),
    )

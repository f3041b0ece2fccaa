"""Invariants of the repairs, the rollback and the published catalog. All rows are synthetic test data."""

import pytest

from tests.compare import connect_duckdb, collect_sorted_rows
from tests.failures import list_data_files, stopped_before
from tests.tables import delivered, write_tables
from tillhouse.model import ENTITIES, id_column, match_columns
from tillhouse.plans.load import WarehouseLoad
from tillhouse.plans.repair import broken_reference_repair, warehouse_repair
from tillhouse.plans.rollback import delivery_rollback
from tillhouse.quality.constraints import FOREIGN_KEYS, check_warehouse
from tillhouse.reports.catalog import catalog_publish
from tillhouse.reports.lookup import member_sales_lookup
from tillhouse.reports.wide import sales_with_natural_keys
from tillhouse.sources.inputs import read_input
from tillhouse.sources.warehouse import open_warehouse


def test_reference_repair_satisfies_foreign_keys_and_keeps_or_quarantines_every_sale(
    spark, awkward, tmp_path
):
    with stopped_before("/wh_sales"):
        broken_reference_repair(spark, awkward, str(tmp_path))
    broken_reference_repair(spark, awkward, str(tmp_path))
    repaired = open_warehouse(spark, str(tmp_path))
    assert FOREIGN_KEYS.verdict(repaired).passed
    removed_df = spark.read.parquet(f"{tmp_path}/removed_wh_sales").filter(
        "reason LIKE 'broken %_id'"
    )
    all_sales_df = repaired["sales"].union(removed_df.drop("reason", "load"))
    assert collect_sorted_rows(all_sales_df) == collect_sorted_rows(
        open_warehouse(spark, awkward)["sales"]
    )
    assert broken_reference_repair(spark, str(tmp_path)).count() == 0


def test_warehouse_repair_passes_all_checks_and_is_idempotent(spark, awkward, tmp_path):
    retained_df = warehouse_repair(spark, awkward, str(tmp_path)).filter(
        "stored_id = kept_id"
    )
    assert all(result.passed for result in check_warehouse(spark, str(tmp_path)))
    rerun_rows = collect_sorted_rows(
        warehouse_repair(spark, str(tmp_path)), "table_name", "stored_id", "outcome"
    )
    assert {outcome for _, _, outcome in rerun_rows} == {"unchanged"}
    # The only rows added by the repair are default dimension members.
    differing_keys = {row[:2] for row in rerun_rows} ^ set(
        collect_sorted_rows(retained_df, "table_name", "stored_id")
    )
    assert {table for table, _ in differing_keys} == {"wh_lookups"}


def test_repair_cascades_from_lookups_to_dependent_tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        wh_lookups=[
            (1, "country", "Northland"),
            (2, "country", "Northland"),
            (3, "country", None),
        ],
        wh_cities=[(1, "Ashby", None, 2), (2, "Ashby", "", 1), (3, "Elmton", "", 3)],
        wh_stores=[
            {"store_id": 1, "store_key": "a", "city_id": 2},
            (2, "b", "Shop", None, None, None, 3),
        ],
    )
    assert collect_sorted_rows(warehouse_repair(spark, data_dir)) == [
        ("wh_cities", 1, "mended", 1, "state_province,country_id"),
        ("wh_cities", 2, "merged", 1, None),
        ("wh_cities", 3, "set_aside", None, None),
        ("wh_lookups", 1, "unchanged", 1, None),
        ("wh_lookups", 2, "merged", 1, None),
        ("wh_lookups", 3, "set_aside", None, None),
        ("wh_stores", 1, "mended", 1, "store_name,city_id"),
        ("wh_stores", 2, "mended", 2, "city_id"),
    ]


def test_rollback_matches_load_without_the_batch_and_preserves_ids(
    spark, awkward, store, tmp_path
):
    changes = collect_sorted_rows(
        delivery_rollback(spark, awkward, str(tmp_path / "out"), batch_id=1)
    )
    before, after = (
        open_warehouse(spark, str(folder))
        for folder in sorted((tmp_path / "out").iterdir())
    )
    other_batches_df = (
        read_input(spark, awkward, "feed_batches")
        .filter("batch_id != 1")
        .drop("batch_id")
    )
    rebuilt = WarehouseLoad(store, other_batches_df, redelivered=True).run()
    for role in ENTITIES:
        members = [
            collect_sorted_rows(warehouse.resolved(role).drop(id_column(role)))
            for warehouse in (after, rebuilt)
        ]
        ids = [
            set(
                collect_sorted_rows(
                    warehouse[role], id_column(role), *match_columns(role)
                )
            )
            for warehouse in (after, before)
        ]
        assert members[0] == members[1] and ids[0] <= ids[1]
    sales = [
        collect_sorted_rows(sales_with_natural_keys(warehouse).drop("sales_fact_id"))
        for warehouse in (after, rebuilt)
    ]
    assert sales[0] == sales[1] and set(collect_sorted_rows(after["sales"])) < set(
        collect_sorted_rows(before["sales"])
    )

    written_files = list_data_files(str(tmp_path))
    assert (
        collect_sorted_rows(
            delivery_rollback(spark, awkward, str(tmp_path / "out"), batch_id=1)
        )
        == changes
    )
    assert list_data_files(str(tmp_path)) == written_files


def test_rollback_restates_all_member_attributes_from_next_source_row(spark, tmp_path):
    rows = [
        delivered(1, 7, seller_last_name="Wrong", sale_product_id="9"),
        delivered(2, 3),
        delivered(3, 8),
    ]
    changes_df = delivery_rollback(
        spark, write_tables(tmp_path, feed_batches=rows)
    ).filter("length(natural_key) = 1")
    assert collect_sorted_rows(changes_df) == [
        ("customer", "1", "restated", 2, None),
        ("product", "9", "removed", None, None),
        ("sale", "1", "removed", None, None),
        ("seller", "1", "restated", 2, None),
    ]


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_catalog_publishes_input_tables_by_schema_and_name(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    catalog_rows = collect_sorted_rows(catalog_publish(spark, data_dir))
    assert collect_sorted_rows(catalog_publish(spark, data_dir)) == catalog_rows
    assert (
        len({row[:2] for row in catalog_rows}) == 18
        and len(catalog_rows) == 51 + 9 * 2 + 70
    )
    for column_metadata, count_sql in [
        (
            ("raw", "staging", "store_name", 27, "string"),
            "count(store_name) FROM feed_rows",
        ),
        (
            ("model", "f_sales", "unit_price", 10, "decimal(14,2)"),
            "count(unit_price) FROM wh_sales",
        ),
        (
            ("model", "d_brands", "label", 2, "string"),
            "count(label) FROM wh_lookups WHERE lookup_name = 'brand'",
        ),
    ]:
        assert (
            column_metadata
            + connect_duckdb(data_dir)
            .sql(f"SELECT count(*), count(*) - {count_sql}")
            .fetchall()[0]
            in catalog_rows
        )
    assert collect_sorted_rows(
        spark.sql("SELECT * FROM snowflake.d_date")
    ) == collect_sorted_rows(open_warehouse(spark, data_dir)["dates"])


def test_sales_lookup_accepts_duplicate_ids_unknown_ids_and_empty_lists(spark, small):
    customer_rows = collect_sorted_rows(
        member_sales_lookup(spark, small).filter("entity = 'customer'")
    )
    assert (
        customer_rows
        and collect_sorted_rows(
            member_sales_lookup(spark, small, [17, 4, 4, 2, -1], [])
        )
        == customer_rows
    )
    assert member_sales_lookup(spark, small, [], []).count() == 0

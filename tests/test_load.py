"""Tests for warehouse load rules and failure recovery. All test rows are synthetic."""

from decimal import Decimal

import pytest

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.failures import list_data_files, stopped_before
from tests.tables import add_parquet_file, delivered, make_df, staged, write_tables
from tests.traffic import measure_shuffle_bytes
from tillhouse.equivalent_sql import equivalent_sql
from tillhouse.jobs import discover_jobs
from tillhouse.model import DIMENSIONS, SALES, SELLERS, with_parents
from tillhouse.plans.build import build_warehouse
from tillhouse.plans.csv_load import count_table_rows
from tillhouse.plans.duplicates import duplicate_member_merge
from tillhouse.plans.load import WarehouseLoad
from tillhouse.plans.merge import (
    fact_append,
    incremental_warehouse_load,
    merge_deliveries,
    upsert_sellers,
)
from tillhouse.plans.recovery import reject_recovery
from tillhouse.quality.constraints import UNIQUE_KEYS, check_warehouse
from tillhouse.quality.reconciliation import reconcile_fact
from tillhouse.quality.round_trip import count_round_trip_outcomes
from tillhouse.quality.validation import REJECTS, REJECTS_SCHEMA
from tillhouse.quality.verdict import CheckFailedError
from tillhouse.reports.wide import sales_with_natural_keys, widen_sales
from tillhouse.sources.inputs import read_input
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import (
    Warehouse,
    open_warehouse,
    read_published_warehouse,
)

FEED = [
    staged(
        40,
        sale_customer_id=" 7 ",
        customer_email="late@example.org",
        product_brand="Zed",
    ),
    staged(
        10,
        sale_customer_id="007",
        customer_first_name="First",
        sale_date="",
        product_brand=" ",
    ),
    staged(
        20,
        sale_customer_id="+7",
        customer_first_name="Second",
        product_price="9.995",
        sale_total_price="1",
    ),
    staged(
        30,
        sale_customer_id="3",
        sale_product_id="2",
        product_brand="Unknown",
        store_country=None,
    ),
    staged(
        50, sale_customer_id=None, supplier_city="Ashby", supplier_country="Northland"
    ),
    staged(60, sale_quantity="two", store_state="Fenshire", customer_pet_type="cat"),
]


def collect_tables(warehouse: Warehouse) -> dict[str, list]:
    return {
        table.name: collect_sorted_rows(warehouse.read(table))
        for table in warehouse.layout.tables()
    }


def make_load(
    store: TableStore, rows: list[dict], *roles: str, **options
) -> WarehouseLoad:
    return WarehouseLoad(
        store,
        make_df(store.spark, "feed_rows", rows),
        *([roles] if roles else []),
        **options,
    )


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> TableStore:
    store = TableStore(spark, str(tmp_path_factory.mktemp("loaded")))
    make_load(store, FEED).run()
    return store


@pytest.fixture(scope="module")
def warehouse(loaded) -> Warehouse:
    return read_published_warehouse(loaded)


def test_written_tables_match_declared_schemas(spark, loaded, warehouse):
    assert len(warehouse.layout.tables()) == 17
    for table in warehouse.layout.tables():
        written_df = spark.read.parquet(f"{loaded.root}/{table.name}").drop("load")
        assert written_df.dtypes == [
            (attribute.name, attribute.type) for attribute in table.attributes
        ]


def test_loaded_warehouse_passes_all_checks(spark, loaded):
    assert [result.passed for result in check_warehouse(spark, loaded.root)] == [
        True
    ] * 5


def test_member_takes_all_attributes_from_first_row_even_if_rejected(warehouse):
    customers = collect_sorted_rows(
        warehouse["customers"],
        "customer_id",
        "source_customer_id",
        "first_name",
        "email",
    )
    assert customers == [(1, 1, None, None), (2, 3, None, None), (3, 7, "First", None)]


def test_default_member_applies_to_missing_product_labels_but_not_pet_types(warehouse):
    assert collect_sorted_rows(warehouse["brand"]) == [(1, "Unknown"), (2, "Zed")]
    assert (
        collect_sorted_rows(warehouse["products"], "product_name", "brand_id")
        == [("Unknown product", 1)] * 2
    )
    assert collect_sorted_rows(warehouse["customers"], "pet_type_id") == [
        (None,),
        (None,),
        (1,),
    ]


def test_city_requires_country_and_suppliers_share_only_cities_without_state(warehouse):
    assert collect_sorted_rows(warehouse["cities"], "city_name", "state_province") == [
        ("Ashby", ""),
        ("Ashby", "Fenshire"),
    ]
    assert collect_sorted_rows(warehouse["stores"], "city_id") == [(None,), (1,), (2,)]


def test_total_price_is_taken_from_feed_not_recomputed(warehouse):
    sale_df = warehouse["sales"].filter("source_row_id = 20")
    assert collect_sorted_rows(sale_df, "quantity", "unit_price", "total_price") == [
        (2, Decimal("10.00"), Decimal("1.00"))
    ]


def test_every_row_is_loaded_or_rejected(loaded, warehouse):
    assert collect_sorted_rows(warehouse["sales"], "source_row_id") == [
        (20,),
        (30,),
        (40,),
    ]
    assert collect_sorted_rows(
        loaded.read(REJECTS, REJECTS_SCHEMA),
        "row_id",
        "column_name",
        "reason",
        "sale_quantity",
    ) == [
        (10, "sale_date", "missing", "2"),
        (50, "sale_customer_id", "missing", "2"),
        (60, "sale_quantity", "unreadable", "two"),
    ]


def test_load_is_idempotent(loaded):
    written_files = list_data_files(loaded.root)
    make_load(loaded, FEED[::-1]).run()
    assert list_data_files(loaded.root) == written_files


@pytest.mark.parametrize(
    "step", ["/d_brands", "/f_sales", "d_stores/load=", "_finished"]
)
def test_restart_keeps_committed_files_and_matches_uninterrupted_run(
    store, warehouse, step
):
    with stopped_before(step):
        make_load(store, FEED).run()
    assert step == "_finished" or not store.holds(SALES.name)
    committed_files = list_data_files(store.root) - list_data_files(
        store.root, "_attempts/*"
    )
    assert collect_tables(make_load(store, FEED).run()) == collect_tables(warehouse)
    assert committed_files and committed_files <= list_data_files(
        store.root, "*/load=*"
    )


def test_strict_load_fails_before_writing(store):
    with pytest.raises(CheckFailedError, match="customer_age"):
        make_load(store, [staged(1, customer_age="old")]).run(strict=True)
    assert not list_data_files(store.root)


def test_strict_load_tolerates_missing_business_ids(store):
    rows = [staged(1), staged(2, sale_seller_id=None)]
    assert make_load(store, rows, "sellers").run(strict=True)["sellers"].count() == 1


def test_duplicate_row_id_fails_audit_and_publishes_nothing(store):
    with pytest.raises(CheckFailedError, match="'sales', 'subject': 'natural key'"):
        make_load(store, [staged(1), staged(1)]).run()
    assert store.table_names() == []


@pytest.mark.parametrize(
    ("sellers", "subject"),
    [
        ([(1, 1), (1, 2)], "id"),
        ([(1, 1), (2, 1)], "natural key"),
        ([(1, 1), (2, None)], "required value"),
    ],
)
def test_audit_detects_constraint_violations(spark, store, sellers, subject):
    load = make_load(store, [staged(1)], "sellers")
    store.commit(load.name, SELLERS.name, make_df(spark, SELLERS.schema, sellers))
    with pytest.raises(CheckFailedError, match=f"'subject': '{subject}'"):
        load.run()


def test_audit_detects_orphaned_foreign_key(spark, store):
    load = make_load(store, [staged(1)])
    load.commit(DIMENSIONS)
    sale = (1, 20240507, 1, 99, 1, 1, 1, 1, Decimal(1), None, 1)
    store.commit(load.name, SALES.name, make_df(spark, SALES.schema, [sale]))
    with pytest.raises(
        CheckFailedError, match="'sellers', 'subject': 'id', 'missing': 1"
    ):
        load.run()


def test_incremental_load_inserts_only_new_rows_with_sparse_row_ids(spark, store):
    before = collect_tables(make_load(store, FEED).run())
    next_batch = [
        *FEED[:3],
        staged(-(2**63), sale_customer_id="7"),
        staged(2**63 - 1, sale_customer_id="2"),
    ]
    updated = make_load(store, next_batch * 2, redelivered=True).run()
    assert all(
        set(before[name]) <= set(rows) for name, rows in collect_tables(updated).items()
    )
    assert collect_sorted_rows(
        updated["customers"], "customer_id", "source_customer_id"
    ) == [(1, 1), (2, 3), (3, 7), (4, 2)]
    sales = collect_sorted_rows(
        sales_with_natural_keys(updated), "sales_fact_id", "source_customer_id"
    )
    assert sales == [(11, 7), (21, 3), (31, 7), (32, 7), (64, 2)]
    assert store.read(REJECTS, REJECTS_SCHEMA).count() == 3


def test_recovered_rows_can_be_loaded_incrementally(spark, tmp_path):
    rows = [
        staged(1),
        staged(
            2,
            sale_customer_id="#7",
            sale_date="2024-02-29",
            sale_total_price="$1,299.00",
        ),
        staged(3, sale_customer_id="8.0", sale_total_price="1,299"),
    ]
    data_dir = write_tables(tmp_path, feed_rows=rows)
    recovered_dir = str(tmp_path / "fixed")
    warehouse_dir = str(tmp_path / "wh")
    build_warehouse(spark, data_dir, warehouse_dir)
    corrections = collect_sorted_rows(
        reject_recovery(spark, data_dir, recovered_dir), "row_id", "corrected_value"
    )
    assert corrections == [(2, "02/29/2024"), (2, "1299.00"), (2, "7")]
    sales_df = sales_with_natural_keys(
        build_warehouse(spark, recovered_dir, warehouse_dir)
    )
    assert collect_sorted_rows(
        sales_df, "source_row_id", "date_id", "source_customer_id"
    ) == [(1, 20240507, 1), (2, 20240229, 7)]
    monthly_counts = collect_sorted_rows(
        reconcile_fact(spark, data_dir, warehouse_dir),
        "staged_rows",
        "fact_rows",
        "rejected_rows",
    )
    assert monthly_counts == [(1, 1, 0), (2, 1, 1)]
    assert ("rejects", 1) in collect_sorted_rows(
        count_table_rows(TableStore(spark, warehouse_dir)), "table_name", "row_count"
    )


def test_round_trip_detects_missing_sale(spark, warehouse):
    outcomes_df = count_round_trip_outcomes(
        make_df(spark, "feed_rows", [*FEED, staged(70)]), warehouse
    )
    date_outcomes_df = outcomes_df.filter("column_name = 'sale_date'")
    assert collect_sorted_rows(
        date_outcomes_df, "outcome", "sale_rows", "first_row_id"
    ) == [("no_sale", 1, 70), ("same", 3, 20)]


def test_round_trip_does_not_shuffle_wide_rows(cluster, small, tmp_path):
    feed_df = read_input(cluster, small, "feed_rows")
    outcomes_df = count_round_trip_outcomes(
        feed_df, build_warehouse(cluster, small, str(tmp_path / "out"))
    )
    shuffle_bytes = measure_shuffle_bytes(
        cluster,
        lambda: assert_matches_sql(
            outcomes_df, equivalent_sql("round_trip_check"), small
        ),
    )
    assert 0 < shuffle_bytes < 1000 * feed_df.count()


def test_bulk_load_matches_sequential_batch_loads(spark, awkward, tmp_path):
    batches_df = read_input(spark, awkward, "feed_batches")
    bulk_store, sequential_store = (
        TableStore(spark, str(tmp_path / name)) for name in ("at once", "one by one")
    )
    WarehouseLoad(bulk_store, batches_df, ["stores"]).run()
    for (batch_id,) in collect_sorted_rows(batches_df.select("batch_id").distinct()):
        WarehouseLoad(
            sequential_store, batches_df.filter(f"batch_id = {batch_id}"), ["stores"]
        ).run()
    assert collect_tables(read_published_warehouse(bulk_store)) == collect_tables(
        read_published_warehouse(sequential_store)
    )


def test_member_takes_attributes_from_earliest_batch(spark, tmp_path):
    rows = [
        delivered(9, 1, seller_email="second"),
        delivered(8, 1, seller_email="first"),
        delivered(1, 2),
    ]
    load = merge_deliveries(
        spark,
        write_tables(tmp_path, feed_batches=rows),
        None,
        ["sellers"],
        by_batch=True,
    )
    assert collect_sorted_rows(load.added["sellers"], "email") == [("first",)]


def test_row_duplicated_across_batches_is_loaded_with_earliest_batch(spark, tmp_path):
    data_dir = write_tables(tmp_path, feed_batches=[delivered(1, 2), delivered(1, 1)])
    insert_counts_df = incremental_warehouse_load(spark, data_dir).filter(
        "table_name = 'wh_sales'"
    )
    assert collect_sorted_rows(insert_counts_df, "batch_id", "rows_added") == [
        (1, 1),
        (2, 0),
    ]


def test_new_surrogate_key_does_not_collide_with_orphaned_foreign_keys(spark, tmp_path):
    orphans = [
        {"sales_fact_id": 1, "seller_id": 6},
        {"sales_fact_id": 2, "seller_id": 2**63 - 1},
    ]
    data_dir = write_tables(
        tmp_path, feed_batches=[delivered(1)], wh_sellers=[(5, 2)], wh_sales=orphans
    )
    sellers_df = upsert_sellers(spark, data_dir, scan_references=True)
    assert collect_sorted_rows(sellers_df, "seller_id", "stored_id") == [
        (5, 5),
        (7, None),
    ]


@pytest.mark.parametrize(
    ("job", "stored"),
    [
        ("upsert_lookups", "lookups"),
        ("upsert_cities", "cities lookups"),
        ("upsert_dates", "dates"),
        ("upsert_customers", "customers lookups"),
        ("upsert_sellers", "sellers"),
        ("upsert_products", "products lookups"),
        ("upsert_stores", "stores cities lookups"),
        ("upsert_suppliers", "suppliers"),
        ("fact_append", "sales dates customers sellers products stores suppliers"),
        ("default_member_usage", "sales products stores suppliers lookups"),
    ],
)
def test_job_requires_only_its_input_tables(spark, tmp_path, job, stored):
    add_parquet_file(tmp_path, "feed_batches", [delivered(1)])
    for name in stored.split():
        add_parquet_file(tmp_path, f"wh_{name}", [(1,)] if name == "sales" else [])
    assert discover_jobs()[job](spark, str(tmp_path)).count() > 0


def test_strict_merge_fails_before_writing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", feed_batches=[delivered(1, sale_quantity="two")]
    )
    for job in (upsert_sellers, fact_append, incremental_warehouse_load):
        with pytest.raises(CheckFailedError, match="sale_quantity"):
            job(spark, data_dir, str(tmp_path / "out"), strict=True)
    assert not list_data_files(str(tmp_path / "out"))


def test_small_load_into_large_tables_matches_reference_sql(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr("tillhouse.plans.load.LARGE_TABLE", 0)
    assert_matches_sql(
        fact_append(spark, awkward), equivalent_sql("fact_append"), awkward
    )


def test_merge_is_idempotent_and_does_not_modify_source(spark, awkward, tmp_path):
    source_files = list_data_files(awkward)
    first_result = collect_sorted_rows(
        incremental_warehouse_load(spark, awkward, str(tmp_path))
    )
    written_files = list_data_files(str(tmp_path))
    assert (
        collect_sorted_rows(incremental_warehouse_load(spark, awkward, str(tmp_path)))
        == first_result
    )
    assert (list_data_files(awkward), list_data_files(str(tmp_path))) == (
        source_files,
        written_files,
    )


def test_member_deduplication_preserves_natural_keys_of_sales(spark, awkward, tmp_path):
    duplicate_member_merge(spark, awkward, str(tmp_path))
    before = open_warehouse(spark, awkward)
    after = open_warehouse(spark, str(tmp_path))
    assert not UNIQUE_KEYS.verdict(before).passed
    assert UNIQUE_KEYS.verdict(after).passed
    keys = (
        "sales_fact_id",
        "sale_date",
        "sale_customer_id",
        "sale_seller_id",
        "sale_product_id",
        "store_key",
    )
    assert collect_sorted_rows(widen_sales(after), *keys) == collect_sorted_rows(
        widen_sales(before), *keys
    )
    with pytest.raises(FileExistsError, match="new folder"):
        duplicate_member_merge(spark, str(tmp_path), str(tmp_path))


def test_with_parents_returns_tables_in_dependency_order():
    assert with_parents(["stores"]) == ["country", "cities", "stores"]
    with pytest.raises(ValueError, match="shops"):
        with_parents(["shops"])

"""Tests for schema inference from the feed. The structure in the test data is synthetic."""

import random

from tests.sessions import CLUSTER_LIKE_CONF, new_session_with_conf
from tests.tables import write_tables
from tests.traffic import measure_shuffle_bytes
from tillhouse.feed import (
    BUSINESS_IDS,
    ENTITY_FIELDS,
    FIELDS,
    STORE_FIELDS,
    SUPPLIER_FIELDS,
)
from tillhouse.model import LOOKUPS
from tillhouse.profiling.inference import FACT, entity_model_inference

ENTITIES = ["customer", "product", "seller", "store", "supplier"]
KEYS = BUSINESS_IDS | {"store": "store_phone", "supplier": "supplier_contact"}


def keyed_entities(fields: dict) -> list[str]:
    return sorted(row.entity for row in fields.values() if row.role == "key")


def keys(fields: dict) -> dict[str, str]:
    return {row.entity: name for name, row in fields.items() if row.role == "key"}


def hierarchies(fields: dict) -> dict[str, str]:
    return {name: row.rolls_up_to for name, row in fields.items() if row.rolls_up_to}


def collect_schema_proposal(spark, data_dir: str) -> tuple[dict, tuple]:
    """Run inference and return the field rows keyed by column name, plus the grain row."""
    rows = entity_model_inference(spark, data_dir).collect()
    (grain,) = (row for row in rows if row.role == "grain")
    return {row.column_name: row for row in rows if row is not grain}, grain


def test_inferred_schema_matches_warehouse_model(spark, large):
    fields, grain = collect_schema_proposal(spark, large)
    declared_fields = ENTITY_FIELDS | {
        "store": STORE_FIELDS,
        "supplier": SUPPLIER_FIELDS,
    }
    mismatches = [
        name
        for entity, names in declared_fields.items()
        for name in names
        if fields[name].entity != entity
    ]
    # The review count varies from row to row, so it is not functionally dependent on the product.
    assert mismatches == ["product_reviews"]
    assert all(
        (fields[key].entity, fields[key].role) == (entity, "key")
        for entity, key in BUSINESS_IDS.items()
    )
    assert [fields[name].role for name in ("sale_date", "sale_quantity", "id")] == [
        "calendar",
        "measure",
        "degenerate",
    ]
    for lookup in LOOKUPS.values():
        (name,) = {fields[field].lookup for field in lookup.fields}
        assert {field for field in FIELDS if fields[field].lookup == name} == set(
            lookup.fields
        )
    assert keyed_entities(fields) == ENTITIES
    assert keys(fields) == KEYS
    assert hierarchies(fields) == {
        "customer_pet_breed": "customer_pet_type",
        "store_city": "store_state",
        "store_state": "store_country",
        "supplier_city": "supplier_country",
    }
    assert grain.column_name == "row_id"


def test_inference_is_independent_of_batch_size_partitioning_and_row_order(
    spark, small, tmp_path
):
    fields, grain = collect_schema_proposal(spark, small)
    assert keyed_entities(fields) == ENTITIES
    assert keys(fields) == KEYS
    # In the small dataset, city is nearly unique per store and supplier, so it is not inferred as a hierarchy level.
    assert hierarchies(fields) == {
        "customer_pet_breed": "customer_pet_type",
        "store_state": "store_country",
    }
    feed_df = spark.read.parquet(f"{small}/feed_rows.parquet")
    feed_df.repartition(3, "id").sortWithinPartitions("store_name").write.parquet(
        f"{tmp_path}/feed_rows.parquet"
    )
    session = new_session_with_conf(
        spark,
        CLUSTER_LIKE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"},
    )
    assert collect_schema_proposal(session, str(tmp_path)) == (fields, grain)


def test_entities_and_keys_are_stable_under_customer_skew(spark, large, tmp_path):
    is_walk_in = "trim(sale_customer_id) = '1'"
    feed_df = spark.read.parquet(f"{large}/feed_rows.parquet")
    replicated_df = feed_df.selectExpr(
        "*", f"explode(sequence(0, if({is_walk_in}, 4, 0))) AS copy"
    )
    skewed_df = replicated_df.selectExpr("row_id * 5 + copy AS row_id", *FIELDS)
    assert 3 * skewed_df.filter(is_walk_in).count() >= skewed_df.count()
    skewed_df.write.parquet(f"{tmp_path}/feed_rows.parquet")

    fields, _ = collect_schema_proposal(spark, str(tmp_path))
    assert keyed_entities(fields) == ENTITIES
    assert keys(fields) == KEYS


def test_inference_does_not_shuffle_rows_once_per_field(spark, small):
    row_count = spark.read.parquet(f"{small}/feed_rows.parquet").count()
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: collect_schema_proposal(spark, small))
        < 1000 * row_count
    )


def test_inference_uses_values_not_column_names(spark, tmp_path):
    rng = random.Random(1)
    rows = []
    for row_id, (shop, day) in enumerate(
        rng.sample([(s, d) for s in range(200) for d in range(1, 29)], 2500)
    ):
        chain = shop % 20
        shop_fields = {
            "product_reviews": f"{shop}",
            "seller_email": f"shop {shop}",
            "customer_age": f"{shop % 7}",
        }
        chain_fields = {
            "sale_quantity": f"{chain}",
            "product_color": f"chain {chain}",
            "store_name": f"land {chain % 3}",
        }
        fact_fields = {
            "supplier_phone": f"2/{day}/2024",
            "store_city": f"{rng.random():.3f}",
        }
        rows.append({"row_id": row_id} | shop_fields | chain_fields | fact_fields)
    fields, grain = collect_schema_proposal(
        spark, write_tables(tmp_path, feed_rows=rows)
    )

    assert {
        name: (row.role, row.depends_on)
        for name, row in fields.items()
        if row.role != "unused"
    } == {
        "product_reviews": ("key", None),
        "seller_email": ("attribute", "product_reviews"),
        "customer_age": ("attribute", "product_reviews"),
        "sale_quantity": ("key", None),
        "product_color": ("attribute", "sale_quantity"),
        "store_name": ("attribute", "sale_quantity"),
        "supplier_phone": ("calendar", None),
        "store_city": ("measure", None),
    }
    assert fields["product_reviews"].rolls_up_to == "sale_quantity"
    assert (grain.column_name, grain.strength) == ("product_reviews,supplier_phone", 1)


def test_noisy_or_empty_input_yields_no_entities(spark, awkward, empty):
    for data_dir in (awkward, empty):
        fields, grain = collect_schema_proposal(spark, data_dir)
        assert list(fields) == list(FIELDS)
        assert {row.entity for row in fields.values()} == {FACT}
        assert grain.column_name == "row_id"

"""Test every report and profiling job on five synthetic rows against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.tables import delivered, staged, write_tables
from tillhouse.jobs import discover_jobs

OCT = date(2022, 10, 1)
NOV = date(2022, 11, 1)
NEXT_OCT = date(2023, 10, 1)

BALL = {
    "product_name": "Ball",
    "rating": 4,
    "release_date": date(2022, 10, 3),
    "brand_id": 3,
    "pet_segment_id": 5,
}
ROPE = {"product_name": "Rope", "rating": 2, "expiry_date": NOV}

TABLES = {
    "wh_lookups": [
        (1, "country", "Northland"),
        (2, "category", "Toys"),
        (3, "brand", "Zed"),
        (4, "pet_type", "cat"),
        (5, "pet_segment", "Cats"),
    ],
    "wh_cities": [(1, "Ashby", "", 1)],
    "wh_dates": [
        (int(f"{day:%Y%m%d}"), day, day.year, 4, day.month, 1)
        for day in (OCT, NOV, NEXT_OCT)
    ],
    "wh_customers": [
        {"customer_id": 1, "source_customer_id": 11, "pet_type_id": 4},
        (2, 12),
        (3, 13),
    ],
    "wh_sellers": [
        {"seller_id": seller_id, "country_name": "Northland"} for seller_id in (1, 2)
    ],
    "wh_products": [
        {"product_id": product_id, "category_id": 2} | product
        for product_id, product in enumerate([BALL, ROPE], 1)
    ],
    "wh_stores": [{"store_id": 1, "city_id": 1}, (2,)],
    "wh_suppliers": [
        {"supplier_id": 1, "supplier_name": "Mill", "country_name": "Southland"}
    ],
    # The fourth sale is a return. The last has orphaned date, customer, product and supplier foreign keys.
    "wh_sales": [
        (1, 20221001, 1, 1, 1, 1, 1, 2, Decimal(10), Decimal(5)),
        (2, 20221001, 2, 2, 2, 2, 1, 1, Decimal(10), Decimal(10)),
        (3, 20221101, 1, 1, 2, 1, 1, 3, Decimal(30), Decimal(12)),
        (4, 20231001, 1, 1, 1, 1, 1, -1, Decimal(-5)),
        (5, 9, 9, 1, 9, 1, 9, 1, Decimal(7)),
    ],
    "feed_rows": [
        staged(1, product_brand="Zed", product_category="Toys"),
        *(
            staged(
                row_id,
                sale_customer_id="01",
                customer_email=" a@x ",
                product_brand="zed",
            )
            for row_id in (2, 3)
        ),
        staged(
            4,
            sale_customer_id="2",
            customer_email="",
            store_name=None,
            sale_quantity="two",
        ),
        staged(5, sale_customer_id="2", customer_email="b@x", store_name=""),
    ],
    "feed_batches": [
        *[delivered(1, customer_email="a@x")] * 2,
        delivered(2, customer_email="c@x"),
        delivered(3),
    ],
}

# Job name -> (row filter, expected values of the trailing columns).
CASES = {
    "denormalize_sales": (
        "sale_customer_id = 12 OR sale_date IS NULL",
        [(None,), ("Southland",)],
    ),
    "sales_by_category_country": ("true", [("Toys", "Northland", 4, 8, 40, 2)]),
    "sales_rollup_calendar": (
        "level IN ('year', 'all')",
        [
            ("year", 2022, None, None, 3, 6, 50, 2),
            ("year", 2023, None, None, 1, -1, -5, 1),
            ("year", None, None, None, 1, 1, 7, 1),
            ("all", None, None, None, 5, 6, 52, 3),
        ],
    ),
    "sales_by_date_range": ("true", [(OCT, 2, 3, 20, 2, 20), (NOV, 1, 3, 30, 1, 50)]),
    "sales_by_customer": (
        "true",
        [
            (3, 4, 35, 2, OCT, NEXT_OCT),
            (1, 1, 10, 1, OCT, OCT),
            (0, None, None, 0, None, None),
        ],
    ),
    "sales_by_product": (
        "true",
        [("Toys", "Zed", 2, 1, 5, 1, 5.0), ("Toys", None, 2, 4, 40, 2, 11.0)],
    ),
    "sales_rollup_geography": (
        "level = 'city'",
        [("Northland", "", "Ashby", 4, 5, 42, 1), (None, None, None, 1, 1, 10, 1)],
    ),
    "product_attribute_cube": (
        "grouped_by = 'brand'",
        [("Zed", None, None, 2, 1, 5), (None, None, None, 3, 5, 47)],
    ),
    "top_products_per_category": (
        "true",
        [(1, 2, "Rope", 40, 50), (2, 1, "Ball", 10, 50), (1, 1, "Ball", -5, -5)],
    ),
    "seller_monthly_ranking": (
        "sale_month = DATE '2022-10-01'",
        [(1, "Northland", 1, 10, 1, 1), (2, "Northland", 1, 10, 1, 1)],
    ),
    "supplier_scorecard": ("true", [(1, "Mill", "Southland", 4, 1, 45, 2, 3.0, 3)]),
    "monthly_revenue_growth": (
        "true",
        [
            (OCT, 20, None, None, None, None),
            (NOV, 30, 20, None, 1.5, None),
            (NEXT_OCT, -5, None, 20, None, -0.25),
        ],
    ),
    "customer_cohort_retention": ("true", [(OCT, 0, 2, 2, 1.0), (OCT, 1, 1, 2, 0.5)]),
    "pet_segment_affinity": (
        "true",
        [
            ("cat", "Cats", 2, 5, 2 / 3, 5 / 3),
            ("cat", None, 1, 30, 1 / 3, 5 / 9),
            (None, None, 2, 17, 1, 5 / 3),
        ],
    ),
    "sales_outside_product_life": ("true", [(1, "before_release", 1, 2, 10, 2)]),
    "profile_staging": ("column_name = 'customer_email'", [(5, 1, 1, 2, 2, 0, 5)]),
    "column_top_values": (
        "column_name = 'sale_customer_id'",
        [(1, "01", 2, 0.4), (2, "2", 2, 0.4), (3, "1", 1, 0.2)],
    ),
    "column_type_fit": (
        "column_name IN ('sale_quantity', 'sale_total_price')",
        [(5, 4, 4, 0, 1, 0, "text"), (5, 0, 5, 0, 2, 2, "decimal")],
    ),
    "key_variants": ("entity = 'customer'", [(1, 3, 2, 2, 1), (2, 2, 1, 2, 4)]),
    "column_dependencies": (
        "determinant = 'sale_product_id' AND dependent = 'product_brand'",
        [(3, 1, 2 / 3)],
    ),
    "column_value_overlap": (
        "column_name = 'sale_customer_id' AND other_column = 'sale_quantity'",
        [(3, 1, 1 / 3)],
    ),
    "repeated_feed_rows": ("true", [(3, 2, 2)]),
    "first_row_conflicts": (
        "lost + outdated > 0",
        [("customer", 2, 2, 0), ("product", 1, 0, 1)],
    ),
    "store_key_anomalies": ("true", [("split", 1, 4), ("split", 1, 5)]),
    "batch_drift": ("column_name = 'customer_email'", [(3, 1, 1 / 3, 0.4, 2, 1)]),
    "minimal_attribute_keys": ("entity = 'store'", [("store_name", 5, 2)]),
    "lookup_label_variants": (
        "true",
        [("brand", "Zed", 1, "zed"), ("brand", "zed", 2, "zed")],
    ),
}


@pytest.fixture(scope="module")
def five_rows(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("by hand"), **TABLES)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_calculated_results(spark, five_rows, name):
    condition, expected = CASES[name]
    actual = collect_sorted_rows(
        discover_jobs()[name](spark, five_rows).filter(condition)
    )
    assert_same_rows([row[-len(expected[0]) :] for row in actual], expected)

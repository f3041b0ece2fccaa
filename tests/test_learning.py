"""Tests for the ML models: quality on held-out data and absence of data leakage."""

from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from tests.compare import assert_same_rows, connect_duckdb, collect_sorted_rows
from tillhouse.learning.categories import product_category_imputation
from tillhouse.learning.forecast import category_sales_forecast
from tillhouse.learning.recommendations import product_recommendations
from tillhouse.learning.segments import customer_segments
from tillhouse.model import SHARED_LOOKUPS

PURCHASES = "(FROM wh_sales JOIN wh_dates USING (date_id) WHERE quantity > 0 AND full_date IS NOT NULL)"
KNOWN_MEMBER_PURCHASES = f"""(
    SELECT *, full_date > max(full_date) OVER () - 90 AS held_out
    FROM {PURCHASES} JOIN wh_customers USING (customer_id) SEMI JOIN wh_products USING (product_id)
)"""
CATEGORY_PURCHASES = f"""(
    SELECT *, max(full_date) OVER () - 28 AS cut_off
    FROM {PURCHASES} JOIN wh_products USING (product_id)
    JOIN wh_lookups ON member_id = category_id AND lookup_name = 'category' AND label IS NOT NULL
)"""


def copy_warehouse_with_overrides(
    data_dir: str, output_dir: Path, **overrides: str
) -> str:
    """Copy the warehouse, replacing each table in `overrides` with the result of its SQL query."""
    for table in SHARED_LOOKUPS.tables():
        query = overrides.get(table.name, f"FROM {table.name}")
        connect_duckdb(data_dir).execute(
            f"COPY ({query}) TO '{output_dir / table.name}.parquet'"
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "job",
    [
        product_category_imputation,
        customer_segments,
        product_recommendations,
        category_sales_forecast,
    ],
)
def test_empty_warehouse_returns_empty_result_with_same_schema(
    spark, empty, awkward, job
):
    result_df = job(spark, empty)
    assert result_df.collect() == []
    assert result_df.dtypes == job(spark, awkward).dtypes


def test_category_imputation_meets_holdout_accuracy_threshold(spark, large):
    products = product_category_imputation(spark, large).collect()
    assert [(len(products),)] == connect_duckdb(large).sql(
        "SELECT count(*) FROM wh_products"
    ).fetchall()
    assert {p.predicted_category for p in products} <= {
        p.known_category for p in products if p.role == "train"
    }
    assert (
        np.mean(
            [
                p.predicted_category == p.known_category
                for p in products
                if p.role == "test"
            ]
        )
        > 0.6
    )


def test_holdout_categories_do_not_leak_into_predictions(spark, small, tmp_path):
    masked_products_sql = "SELECT * REPLACE (if(product_id % 5 = 0, NULL, category_id) AS category_id) FROM wh_products"
    before, after = (
        collect_sorted_rows(
            product_category_imputation(spark, data_dir),
            "product_id",
            "predicted_category",
        )
        for data_dir in (
            small,
            copy_warehouse_with_overrides(
                small, tmp_path, wh_products=masked_products_sql
            ),
        )
    )
    assert before == after


@pytest.mark.parametrize("tables", ["small", "large", "awkward"])
def test_segments_have_correct_rfm_features_and_compact_clusters(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    customers = collect_sorted_rows(customer_segments(spark, data_dir))
    features_sql = f"""
        SELECT customer_id, max(max(full_date)) OVER () - max(full_date), count(DISTINCT full_date),
            coalesce(sum(total_price), 0)
        FROM {PURCHASES} SEMI JOIN wh_customers USING (customer_id) GROUP BY customer_id
    """
    assert_same_rows(
        [row[:-1] for row in customers],
        connect_duckdb(data_dir).sql(features_sql).fetchall(),
    )
    if tables != "awkward":
        points = np.log1p(
            np.maximum(np.array([row[1:-1] for row in customers], dtype=float), 0)
        )
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        segments = np.array([row[-1] for row in customers])
        assert set(segments) == set(range(6))
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(6)]
        )
        assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()
        assert (
            np.mean(
                ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
                == segments
            )
            >= 0.95
        )


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_recommendations_match_brute_force_scoring(cluster, request, tables):
    data_dir = request.getfixturevalue(tables)
    brute_force_sql = f"""
        WITH bought AS (
            SELECT DISTINCT customer_id, pet_type_id, product_id FROM {KNOWN_MEMBER_PURCHASES} WHERE NOT held_out
        ), scored AS (
            SELECT customer_id, product_id, coalesce(alike, 0) + buyers / (buyers + 1) AS score
            FROM (SELECT DISTINCT customer_id, pet_type_id FROM bought)
            CROSS JOIN (SELECT product_id, count(*) AS buyers FROM bought GROUP BY ALL)
            LEFT JOIN (SELECT pet_type_id, product_id, count(*) AS alike FROM bought GROUP BY ALL)
                USING (pet_type_id, product_id)
            ANTI JOIN bought USING (customer_id, product_id)
        )
        SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS rank,
            product_id, score
        FROM scored QUALIFY rank <= 10
    """
    actual = collect_sorted_rows(product_recommendations(cluster, data_dir))
    assert_same_rows(actual, connect_duckdb(data_dir).sql(brute_force_sql).fetchall())


def test_recommendations_outperform_popularity_baseline(spark, large):
    purchases = (
        connect_duckdb(large)
        .sql(
            f"SELECT DISTINCT customer_id, product_id, held_out FROM {KNOWN_MEMBER_PURCHASES}"
        )
        .fetchall()
    )
    holdout_pairs = {
        (customer, product) for customer, product, held_out in purchases if held_out
    }
    purchased = defaultdict(set)
    for customer, product, held_out in purchases:
        if not held_out:
            purchased[customer].add(product)
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (c, product)
        for c in purchased
        for product in [p for p in ranked_products if p not in purchased[c]][:10]
    }
    recommended = set(
        collect_sorted_rows(
            product_recommendations(spark, large), "customer_id", "product_id"
        )
    )
    assert len(recommended & holdout_pairs) > len(baseline & holdout_pairs)


@pytest.mark.parametrize("tables", ["large", "awkward"])
def test_forecast_reports_actual_counts_and_outperforms_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    forecast_rows = collect_sorted_rows(category_sales_forecast(spark, data_dir))
    counts_sql = f"""
        SELECT label, cut_off + ahead::INTEGER AS day, count(*) FILTER (full_date = cut_off + ahead::INTEGER),
            count(*) FILTER (full_date BETWEEN cut_off - 27 AND cut_off) / 28
        FROM {CATEGORY_PURCHASES}, range(1, 29) AS horizon(ahead)
        GROUP BY label, cut_off, ahead HAVING min(full_date) <= cut_off
    """
    assert_same_rows(
        [row[:-1] for row in forecast_rows],
        connect_duckdb(data_dir).sql(counts_sql).fetchall(),
    )
    actual, baseline, forecast = np.array([row[2:] for row in forecast_rows]).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    assert (
        tables == "awkward"
        or abs(forecast - actual).sum() < abs(baseline - actual).sum()
    )


def test_holdout_sales_do_not_leak_into_forecast(spark, small, tmp_path):
    holdout_ids_sql = (
        f"SELECT sales_fact_id FROM {CATEGORY_PURCHASES} WHERE full_date > cut_off"
    )
    duplicated_sales_sql = f"FROM wh_sales UNION ALL FROM wh_sales WHERE sales_fact_id IN ({holdout_ids_sql})"
    before, after = (
        collect_sorted_rows(
            category_sales_forecast(spark, data_dir).drop("actual_rows")
        )
        for data_dir in (
            small,
            copy_warehouse_with_overrides(
                small, tmp_path, wh_sales=duplicated_sales_sql
            ),
        )
    )
    assert_same_rows(before, after)

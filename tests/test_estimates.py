"""Test approximate aggregations against exact results."""

from collections import Counter

import pytest

from tests.compare import connect_duckdb, collect_sorted_rows
from tillhouse.equivalent_sql import equivalent_sql
from tillhouse.feed import BUSINESS_IDS
from tillhouse.profiling.sketches import (
    HOT_KEY_FRACTION,
    approx_column_cardinality,
    approx_hot_keys,
)
from tillhouse.reports.estimates import (
    PERCENTILES,
    approx_distinct_customers,
    approx_price_quantiles,
    estimate_customers_by_period,
)

SALES_WITH_CATEGORY = """
    wh_sales LEFT JOIN wh_products USING (product_id)
    LEFT JOIN wh_lookups ON member_id = category_id AND lookup_name = 'category'
"""


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_estimates_close(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, with a tolerance on the last column of 5% or 2, whichever is larger."""
    expected_by_key = {tuple(key): value for *key, value in expected}
    assert Counter(row[:-1] for row in actual) == Counter(expected_by_key.keys())
    for row in actual:
        assert row[-1] == pytest.approx(expected_by_key[row[:-1]], rel=0.05, abs=2), row


def test_distinct_values(spark, data_dir):
    profile_sql = equivalent_sql("profile_staging")
    exact_sql = f"SELECT column_name, row_count - null_rows - blank_rows, distinct_values FROM ({profile_sql})"
    assert_estimates_close(
        collect_sorted_rows(approx_column_cardinality(spark, data_dir)),
        connect_duckdb(data_dir).sql(exact_sql).fetchall(),
    )


def test_distinct_customers(spark, data_dir):
    exact_sql = f"""
        SELECT ['month', 'year', NULL, 'all'][grouping(y, m) + 1], label, y, m, count(*), count(DISTINCT customer_id)
        FROM {SALES_WITH_CATEGORY}
        JOIN (SELECT *, year(full_date) AS y, month(full_date) AS m FROM wh_dates) USING (date_id)
        WHERE customer_id IS NOT NULL AND full_date IS NOT NULL
        GROUP BY label, ROLLUP (y, m)
    """
    assert_estimates_close(
        collect_sorted_rows(approx_distinct_customers(spark, data_dir)),
        connect_duckdb(data_dir).sql(exact_sql).fetchall(),
    )


def test_saved_sketches_merge_without_double_counting_customers(spark, small, tmp_path):
    baseline_df = approx_distinct_customers(spark, small, str(tmp_path / "summaries"))
    sketches_df = spark.read.parquet(str(tmp_path / "summaries"))
    merged_df = estimate_customers_by_period(sketches_df.union(sketches_df))
    assert_estimates_close(
        collect_sorted_rows(merged_df.drop("sale_rows")),
        collect_sorted_rows(baseline_df.drop("sale_rows")),
    )


def test_price_quantiles(spark, data_dir):
    exact_sql = f"SELECT label, list(total_price) FROM {SALES_WITH_CATEGORY} WHERE total_price IS NOT NULL GROUP BY label"
    prices = dict(connect_duckdb(data_dir).sql(exact_sql).fetchall())
    actual = collect_sorted_rows(approx_price_quantiles(spark, data_dir))
    assert Counter(row[:3] for row in actual) == {
        (c, p, len(prices[c])): 1 for c in prices for p in PERCENTILES
    }
    for category, percentile, row_count, estimate in actual:
        assert estimate in prices[category]
        assert (
            sum(price < estimate for price in prices[category])
            <= (percentile + 0.5) / 100 * row_count
        )
        assert (
            sum(price <= estimate for price in prices[category])
            >= (percentile - 0.5) / 100 * row_count
        )


def test_hot_keys(spark, data_dir):
    actual = collect_sorted_rows(approx_hot_keys(spark, data_dir))
    typed_staging_sql = equivalent_sql("typed_staging")
    for field in BUSINESS_IDS.values():
        exact_sql = f"SELECT {field}, count(*) FROM ({typed_staging_sql}) WHERE {field} IS NOT NULL GROUP BY 1"
        counts = Counter(dict(connect_duckdb(data_dir).sql(exact_sql).fetchall()))
        hot_key_threshold = HOT_KEY_FRACTION * counts.total()
        estimates = {
            key: estimate
            for name, key, row_count, estimate in actual
            if (name, row_count) == (field, counts.total())
        }
        assert {
            key for key, count in counts.items() if count >= hot_key_threshold
        } <= set(estimates)
        for key, estimate in estimates.items():
            assert abs(estimate - counts[key]) <= hot_key_threshold / 2 <= counts[key]

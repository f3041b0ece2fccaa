"""Test jobs that sample range boundaries or number rows by position under executor loss and task recomputation."""

import pytest

from tests.compare import assert_matches_sql
from tests.failures import losing_executors
from tillhouse.equivalent_sql import equivalent_sql
from tillhouse.jobs import discover_jobs

JOBS = [
    "csv_to_staging_load",
    "dim_customers",
    "surrogate_key_assign",
    "customer_attribute_history",
    "seller_monthly_ranking",
    "supplier_near_duplicates",
    "fact_partitioned_rewrite",
]


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unchanged_after_shuffle_output_loss(cluster, small, name):
    with losing_executors(cluster):
        assert_matches_sql(
            discover_jobs()[name](cluster, small), equivalent_sql(name), small
        )

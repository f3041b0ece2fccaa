"""Test every job with an exact result against its equivalent SQL query.

Each job runs on the sample data, on edge-case rows spread across many partitions, and on empty tables.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql, assert_scalable_plan
from tillhouse.equivalent_sql import equivalent_sql, has_equivalent_sql
from tillhouse.jobs import discover_jobs

JOBS = {name: job for name, job in discover_jobs().items() if has_equivalent_sql(name)}


@pytest.fixture(scope="module")
def comparisons(request, spark, cluster, small, awkward, empty):
    """Yield futures for the selected comparisons, run concurrently because one small job leaves most cores idle."""
    inputs = {
        "sample": (spark, small),
        "awkward": (cluster, awkward),
        "empty": (spark, empty),
    }

    def compare(name: str, tables: str) -> None:
        session, data_dir = inputs[tables]
        result_df = JOBS[name](session, data_dir)
        assert_matches_sql(result_df, equivalent_sql(name), data_dir)
        assert_scalable_plan(result_df)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (params["name"], params["tables"]): pool.submit(compare, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_equivalent_sql(comparisons, name, tables):
    comparisons[name, tables].result()

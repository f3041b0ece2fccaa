"""Test when data quality checks pass or fail. Their output is compared with equivalent SQL elsewhere."""

import pytest

from tests.compare import collect_sorted_rows
from tests.tables import make_df, staged, write_tables
from tillhouse.quality import constraints
from tillhouse.quality.reconciliation import reconcile
from tillhouse.quality.validation import rejected_rows, strict_load_validation
from tillhouse.quality.verdict import CheckFailedError
from tillhouse.sources.warehouse import open_warehouse

CHECKS = [
    constraints.check_primary_keys,
    constraints.check_unique_keys,
    constraints.check_not_null,
    constraints.check_foreign_keys,
    constraints.check_fact_grain,
    strict_load_validation,
]


@pytest.mark.parametrize("check", CHECKS)
def test_enforced_check_raises_only_on_violations(spark, awkward, empty, check):
    check(spark, empty, enforce=True)
    with pytest.raises(CheckFailedError, match="failed, for example"):
        check(spark, awkward, enforce=True)


def test_reconciliation_reports_missing_fact_row(spark, tmp_path):
    staged_df = make_df(spark, "feed_rows", [staged(1), staged(2, sale_seller_id="")])
    reconciliation_df = reconcile(
        staged_df,
        open_warehouse(spark, write_tables(tmp_path)),
        rejected_rows(staged_df),
    )
    assert collect_sorted_rows(
        reconciliation_df, "staged_rows", "fact_rows", "rejected_rows"
    ) == [(2, 0, 1)]

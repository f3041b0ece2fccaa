"""Test the CLI end to end, from CSV ingestion to reporting."""

from datetime import date

import pytest

from tests.compare import collect_sorted_rows
from tests.tables import LOADABLE_RECORD, csv_text
from tillhouse.cli import main
from tillhouse.jobs import discover_jobs


def test_csv_batches_are_loaded_checked_and_queried(spark, tmp_path, capsys, caplog):
    inbox_dir = tmp_path / "inbox"
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "answer")
    inbox_dir.mkdir()
    first_batch = [
        LOADABLE_RECORD | {"seller_last_name": "First"},
        LOADABLE_RECORD | {"sale_quantity": "many"},
    ]
    (inbox_dir / "monday.csv").write_text(csv_text(first_batch))
    assert main(["load", warehouse_dir, str(inbox_dir), "--strict"]) == 1
    assert "sale_quantity" in capsys.readouterr().err

    (inbox_dir / "tuesday.csv").write_text(
        csv_text([LOADABLE_RECORD | {"seller_last_name": "Later"}])
    )
    (inbox_dir / "cut off.csv").write_text('id\n"no end')
    assert main(["load", warehouse_dir, str(inbox_dir)]) == 0
    assert "cut off.csv: broken_quoting" in caplog.text
    assert main(["abandon", warehouse_dir, "unheard-of"]) == 1
    assert main(["check", warehouse_dir]) == 0

    query = """
        SELECT last_name, count(*) AS sales, (SELECT count(*) FROM rejects) AS rejects
        FROM f_sales JOIN d_sellers USING (seller_id) GROUP BY last_name
    """
    assert main(["sql", warehouse_dir, query, "--save", output_dir]) == 0
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == [("First", 2, 1)]

    capsys.readouterr()
    assert main(["run", "sales_rollup_geography", warehouse_dir]) == 0
    assert "Northland" in capsys.readouterr().out


def test_job_parameters_are_exposed_as_cli_options(spark, small, tmp_path):
    date_args = ["--first-day", "2022-12-01", "--last-day", "2022-12-07"]
    assert (
        main(
            [
                "run",
                "sales_by_date_range",
                small,
                *date_args,
                "--save",
                str(tmp_path / "week"),
            ]
        )
        == 0
    )
    date_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "week")), "full_date"
    )
    assert (
        main(
            [
                "run",
                "sales_by_customer",
                small,
                "--customer-ids",
                "2",
                "4",
                "--save",
                str(tmp_path / "two"),
            ]
        )
        == 0
    )
    assert set(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "two")), "source_customer_id"
        )
    ) == {(2,), (4,)}
    assert date_rows and all(
        date(2022, 12, 1) <= day <= date(2022, 12, 7) for (day,) in date_rows
    )


def test_failed_check_returns_nonzero_exit_code(spark, awkward):
    assert main(["check", awkward]) == 1
    assert main(["run", "check_fact_grain", awkward, "--enforce"]) == 1


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "-h"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())

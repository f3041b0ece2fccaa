"""Command-line interface to load CSV files, validate and query a warehouse, and run jobs by name."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import discover_jobs
from tillhouse.plans.csv_load import load_csv_files, count_table_rows
from tillhouse.quality.constraints import check_warehouse
from tillhouse.quality.verdict import CheckFailedError
from tillhouse.reports.views import register_views
from tillhouse.session import build_session
from tillhouse.sources.store import TableStore, UnfinishedLoadError

_PARSERS = {int: int, int | None: int, date: date.fromisoformat}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> int:
    """Run a command and return its exit status: 1 on a failed check or a conflicting load.

    The `run` subcommand exposes `jobs`, which defaults to the warehouse jobs.
    """
    options = _build_parser(jobs or discover_jobs()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        options.command(build_session(options.master, dict(options.conf)), options)
    except (CheckFailedError, UnfinishedLoadError, FileExistsError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    store = TableStore(spark, options.warehouse)
    load_csv_files(store, options.paths, options.strict)
    count_table_rows(store).orderBy("table_name").show(truncate=False)


def _run_checks(spark: SparkSession, options: argparse.Namespace) -> None:
    results = check_warehouse(spark, options.warehouse)
    print(*results, sep="\n")
    if failed_checks := [result.check for result in results if not result.passed]:
        raise CheckFailedError(f"failed: {', '.join(failed_checks)}")


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    register_views(spark, options.warehouse)
    _save_or_show(spark.sql(options.statement), options)


def _abandon_load(spark: SparkSession, options: argparse.Namespace) -> None:
    TableStore(spark, options.warehouse).abandon(options.load)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job_kwargs = {
        param.name: getattr(options, param.name)
        for param in _optional_parameters(options.job)
    }
    _save_or_show(options.job(spark, options.data_dir, **job_kwargs), options)


def _save_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.show, truncate=40)


def _optional_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.default is not param.empty
    ]


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master",
        help="where Spark runs; by default, as spark-submit or Spark's settings say",
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for Spark",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )
    output_parser.add_argument(
        "--show",
        type=int,
        default=60,
        metavar="ROWS",
        help="without --save, print this many rows",
    )

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.add_argument("warehouse", help="the folder of the warehouse")
        subparser.set_defaults(command=handler)
        return subparser

    load_parser = add_command(
        "load", _load, "stage the CSV files that are new, and add them to the warehouse"
    )
    load_parser.add_argument("paths", nargs="+", help="CSV files, folders or patterns")
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="refuse files with invalid values, and fail on any refusal",
    )
    add_command(
        "check",
        _run_checks,
        "check keys, required columns, references and the grain of the fact",
    )
    add_command(
        "sql", _run_sql, "run Spark SQL on the tables", output_parser
    ).add_argument("statement")
    add_command(
        "abandon", _abandon_load, "give up an unfinished load, so that others can run"
    ).add_argument("load")

    run_parser = subparsers.add_parser("run", help="run a job; 'run -h' lists them")
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_job_command(job_subparsers.add_parser, name, job, output_parser)
    return parser


def _add_job_command(
    add_parser: Callable,
    name: str,
    job: Callable,
    output_parser: argparse.ArgumentParser,
) -> None:
    """Register `job` as a subcommand, with its docstring as help text and a flag for each optional parameter."""
    description = inspect.getdoc(job)
    parser = add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
        parents=[output_parser],
    )
    parser.add_argument(
        "data_dir", help="the folder of the input tables, or of a loaded warehouse"
    )
    for param in _optional_parameters(job):
        flag = f"--{param.name.replace('_', '-')}"
        if isinstance(param.default, bool):
            parser.add_argument(flag, action="store_true")
        elif param.annotation in (Sequence[int], Sequence[int] | None):
            parser.add_argument(flag, type=int, nargs="*", default=param.default)
        else:
            help_text = None if param.default is None else f"default: {param.default}"
            arg_type = _PARSERS.get(param.annotation, str)
            parser.add_argument(
                flag, type=arg_type, default=param.default, help=help_text
            )
    parser.set_defaults(command=_run_job, job=job)

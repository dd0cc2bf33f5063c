"""The command line: build a warehouse from landing folders, or list and run the ready-made queries."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallymart.operators.postal import (
    DEFAULT_CONCURRENCY,
    DEFAULT_TIMEOUT_MS,
    PostalLookup,
)
from tallymart.plans.progress import BuildLog
from tallymart.plans.warehouse import LAYERS, Warehouse
from tallymart.queries.catalog import discover_queries
from tallymart.session import build_session
from tallymart.sources.postal_service import HttpService, RecordedService


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "build" and (
        error_message := _find_missing_build_option(options)
    ):
        parser.error(error_message)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    build = subparsers.add_parser("build", help="build the raw, clean and mart layers")
    build.add_argument("warehouse", help="shared folder for the tables")
    build.add_argument(
        "--name",
        default="sales",
        help="prefix of the three databases (default: %(default)s)",
    )
    build.add_argument(
        "--format", default="parquet", help="table format (default: %(default)s)"
    )
    build.add_argument(
        "--layers",
        nargs="+",
        choices=LAYERS,
        default=LAYERS,
        help="build only these layers",
    )
    build.add_argument("--sales", help="landing folder of the sales workbooks")
    build.add_argument("--goals", help="landing folder of the goal files")
    postal_group = build.add_mutually_exclusive_group()
    postal_group.add_argument(
        "--postal-url", help="URL of the postal service, with CODE in place of the code"
    )
    postal_group.add_argument(
        "--postal-replies", help="Parquet table of recorded replies"
    )
    build.add_argument(
        "--postal-timeout-ms",
        type=int,
        default=DEFAULT_TIMEOUT_MS,
        help="default: %(default)s",
    )
    build.add_argument(
        "--postal-concurrency",
        type=int,
        default=DEFAULT_CONCURRENCY,
        help="default: %(default)s",
    )
    build.add_argument(
        "--strict",
        action="store_true",
        help="fail on repeated goals instead of setting them aside",
    )
    build.add_argument(
        "--extra-columns",
        action="store_true",
        help="carry further workbook columns to the flat table",
    )
    build.add_argument(
        "--build-id", help="name this build, so that running it again resumes it"
    )
    build.set_defaults(run=_build)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )

    query = subparsers.add_parser("query", help="run a ready-made query")
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("data_dir", help="folder of the input tables")
    query.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    query.set_defaults(run=_run_query)
    return parser


def _find_missing_build_option(options: argparse.Namespace) -> str | None:
    if "raw" in options.layers and not (options.sales and options.goals):
        return "the raw layer needs --sales and --goals"
    if "clean" in options.layers and not (options.postal_url or options.postal_replies):
        return "the clean layer needs --postal-url or --postal-replies"
    return None


def _build(options: argparse.Namespace) -> None:
    spark = build_session()
    warehouse_kwargs = {
        "strict": options.strict,
        "extra_columns": options.extra_columns,
    }
    warehouse = Warehouse.at(
        spark, options.warehouse, options.name, options.format, **warehouse_kwargs
    )
    log = BuildLog(warehouse.mart, options.build_id) if options.build_id else None
    if "raw" in options.layers:
        warehouse.load_raw(options.sales, options.goals, log)
    if "clean" in options.layers:
        warehouse.build_clean(_create_postal_lookup(spark, options), log)
    if "mart" in options.layers:
        warehouse.build_mart(log)
        warehouse.summary().show(truncate=False)


def _create_postal_lookup(
    spark: SparkSession, options: argparse.Namespace
) -> PostalLookup:
    url = options.postal_url
    service = (
        HttpService(url)
        if url
        else RecordedService(spark.read.parquet(options.postal_replies))
    )
    return PostalLookup(service, options.postal_timeout_ms, options.postal_concurrency)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    result_df = discover_queries()[options.name](build_session(), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)

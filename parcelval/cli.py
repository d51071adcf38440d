"""Command-line interface for running jobs, refreshing releases and generating quotes."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from parcelval.catalog import discover_jobs
from parcelval.errors import NoPublishedVersionError, UnusableListingsError
from parcelval.plans.deliveries import load_deliveries, read_deliveries
from parcelval.plans.listings import clean_export
from parcelval.plans.release import Release, refresh
from parcelval.schema import TABLE_SCHEMAS
from parcelval.session import start_session
from parcelval.sources.location import Location
from parcelval.sources.sinks import VersionedTable, Table
from parcelval.sources.tables import create_standard_districts
from parcelval.sources.workspace import STORE_SETTING


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    try:
        return arguments.command(arguments)
    except (UnusableListingsError, NoPublishedVersionError, AnalysisException) as error:
        print(f"parcelval: {error}", file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "parcelval", description="Land plot valuation on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_cmd_list)

    run_parser = subparsers.add_parser(
        "run", help="run a job on a folder of input tables"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "data_dir", help="folder with listings.parquet and the other tables"
    )
    run_parser.add_argument(
        "--store", help="folder in which runs share cleaned tables and saved models"
    )
    run_parser.set_defaults(command=_cmd_run)

    show_parser = subparsers.add_parser(
        "show", help="print the current version of a published table"
    )
    show_parser.add_argument("folder")
    show_parser.set_defaults(command=_cmd_show)

    clean_parser = subparsers.add_parser(
        "clean", help="turn a CSV export into the table of clean plots"
    )
    clean_parser.add_argument(
        "source", help="CSV file of listings, or a folder of them"
    )
    clean_parser.set_defaults(command=_cmd_clean)

    load_parser = subparsers.add_parser(
        "load", help="take in delivered CSV files, and refuse damaged ones"
    )
    load_parser.add_argument("inbox", help="folder of delivered files")
    load_parser.add_argument(
        "out", help="folder for the listings, the quarantine and the verdicts"
    )
    load_parser.set_defaults(command=_cmd_load)

    refresh_parser = subparsers.add_parser(
        "refresh", help="refit and republish if CSV listings have changed"
    )
    refresh_parser.add_argument(
        "source", help="CSV file of listings, or a folder of them"
    )
    refresh_parser.add_argument(
        "releases", help="folder to publish models and report in"
    )
    refresh_parser.add_argument(
        "--compare-sizes", action="store_true", help="not just modification times"
    )
    refresh_parser.set_defaults(command=_cmd_refresh)

    quote_parser = subparsers.add_parser(
        "quote", help="price requests with the current release"
    )
    quote_parser.add_argument("requests", help="Parquet table of requests")
    quote_parser.add_argument(
        "releases", help="folder that training or refresh has published in"
    )
    quote_parser.set_defaults(command=_cmd_quote)

    for subparser in (run_parser, clean_parser, quote_parser):
        subparser.add_argument("--out", help="folder to publish the result in")
    for subparser in (run_parser, show_parser, clean_parser, load_parser, quote_parser):
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
    for subparser in (refresh_parser, quote_parser):
        subparser.add_argument(
            "--districts", help="Parquet table that replaces the standard ones"
        )
    return parser


def _cmd_list(_: argparse.Namespace) -> int:
    for name, job in discover_jobs().items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0].replace('``', '')}")
    return 0


def _cmd_run(arguments: argparse.Namespace) -> int:
    spark = start_session()
    job = discover_jobs()[arguments.job]
    if arguments.store:
        spark.conf.set(STORE_SETTING, arguments.store)
    if "out" in inspect.signature(job).parameters:
        return _print_rows(job(spark, arguments.data_dir, out=arguments.out), arguments)
    return _print_rows(
        _publish_if_requested(job(spark, arguments.data_dir), arguments.out), arguments
    )


def _cmd_show(arguments: argparse.Namespace) -> int:
    return _print_rows(
        VersionedTable(Location(start_session(), arguments.folder)).read(), arguments
    )


def _cmd_clean(arguments: argparse.Namespace) -> int:
    return _print_rows(
        clean_export(start_session(), arguments.source, arguments.out), arguments
    )


def _cmd_load(arguments: argparse.Namespace) -> int:
    deliveries = read_deliveries(Location(start_session(), arguments.inbox))
    return _print_rows(load_deliveries(deliveries, arguments.out), arguments)


def _cmd_refresh(arguments: argparse.Namespace) -> int:
    spark = start_session()
    options = {
        "districts": _load_districts(spark, arguments),
        "compare_sizes": arguments.compare_sizes,
    }
    result = refresh(spark, arguments.source, arguments.releases, **options)
    print(result.action)
    return 1 if result.error else 0


def _cmd_quote(arguments: argparse.Namespace) -> int:
    spark = start_session()
    release = Release.current(spark, arguments.releases)
    requests_df = spark.read.schema(TABLE_SCHEMAS["quote_requests"]).parquet(
        arguments.requests
    )
    quotes_df = release.answer(requests_df, _load_districts(spark, arguments))
    return _print_rows(_publish_if_requested(quotes_df, arguments.out), arguments)


def _load_districts(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    path = arguments.districts
    return spark.read.parquet(path) if path else create_standard_districts(spark)


def _publish_if_requested(df: DataFrame, output_dir: str | None) -> DataFrame:
    return (
        Table(Location(df.sparkSession, output_dir)).replace(df) if output_dir else df
    )


def _print_rows(df: DataFrame, arguments: argparse.Namespace) -> int:
    df.show(arguments.show, truncate=40)
    return 0

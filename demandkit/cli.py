"""Run any query, or one of the jobs that maintain a warehouse, from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from demandkit.plans.csv_load import load_csv_folder
from demandkit.plans.loading import describe_tables, ensure_tables
from demandkit.plans.quality_run import STANDARD_RUN, QualityConfig
from demandkit.plans.resumable_run import ResumableRun
from demandkit.queries.catalogue import all_queries
from demandkit.session import build_session
from demandkit.sources.warehouse import Warehouse


def _build_parser(query_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="demandkit", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name all queries and what they do")
    run = subparsers.add_parser("run", help="run one query")
    run.add_argument("query", choices=query_names, metavar="QUERY")
    run.add_argument("data_dir", help="the warehouse folder")
    run.add_argument(
        "--output",
        help="the folder for the query's tables and for its result, QUERY_result",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter, as text or JSON",
    )

    load = subparsers.add_parser(
        "load", help="load a folder of CSV tables into a typed warehouse"
    )
    ensure = subparsers.add_parser(
        "ensure", help="create the missing ones of the required tables, empty"
    )
    resume = subparsers.add_parser(
        "resume", help="start a quality run, or finish the checks that it still lacks"
    )
    for subparser in (load, ensure, resume):
        subparser.add_argument("data_dir", help="the folder of the tables")
    load.add_argument(
        "--output", required=True, help="the folder of the typed warehouse"
    )
    resume.add_argument(
        "--output",
        required=True,
        help="the folder that keeps the run's findings and progress",
    )
    for subparser in (run, resume):
        subparser.add_argument(
            "--config",
            type=_load_config,
            help="a JSON file with the fields of QualityConfig",
        )
    for subparser in (run, load, ensure, resume):
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows to print",
        )
    return parser


def _load_config(path: str) -> QualityConfig:
    try:
        return QualityConfig(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_query_options(
    query: Callable, arguments: argparse.Namespace
) -> dict[str, Any]:
    parameters = dict(list(inspect.signature(query).parameters.items())[2:])
    options: dict[str, Any] = {}
    for name, _, raw_value in (setting.partition("=") for setting in arguments.set):
        is_string = name not in parameters or parameters[name].annotation in (
            "str",
            "str | None",
        )
        options[name] = raw_value if is_string else json.loads(raw_value)
    if arguments.config:
        options["config"] = arguments.config
    if "output_dir" in parameters:
        if not arguments.output:
            raise ValueError(f"{arguments.query} stores tables, so it needs --output")
        options["output_dir"] = arguments.output
    if unknown := [name for name in options if name not in parameters]:
        raise ValueError(
            f"{arguments.query} has no parameter {unknown[0]}; it has: {', '.join(parameters) or 'none'}"
        )
    return options


def _run_maintenance(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    source = Warehouse(spark, arguments.data_dir)
    if arguments.command == "load":
        return load_csv_folder(source, Warehouse(spark, arguments.output))
    if arguments.command == "ensure":
        return describe_tables(source, ensure_tables(source))
    run = ResumableRun(
        spark, arguments.output, (arguments.config or STANDARD_RUN).checks()
    )
    run.attempt(source)
    return run.progress()


def main(argv: Sequence[str] | None = None) -> None:
    """List the queries, or run a query or job, print its first rows and optionally write a query's result."""
    queries = all_queries()
    parser = _build_parser(sorted(queries))
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, query in queries.items():
            print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("demandkit").setLevel(logging.INFO)
    if arguments.command != "run":
        _run_maintenance(build_session(), arguments).show(
            arguments.show, truncate=False
        )
        return

    query = queries[arguments.query]
    try:
        options = _build_query_options(query, arguments)
    except ValueError as error:
        parser.error(str(error))
    spark = build_session()
    result_df = query(spark, arguments.data_dir, **options)
    if arguments.output:
        result_df = (
            Warehouse(spark, arguments.output)
            .target(f"{arguments.query}_result")
            .publish(result_df)
        )
    result_df.show(arguments.show, truncate=False)

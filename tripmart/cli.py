"""Command-line interface, run with ``python -m tripmart <command>`` or through spark-submit."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tripmart.errors import IntegrityError, ReconciliationError
from tripmart.operators.cleaning import DEFAULT_RULES
from tripmart.operators.tip_model import FULL_FOREST, ForestSettings
from tripmart.plans.stages import MAIN_STAGES, STAGES, WAREHOUSE, Stages
from tripmart.plans.warehouse import Warehouse
from tripmart.queries import (
    cleaning,
    exploration,
    ingestion,
    operations,
    profiling,
    reports,
    sampling,
    streams,
    tips,
    warehouse,
)
from tripmart.session import build_session

_QUERY_MODULES = (
    ingestion,
    profiling,
    exploration,
    sampling,
    cleaning,
    warehouse,
    reports,
    operations,
    tips,
    streams,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. On a data error, print a message and return 1."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_queries_by_name().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    try:
        options.action(build_session(options.master), options)
    except (FileNotFoundError, IntegrityError, ReconciliationError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def get_queries_by_name() -> dict[str, Callable]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    forest_settings = ForestSettings(trees=options.trees, max_depth=options.max_depth)
    sample_fractions = {
        "file_fraction": options.file_fraction,
        "model_fraction": options.model_fraction,
    }
    stages = Stages(
        spark,
        options.input,
        options.output,
        options.years,
        forest_settings,
        **sample_fractions,
    )
    stages.run(options.stages)
    if set(options.stages) >= set(MAIN_STAGES):
        stages.reconcile().show(options.rows)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    loaded_months = Stages(spark, options.input, options.output, options.years).update(
        options.only_new
    )
    print(f"Loaded: {', '.join(loaded_months) or 'nothing'}")


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = get_queries_by_name()[options.name](
        spark, options.input, **dict(options.set)
    )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=False)


def _zone(spark: SparkSession, options: argparse.Namespace) -> None:
    operations.lookup_zone_by_name(
        spark, options.input, options.name, options.years
    ).show(options.rows, truncate=False)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    Warehouse(spark, f"{options.output}/{WAREHOUSE}").current().register_views()
    spark.sql(options.statement).show(options.rows, truncate=False)


def _parameter(assignment: str) -> tuple[str, object]:
    name, _, value = assignment.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripmart", description="Taxi trip analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        subparser.add_argument(
            "--master", help="the Spark master, if not given to spark-submit"
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="the most rows to print"
        )
        return subparser

    subparsers.add_parser("list", help="List the ready-made queries.")

    run_parser = add_command(
        "run", _run, "Ingest, clean, train, load the warehouse and store the reports."
    )
    refresh_parser = add_command(
        "refresh",
        _refresh,
        "Ingest a later delivery, merge it into the warehouse and report again.",
    )
    for subparser in (run_parser, refresh_parser):
        subparser.add_argument("input", help="the input folder")
        subparser.add_argument("output", help="the output folder")
        subparser.add_argument(
            "--years",
            nargs=2,
            type=int,
            metavar=("FIRST", "LAST"),
            help="the period to work on",
        )
    run_parser.add_argument(
        "--stages",
        nargs="+",
        choices=STAGES,
        default=MAIN_STAGES,
        help="the stages to run",
    )
    run_parser.add_argument(
        "--trees",
        type=int,
        default=FULL_FOREST.trees,
        help="the number of trees in the tip model",
    )
    run_parser.add_argument(
        "--max-depth",
        type=int,
        default=FULL_FOREST.max_depth,
        help="the depth of those trees",
    )
    run_parser.add_argument(
        "--file-fraction",
        type=float,
        default=1.0,
        help="the share of each file that is cleaned",
    )
    run_parser.add_argument(
        "--model-fraction",
        type=float,
        default=1.0,
        help="the share of card trips that the model uses",
    )
    refresh_parser.add_argument(
        "--only-new",
        action="store_true",
        help="skip files that are loaded instead of replacing them",
    )

    query_parser = add_command(
        "query", _query, "Run a ready-made query on an input folder."
    )
    query_parser.add_argument(
        "name",
        choices=get_queries_by_name(),
        metavar="name",
        help="a name from the list command",
    )
    query_parser.add_argument("input", help="the input folder")
    query_parser.add_argument(
        "--save", metavar="PATH", help="write the whole result to a new Parquet folder"
    )
    query_parser.add_argument(
        "--set",
        nargs="+",
        default=[],
        type=_parameter,
        metavar="NAME=VALUE",
        help="parameters, as JSON or plain text",
    )

    zone_parser = add_command(
        "zone", _zone, "Report on the pickups of every zone that has one exact name."
    )
    zone_parser.add_argument("name", help="the zone's name")
    zone_parser.add_argument("input", help="the input folder")
    zone_parser.add_argument(
        "--years",
        nargs=2,
        type=int,
        default=DEFAULT_RULES.years,
        metavar=("FIRST", "LAST"),
        help="the period",
    )

    sql_parser = add_command(
        "sql", _sql, "Run SQL on the star schema of an earlier run."
    )
    sql_parser.add_argument("output", help="the output folder of that run")
    sql_parser.add_argument(
        "statement", help="SQL over fact_trips, labelled_trips and the dim_ tables"
    )
    return parser

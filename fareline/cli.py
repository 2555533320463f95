"""Command-line interface. Each command maps to a job function, and its options to that function's parameters."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareline import __version__
from fareline.errors import InputError
from fareline.jobs import (
    cleaning,
    current_trips,
    forecasting,
    intake,
    integration,
    quoting,
    refresh,
    retraining,
    route_table,
    serving,
    training,
)
from fareline.jobs.handover import REPORTS, TABLES, export_table, read_report
from fareline.operators.requests import ALL_TOOLS
from fareline.plans import catalog
from fareline.session import create_spark_session
from fareline.sources.storage import require_no_overlap
from fareline.sources.warehouse import Warehouse
from fareline.sources.workspace import private_workspace
from fareline.streaming.boroughs import start_borough_summary
from fareline.streaming.cleaning import start_export_intake, start_trip_cleaning
from fareline.streaming.demand import start_hourly_demand
from fareline.streaming.quotes import start_fare_quotes, start_tool_replies
from fareline.streaming.runner import TriggerConfig
from fareline.streaming.weather import start_weather_integration

Job = Callable[..., DataFrame | StreamingQuery]

COMMANDS: dict[str, Job] = {
    "refresh": refresh.refresh,
    "clean": cleaning.clean_trips,
    "train-fares": training.train_fare_models,
    "integrate": integration.integrate_weather,
    "train-weather": training.train_weather_model,
    "inventory": refresh.inventory,
    "report": read_report,
    "export": export_table,
    "tune-forest": training.tune_forest,
    "score": training.score_trips,
    "zone-metrics": cleaning.build_zone_metrics,
    "build-quotes": quoting.build_quote_models,
    "retrain-quotes": retraining.retrain_basic_model,
    "price-grid": quoting.build_price_grid,
    "train-demand": forecasting.train_demand_models,
    "forecast-demand": forecasting.forecast_days,
    "screen": intake.screen_requests,
    "answer": serving.answer_requests,
    "ask": serving.answer_call,
    "ingest": intake.ingest_exports,
    "upsert-trips": current_trips.upsert_trips,
    "merge-routes": route_table.merge_routes,
    "stream-ingest": start_export_intake,
    "stream-clean": start_trip_cleaning,
    "stream-boroughs": start_borough_summary,
    "stream-demand": start_hourly_demand,
    "stream-weather": start_weather_integration,
    "stream-quotes": start_fare_quotes,
    "stream-answers": start_tool_replies,
    "query": catalog.run_query,
}

# Maps each job parameter to its flag and argparse settings. An option is required unless the job has a default.
OPTIONS: dict[str, tuple[str, dict[str, Any]]] = {
    "trips_path": ("--trips", {"help": "raw trips"}),
    "zones_path": ("--zones", {"help": "the zone lookup"}),
    "weather_path": ("--weather", {"help": "daily station reports"}),
    "aliases_path": (
        "--aliases",
        {"help": "short names for places; default: the built-in ones"},
    ),
    "requests_path": ("--requests", {"help": "tool calls, one per row"}),
    "exports_path": ("--exports", {"help": "a folder of raw CSV trip exports"}),
    "output_path": ("--output", {"help": "where the result is stored"}),
    "warehouse": (
        "--warehouse",
        {
            "type": Warehouse,
            "help": "the folder in which jobs hand each other their output",
        },
    ),
    "split": (
        "--split",
        {
            "choices": training.SPLITS,
            "help": "hold trips out by their id (default) or at random",
        },
    ),
    "fraction": (
        "--fraction",
        {
            "type": float,
            "help": "learn from this random share of the rows; default: all",
        },
    ),
    "last_stage": (
        "--last-stage",
        {"type": int, "choices": range(1, 5), "help": "stop after this stage"},
    ),
    "start_over": (
        "--start-over",
        {"action": "store_true", "help": "do not continue a run that stopped"},
    ),
    "extra_types": (
        "--extra-types",
        {"help": "types of further CSV columns, such as 'mta_tax double, zip string'"},
    ),
    "require_arguments": (
        "--require-arguments",
        {"action": "store_true", "help": "reject incomplete calls"},
    ),
    "before": (
        "--before",
        {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "apply only the months before that of this date; default: today, as its month is still open",
        },
    ),
    "tool_name": ("--tool", {"choices": ALL_TOOLS}),
    "origin": ("--origin", {"help": "where the ride starts, as free text"}),
    "destination": ("--destination", {"help": "where the ride ends, as free text"}),
    "zone_name": ("--zone", {"help": "the zone asked about, as free text"}),
    "distance_text": ("--distance", {"help": "miles; default: the route's mean"}),
    "travel_hour": (
        "--hour",
        {"type": int, "help": "the hour of the ride, from 0 to 23"},
    ),
    "weather": ("--conditions", {"help": "the weather during the ride, as free text"}),
    "table": ("--table", {"choices": TABLES, "help": "default: cleaned_trips"}),
    "report": ("--name", {"choices": REPORTS}),
    "name": (
        "--name",
        {
            "choices": catalog.discover_queries(),
            "metavar": "NAME",
            "help": "see --list-queries",
        },
    ),
    "data_dir": (
        "--data",
        {"help": "a folder with the input tables as <table>.parquet"},
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session and return the exit code."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.list_queries:
        for name, query in catalog.discover_queries().items():
            print(f"{name}: {_docstring_summary(query)}")
        return 0
    if not args.command:
        parser.error("name a command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fareline").setLevel(logging.INFO)
    with create_spark_session(args.master, dict(args.conf)) as spark:
        return run(spark, args)


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command and print its result. On an input error, print the message and return exit code 1."""
    job = COMMANDS[args.command]
    job_kwargs = {
        name: (
            TriggerConfig(args.every, args.files_per_batch)
            if name == "pace"
            else getattr(args, name)
        )
        for name in _job_parameters(job)
    }
    try:
        if job_kwargs.get("output_path"):
            require_no_overlap(
                spark, job_kwargs["output_path"], *_input_locations(job_kwargs)
            )
        with private_workspace(spark):
            result = job(spark, **job_kwargs)
            if isinstance(result, StreamingQuery):
                result.awaitTermination()
            elif args.show:
                result.show(args.show, truncate=False)
    except InputError as error:
        print(f"fareline {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="fareline", description="Taxi trip, weather and fare analytics on Spark."
    )
    parser.add_argument("--version", action="version", version=__version__)
    parser.add_argument(
        "--list-queries", action="store_true", help="list the named queries and stop"
    )
    parser.add_argument("--master", help="the Spark master, such as local[8]")
    parser.add_argument(
        "--conf",
        action="append",
        type=_parse_setting,
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print; default: 20",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND")
    for name, job in COMMANDS.items():
        _add_options(
            subparsers.add_parser(
                name, help=_docstring_summary(job), description=inspect.getdoc(job)
            ),
            job,
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in _job_parameters(job).items():
        if name == "pace":
            subparser.add_argument(
                "--every", help="keep running at this interval, such as '1 minute'"
            )
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                help="take at most this many files in a batch",
            )
            continue
        flag, settings = OPTIONS[name]
        base_settings = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        subparser.add_argument(flag, dest=name, **(base_settings | settings))


def _input_locations(job_kwargs: dict[str, Any]) -> list[str]:
    path_params = [
        name
        for name in job_kwargs
        if name.endswith(("_path", "_dir")) and name != "output_path"
    ]
    warehouse_roots = [
        value.root for value in job_kwargs.values() if isinstance(value, Warehouse)
    ]
    return [
        job_kwargs[name] for name in path_params if job_kwargs[name]
    ] + warehouse_roots


def _job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    return {
        name: parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    }


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value

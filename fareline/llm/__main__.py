"""``python -m fareline.llm QUERY --data FOLDER --output PATH``: run a corpus query and write its result."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fareline.errors import InputError
from fareline.llm import queries
from fareline.session import create_spark_session
from fareline.sources.sinks import write_table
from fareline.sources.storage import require_no_overlap
from fareline.sources.workspace import private_workspace

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
}


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="python -m fareline.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(dest="query", metavar="QUERY", required=True)
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="a folder with the input tables as <table>.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="where the result is stored as Parquet"
        )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the selected query and clean up its workspace. On invalid input, print the error and return exit code 1."""
    try:
        require_no_overlap(spark, args.output, args.data)
        with private_workspace(spark):
            write_table(QUERIES[args.query](spark, args.data), args.output)
    except InputError as error:
        print(f"{args.query}: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    parsed = parse_args()
    with create_spark_session() as session:
        sys.exit(run(session, parsed))

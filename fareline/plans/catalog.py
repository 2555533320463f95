"""Discover and run queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fareline.plans import (
    baselines,
    exports,
    features,
    incremental,
    quotes,
    requests,
    routes,
    streams,
    training,
    trips,
    weather,
    zones,
)
from fareline.sources.sinks import read_output, write_table

QUERY_MODULES = (
    trips,
    zones,
    weather,
    routes,
    exports,
    requests,
    features,
    baselines,
    training,
    quotes,
    incremental,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions with signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run the named query on the tables in ``data_dir``, optionally writing the result as Parquet."""
    result_df = discover_queries()[name](spark, data_dir)
    if output_path is None:
        return result_df
    write_table(result_df, output_path)
    return read_output(spark, output_path, result_df.schema)

"""The full refresh: cleaning, fare training, weather integration and weather training, in order."""

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fareline.concurrency import run_concurrently
from fareline.errors import MissingInputError, summarize_error
from fareline.jobs.cleaning import clean_trips, read_borough_summary, read_cleaned_trips
from fareline.jobs.integration import INSIGHTS, integrate_weather, read_integrated
from fareline.jobs.training import train_fare_models, train_weather_model
from fareline.models.estimators import FARE_MODELS
from fareline.sources import schemas, storage
from fareline.sources.sinks import load_model
from fareline.sources.tables import literal_table
from fareline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

INVENTORY = schemas.schema(
    output=schemas.STRING, stage=schemas.INT, item_count=schemas.BIGINT
)


class _Stage(NamedTuple):
    name: str
    run: Callable[[], DataFrame]
    outputs: list[str]


def refresh(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    weather_path: str,
    warehouse: Warehouse,
    last_stage: int = 4,
    start_over: bool = False,
) -> DataFrame:
    """Run the pipeline, resuming an incomplete run if there is one, and return the output inventory."""
    run_stages(
        spark, trips_path, zones_path, weather_path, warehouse, last_stage, start_over
    )
    return inventory(spark, warehouse)


def run_stages(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    weather_path: str,
    warehouse: Warehouse,
    last_stage: int = 4,
    start_over: bool = False,
) -> list[int]:
    """Run the pending stages up to ``last_stage`` and return their numbers.

    A stage is skipped only if an unfinished run with the same input paths completed it, and its
    outputs and those of all earlier stages are still complete. After a finished run, or with
    ``start_over``, every output is overwritten. A stage in which a model failed remains incomplete,
    but later stages still run.
    """
    input_paths = [trips_path, zones_path, weather_path]
    storage.require_inputs_exist(spark, *input_paths)
    stages = _stages(spark, trips_path, zones_path, weather_path, warehouse)

    def save_progress(num_finished: int) -> None:
        storage.write_metadata(
            spark,
            warehouse.refresh_progress,
            {"inputs": input_paths, "finished_stages": num_finished},
        )

    progress = storage.read_metadata(spark, warehouse.refresh_progress)
    should_resume = (
        not start_over
        and progress.get("inputs") == input_paths
        and progress["finished_stages"] < len(stages)
    )
    num_skipped = (
        _count_leading_complete_stages(spark, stages[: progress["finished_stages"]])
        if should_resume
        else 0
    )
    save_progress(num_skipped)
    pending_stages = dict(enumerate(stages[num_skipped:last_stage], num_skipped + 1))
    for stage_number, stage in pending_stages.items():
        log.info("Stage %d of %d: %s", stage_number, len(stages), stage.name)
        stage.run()
        num_finished = _count_leading_complete_stages(spark, stages[:stage_number])
        if num_finished < stage_number:
            log.warning(
                "The stage %s is unfinished, and the next run starts there",
                stages[num_finished].name,
            )
        save_progress(num_finished)
    return list(pending_stages)


def inventory(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Count the rows or loadable models in each refresh output. Incomplete outputs count as 0."""

    def count_rows(reader: Callable[[SparkSession, Warehouse], DataFrame]) -> int:
        try:
            return reader(spark, warehouse).count()
        except MissingInputError:
            return 0

    def is_loadable(path: str) -> bool:
        try:
            return bool(load_model(spark, path))
        except Exception as error:
            log.warning("A model does not load. %s", summarize_error(error))
            return False

    def count_loadable_models(*paths: str) -> int:
        return sum(
            run_concurrently(spark, [partial(is_loadable, path) for path in paths])
        )

    counters = {
        ("cleaned_trips", 1): partial(count_rows, read_cleaned_trips),
        ("borough_summary", 1): partial(count_rows, read_borough_summary),
        ("fare_models", 2): partial(
            count_loadable_models, *map(warehouse.fare_model, FARE_MODELS)
        ),
        ("integrated_data", 3): partial(count_rows, read_integrated),
        ("weather_model", 4): partial(count_loadable_models, warehouse.weather_model),
    }
    counts = run_concurrently(spark, counters.values())
    return literal_table(
        spark,
        [(*output, count) for output, count in zip(counters, counts, strict=True)],
        INVENTORY,
    )


def _stages(
    spark: SparkSession, trips: str, zones: str, weather: str, warehouse: Warehouse
) -> list[_Stage]:
    return [
        _Stage(
            "cleaning",
            partial(clean_trips, spark, trips, zones, warehouse),
            [warehouse.cleaned_trips, warehouse.borough_summary],
        ),
        _Stage(
            "fare training",
            partial(train_fare_models, spark, warehouse),
            [warehouse.fare_model(name) for name in FARE_MODELS],
        ),
        _Stage(
            "weather integration",
            partial(integrate_weather, spark, weather, warehouse),
            [warehouse.integrated_data, *map(warehouse.report, INSIGHTS)],
        ),
        _Stage(
            "weather training",
            partial(train_weather_model, spark, warehouse),
            [warehouse.weather_model],
        ),
    ]


def _count_leading_complete_stages(spark: SparkSession, stages: list[_Stage]) -> int:
    for index, stage in enumerate(stages):
        if not all(storage.is_complete(spark, path) for path in stage.outputs):
            return index
    return len(stages)

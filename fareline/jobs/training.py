"""Train the fare models on the warehouse tables and save them with their zone encoding."""

from collections.abc import Mapping
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from fareline.concurrency import run_concurrently
from fareline.jobs.cleaning import read_validated_zones, read_cleaned_trips
from fareline.jobs.integration import read_integrated
from fareline.models import experiments
from fareline.models.diagnostics import with_predictions
from fareline.models.estimators import FARE_MODELS, fare_learners
from fareline.models.features import TRIP_FEATURES, trip_model_rows, weather_model_rows
from fareline.operators.sampling import with_random_split, with_stable_split
from fareline.operators.trips import build_zoned_trips
from fareline.sources.sinks import (
    load_model,
    read_output,
    save_model,
    write_csv,
    write_table,
)
from fareline.sources.storage import mark_incomplete
from fareline.sources.tables import read_trips
from fareline.sources.warehouse import Warehouse

SPLITS = {"stable": with_stable_split, "random": with_random_split}

FARE_MODELS_REPORT = "fare_models"
WEATHER_MODEL_REPORT = "weather_model"
FOREST_SEARCH_REPORT = "forest_search"


def train_fare_models(
    spark: SparkSession, warehouse: Warehouse, split: str = "stable"
) -> DataFrame:
    """Cross-validate, evaluate and save the three trip-only models; write and return the comparison report.

    A model that fails to train is reported as failed. Its previous version, trained on different trips, is
    marked incomplete so that it is neither counted nor used.
    """
    split_df = SPLITS[split](trip_model_rows(read_cleaned_trips(spark, warehouse)))
    models, report_df = experiments.compare_estimators(split_df, fare_learners())
    for name in set(FARE_MODELS) - set(models):
        mark_incomplete(spark, warehouse.fare_model(name))
    save_fare_models(spark, models, warehouse)
    write_csv(report_df, warehouse.report(FARE_MODELS_REPORT))
    return report_df


def train_weather_model(
    spark: SparkSession, warehouse: Warehouse, split: str = "stable"
) -> DataFrame:
    """Train, evaluate and save the weather-aware random forest; write and return its report.

    If training fails, the previous version is marked incomplete.
    """
    split_df = SPLITS[split](weather_model_rows(read_integrated(spark, warehouse)))
    try:
        model, report_df = experiments.train_weather_forest(split_df)
    except Exception:
        mark_incomplete(spark, warehouse.weather_model)
        raise
    save_model(spark, model, warehouse.weather_model)
    write_csv(report_df, warehouse.report(WEATHER_MODEL_REPORT))
    return report_df


def tune_forest(
    spark: SparkSession, warehouse: Warehouse, split: str = "stable"
) -> DataFrame:
    """Grid-search tree count and depth and save the best forest; write and return the results per configuration."""
    return publish_best_forest(
        SPLITS[split](trip_model_rows(read_cleaned_trips(spark, warehouse))), warehouse
    )


def publish_best_forest(split_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Run the random forest grid search, save the best model and the report, and return the report."""
    best_model, report_df = experiments.grid_search_forest(split_df)
    save_model(split_df.sparkSession, best_model, warehouse.tuned_forest)
    write_csv(report_df, warehouse.report(FOREST_SEARCH_REPORT))
    return report_df


def score_trips(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    warehouse: Warehouse,
    output_path: str,
) -> DataFrame:
    """Predict the total fare of new trips with each saved trip-only model; write and return the scored table.

    Only valid trips with no missing features and with zones seen in training can be scored.
    """
    zoned_df = build_zoned_trips(
        read_trips(spark, trips_path), read_validated_zones(spark, zones_path)
    )
    scored_df = with_predictions(
        zoned_df.dropna(subset=TRIP_FEATURES.columns),
        load_fare_models(spark, warehouse),
    )
    write_table(scored_df, output_path)
    return read_output(spark, output_path, scored_df.schema)


def save_fare_models(
    spark: SparkSession, models: Mapping[str, PipelineModel], warehouse: Warehouse
) -> None:
    """Save each trip-only model under its own name."""
    save_tasks = [
        partial(save_model, spark, model, warehouse.fare_model(name))
        for name, model in models.items()
    ]
    run_concurrently(spark, save_tasks)


def load_fare_models(
    spark: SparkSession, warehouse: Warehouse
) -> dict[str, PipelineModel]:
    """Load the three saved trip-only models, keyed by name."""
    load_tasks = [
        partial(load_model, spark, warehouse.fare_model(name)) for name in FARE_MODELS
    ]
    return dict(zip(FARE_MODELS, run_concurrently(spark, load_tasks), strict=True))

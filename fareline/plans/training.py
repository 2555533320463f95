"""Queries for training and evaluating the fare models."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.jobs import forecasting, refresh, training
from fareline.jobs.cleaning import clean_trips
from fareline.jobs.integration import publish_integrated
from fareline.models import diagnostics, estimators, experiments, tariff
from fareline.models.features import TRIP_FEATURES, WEATHER_FEATURES
from fareline.models.training import TrainingSet, load_fitted_model, predict_rows
from fareline.operators.sampling import held_out_side, training_side
from fareline.operators.trips import build_zoned_trips
from fareline.plans.features import (
    split_weather_rows,
    split_trips,
    materialize_weather_split,
)
from fareline.plans.sql_views import build_statement
from fareline.sources.sinks import save_model
from fareline.sources.tables import DataFolder
from fareline.sources.warehouse import Warehouse
from fareline.sources.workspace import new_work_dir


def fare_model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the trips, then cross-validate, compare and save the linear, random forest and GBT models."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(new_work_dir(spark, "fare-models"))
    clean_trips(spark, data.path("taxi_trips"), data.path("taxi_zones"), warehouse)
    return training.train_fare_models(spark, warehouse)


def weather_model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the integrated table, then train, evaluate and save the weather-aware random forest."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(new_work_dir(spark, "weather-model"))
    publish_integrated(
        build_zoned_trips(data.trips, data.zones), data.weather, warehouse
    )
    return training.train_weather_model(spark, warehouse)


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trip stages of a refresh, resume it for the weather stages, and list the outputs."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(new_work_dir(spark, "refresh"))
    input_paths = [
        data.path(table) for table in ("taxi_trips", "taxi_zones", "daily_weather")
    ]
    refresh.run_stages(spark, *input_paths, warehouse, last_stage=2)
    return refresh.refresh(spark, *input_paths, warehouse)


FULL_REFRESH_RUN_SQL = build_statement("""
    SELECT 'cleaned_trips' AS output, 1 AS stage, count(*) AS item_count FROM valid_trips
    UNION ALL SELECT 'borough_summary', 1, count(*) FROM (SELECT DISTINCT pu_borough FROM zoned_trips)
    UNION ALL SELECT 'fare_models', 2, 3
    UNION ALL SELECT 'integrated_data', 3, count(*) FROM trip_pairs
    UNION ALL SELECT 'weather_model', 4, 1
""")


def saved_fare_models_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the three trip-only models, then score every held-out trip."""
    split_df = split_trips(DataFolder(spark, data_dir))
    warehouse = Warehouse(new_work_dir(spark, "fare-models"))
    models = TrainingSet(training_side(split_df), TRIP_FEATURES).fit_each(
        estimators.fare_learners()
    )
    training.save_fare_models(spark, models, warehouse)
    scored_df = diagnostics.with_predictions(
        held_out_side(split_df), training.load_fare_models(spark, warehouse)
    )
    return scored_df.select(
        "trip_id", "total_amount", *(f"{name}_prediction" for name in models)
    )


def saved_weather_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the weather model, then score every held-out trip-weather pair."""
    split_df = materialize_weather_split(DataFolder(spark, data_dir), "trip_id")
    warehouse = Warehouse(new_work_dir(spark, "weather-model"))
    save_model(spark, _fit_weather_forest(split_df), warehouse.weather_model)
    model = load_fitted_model(spark, warehouse.weather_model, WEATHER_FEATURES)
    scored_df = predict_rows(
        model, held_out_side(split_df), "trip_id", "station", "prcp", "total_amount"
    )
    return scored_df.withColumn("residual", F.col("total_amount") - F.col("prediction"))


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest's tree count and depth by cross-validation; refit, evaluate and save the best model."""
    warehouse = Warehouse(new_work_dir(spark, "forest-search"))
    return training.publish_best_forest(
        split_trips(DataFolder(spark, data_dir)), warehouse
    )


def weather_feature_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear and random forest models with and without weather features, all else being equal."""
    regressors = {
        "linear": estimators.linear(),
        "forest": estimators.build_weather_forest(),
    }
    return experiments.evaluate_weather_uplift(
        split_weather_rows(DataFolder(spark, data_dir)), regressors
    )


def boosting_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and held-out error per boosting iteration to show how many trees are needed."""
    return experiments.compute_boosting_curve(split_trips(DataFolder(spark, data_dir)))


def linear_fare_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's coefficients for distance, passenger count, hour, weekday and each zone."""
    return tariff.fit_linear_coefficients(
        training_side(split_trips(DataFolder(spark, data_dir))), TRIP_FEATURES
    )


def fare_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weather model's held-out error by pickup borough, time bin and rain condition."""
    split_df = materialize_weather_split(
        DataFolder(spark, data_dir), "pu_borough", "time_bin"
    )
    return diagnostics.error_by_segment(
        _fit_weather_forest(split_df), held_out_side(split_df)
    )


def weather_model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of each trip, weather and zone feature in the weather model."""
    model = _fit_weather_forest(materialize_weather_split(DataFolder(spark, data_dir)))
    return diagnostics.feature_importance(spark, model, WEATHER_FEATURES)


def zone_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save per-zone daily pickup models on weekday and weather, then forecast the last 20% of days."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(new_work_dir(spark, "demand"))
    input_paths = [
        data.path(table) for table in ("taxi_trips", "taxi_zones", "daily_weather")
    ]
    return forecasting.train_demand_models(spark, *input_paths, warehouse)


def _fit_weather_forest(materialized_df: DataFrame) -> PipelineModel:
    return TrainingSet(
        training_side(materialized_df), WEATHER_FEATURES, is_stored=True
    ).fit(estimators.build_weather_forest())

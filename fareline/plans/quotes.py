"""Queries that train the quote models and use them to predict fares for tool calls."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.concurrency import run_concurrently
from fareline.jobs import quoting, retraining, serving
from fareline.jobs.cleaning import publish_zone_metrics
from fareline.jobs.integration import publish_insights, publish_integrated
from fareline.models import quotes
from fareline.models.features import BASIC_QUOTE_FEATURES, LABEL
from fareline.models.quote_training import backtest, fit_quote_model
from fareline.models.quotes import BASIC, WEATHER
from fareline.operators.insights import aggregate_trip_weather_totals
from fareline.operators.places import build_place_index
from fareline.operators.requests import build_model_inputs, with_route
from fareline.operators.routes import (
    build_history_from_pairs,
    route_distances,
    build_weighted_history,
)
from fareline.operators.sampling import with_stable_split
from fareline.operators.trips import build_timed_trips, with_zone
from fareline.operators.weather import join_weather_reports
from fareline.plans.sql_views import number_sql, build_statement
from fareline.sources.tables import DataFolder
from fareline.sources.warehouse import Warehouse
from fareline.sources.workspace import materialize, new_work_dir


def quote_model_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the integrated table, both quote models and route distances, and return the fit metrics."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(new_work_dir(spark, "quote-models"))
    null_zone_trips_df = build_timed_trips(data.trips).withColumn(
        "pu_zone", F.lit(None).cast("string")
    )
    publish_integrated(null_zone_trips_df, data.weather, warehouse)
    return quoting.build_quote_models(spark, warehouse)


def quote_model_retraining_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the basic quote model for each month, promoting candidates that outperform the serving model."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(new_work_dir(spark, "retraining"))
    return retraining.retrain_basic_model(
        spark, data.path("taxi_trips"), data.path("daily_weather"), warehouse
    )


def quote_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both quote models on the test set using actual and estimated trip distances."""
    data = DataFolder(spark, data_dir)
    return backtest(
        _history(
            _materialize_trips(
                with_stable_split(build_timed_trips(data.trips)), "split"
            ),
            data,
            WEATHER,
        )
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model inputs from fare requests: both zones, distance and its source, hour and precipitation."""
    data = DataFolder(spark, data_dir)
    return build_model_inputs(
        _build_routed_requests(build_timed_trips(data.trips), data)
    )


REQUEST_FEATURES_SQL = build_statement(f"""
    SELECT request_id,
        unnest(CASE tool_name WHEN 'predict_fare_basic' THEN [14] WHEN 'compare_models' THEN [17]
            WHEN 'predict_fare_weather' THEN [coalesce(travel_hour, 14)]
            WHEN 'optimize_travel_time' THEN [9, 14, 19] END) AS hour,
        pulocationid, dolocationid, coalesce(stated, avg_distance, 5) AS distance,
        CASE WHEN stated IS NOT NULL THEN 'request' WHEN avg_distance IS NOT NULL THEN 'history'
            ELSE 'default' END AS distance_source,
        3 AS day_of_week,
        CASE tool_name WHEN 'predict_fare_weather' THEN if(contains(lower(weather), 'rain'), 0.5, 0)
            WHEN 'compare_models' THEN 0.5 WHEN 'optimize_travel_time' THEN 0 END::DOUBLE AS prcp
    FROM (
        SELECT r.*, coalesce(o.locationid, 1) AS pulocationid, coalesce(d.locationid, 1) AS dolocationid,
            if(tool_name LIKE 'predict%', {number_sql("distance_text")}, NULL) AS stated
        FROM fare_requests r
        LEFT JOIN resolved_places o ON o.typed = origin
        LEFT JOIN resolved_places d ON d.typed = destination
    ) LEFT JOIN route_means USING (pulocationid, dolocationid)
""")


def quote_basic_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fare estimate and reply for each basic fare request."""
    return quotes.basic_quotes(*_prepare_requests_and_models(spark, data_dir, BASIC))


def quote_weather_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fare estimate and reply for each weather fare request, using its hour and weather."""
    return quotes.weather_quotes(
        *_prepare_requests_and_models(spark, data_dir, WEATHER)
    )


def compare_rain_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each comparison request with the basic model, and with the weather model in rainy and dry conditions."""
    return quotes.rain_comparisons(
        *_prepare_requests_and_models(spark, data_dir, BASIC, WEATHER)
    ).drop("reply")


def cheapest_travel_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fares at 09:00, 14:00 and 19:00 for each travel-time request and flag the cheapest hour."""
    return quotes.cheapest_hours(
        *_prepare_requests_and_models(spark, data_dir, WEATHER)
    )


def route_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the price table for every observed route at every hour, in dry and rainy conditions."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(new_work_dir(spark, "price-grid"))
    publish_for_quotes(data, warehouse, WEATHER)
    return quoting.build_price_grid(spark, warehouse)


def answer_mixed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the models and tables for all six tools, then write a status and reply for each logged call."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(new_work_dir(spark, "desk"))
    publish_for_all_tools(data, warehouse)
    return serving.answer_requests(
        spark,
        data.path("fare_requests"),
        data.path("taxi_zones"),
        warehouse,
        output_path=new_work_dir(spark, "replies"),
        aliases_path=data.path("zone_aliases"),
    )


def publish_for_all_tools(data: DataFolder, warehouse: Warehouse) -> None:
    """Publish the models and tables required by all six tools directly from the input tables."""
    trips = _materialize_trips(build_timed_trips(data.trips), "time_bin")
    tasks = [
        partial(publish_for_quotes, data, warehouse, BASIC, WEATHER, trips=trips),
        partial(publish_zone_metrics, with_zone(trips, data.zones), warehouse),
        partial(
            publish_insights,
            aggregate_trip_weather_totals(trips, data.weather),
            warehouse,
        ),
    ]
    run_concurrently(data.spark, tasks)


def publish_for_quotes(
    data: DataFolder, warehouse: Warehouse, *models: str, trips: DataFrame | None = None
) -> None:
    """Publish the named quote models and route distances from the input tables, reusing parsed ``trips`` if given."""
    trips = (
        _materialize_trips(build_timed_trips(data.trips)) if trips is None else trips
    )
    tasks = [
        partial(
            quoting.publish_quote_model, _history(trips, data, name), name, warehouse
        )
        for name in models
    ]
    run_concurrently(
        data.spark,
        [
            *tasks,
            partial(quoting.publish_route_distances, _history(trips, data), warehouse),
        ],
    )


def _materialize_trips(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize the trip columns needed for route history so downstream tasks do not parse them again."""
    return materialize(
        trips.select(*BASIC_QUOTE_FEATURES.columns, LABEL, "join_date", *extra_columns),
        "timed-trips",
    )


def _history(trips: DataFrame, data: DataFolder, model: str = BASIC) -> DataFrame:
    """Build route history: one row per trip and weather report for the weather model, weighted rows otherwise."""
    if model == WEATHER:
        return build_history_from_pairs(join_weather_reports(trips, data.weather))
    return build_weighted_history(trips, data.weather)


def _build_routed_requests(trips: DataFrame, data: DataFolder) -> DataFrame:
    distances_df = materialize(
        route_distances(_history(trips, data)), "route-distances"
    )
    return with_route(
        data.requests, build_place_index(data.zones, data.aliases), distances_df
    )


def _prepare_requests_and_models(
    spark: SparkSession, data_dir: str, *models: str
) -> list:
    data = DataFolder(spark, data_dir)
    trips = _materialize_trips(build_timed_trips(data.trips))
    fit_tasks = [
        partial(fit_quote_model, _history(trips, data, name), name) for name in models
    ]
    return run_concurrently(
        spark, [partial(_build_routed_requests, trips, data), *fit_tasks]
    )

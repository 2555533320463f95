"""Forecast daily pickups per zone for demand planning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.jobs.cleaning import read_validated_zones
from fareline.models.demand import (
    DEMAND_MODEL_SCHEMA,
    count_daily_pickups,
    build_daily_weather_features,
    fit_demand_models,
    forecast_demand,
)
from fareline.operators.sampling import TRAIN_PERCENT
from fareline.operators.trips import build_timed_trips
from fareline.sources.sinks import read_output, write_table
from fareline.sources.tables import read_trips, read_weather
from fareline.sources.warehouse import Warehouse
from fareline.sources.workspace import materialize


def train_demand_models(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    weather_path: str,
    warehouse: Warehouse,
) -> DataFrame:
    """Train and save a demand model per zone; write and return holdout forecasts alongside the actual counts.

    Only days with both a trip and a weather report are used. The earliest 80% form the training set, and the rest
    are held out.
    """
    zones = read_validated_zones(spark, zones_path)
    pickups = materialize(
        count_daily_pickups(build_timed_trips(read_trips(spark, trips_path))),
        "daily-pickups",
    )
    features = materialize(
        build_daily_weather_features(read_weather(spark, weather_path)).join(
            pickups, "day", "left_semi"
        ),
        "days",
    )
    dates = sorted(row.day for row in features.collect())
    is_held_out = F.col("day") >= (
        dates[len(dates) * TRAIN_PERCENT // 100] if dates else None
    )
    write_table(
        fit_demand_models(pickups, features.filter(~is_held_out), zones),
        warehouse.demand_models,
    )

    forecasts = forecast_demand(
        read_output(spark, warehouse.demand_models, DEMAND_MODEL_SCHEMA),
        features.filter(is_held_out),
    )
    backtest = forecasts.join(
        pickups.withColumnRenamed("day", "forecast_date"),
        ["locationid", "forecast_date"],
        "left",
    )
    backtest = backtest.fillna({"trips": 0}).select(
        "locationid", "forecast_date", "trips", "baseline", "forecast"
    )
    write_table(backtest, warehouse.demand_forecasts)
    return read_output(spark, warehouse.demand_forecasts, backtest.schema)


def forecast_days(
    spark: SparkSession, weather_path: str, warehouse: Warehouse, output_path: str
) -> DataFrame:
    """Predict daily pickups per zone from a weather forecast using the saved models; write and return the result."""
    models = read_output(spark, warehouse.demand_models, DEMAND_MODEL_SCHEMA)
    forecasts = forecast_demand(
        models, build_daily_weather_features(read_weather(spark, weather_path))
    )
    write_table(forecasts, output_path)
    return read_output(spark, output_path, forecasts.schema)

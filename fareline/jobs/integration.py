"""Join the cleaned trips with daily weather reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fareline.concurrency import run_concurrently
from fareline.jobs.cleaning import read_cleaned_trips
from fareline.operators import insights
from fareline.operators.weather import build_integrated_table
from fareline.sources import schemas
from fareline.sources.sinks import read_output, write_csv, write_table
from fareline.sources.tables import read_weather
from fareline.sources.warehouse import Warehouse
from fareline.sources.workspace import materialize

INSIGHTS = {
    "rain_impact": insights.rain_impact,
    "temperature_demand": insights.temperature_demand,
    "snow_impact": insights.snow_impact,
    "weather_stats": insights.weather_stats,
}


def integrate_weather(
    spark: SparkSession, weather_path: str, warehouse: Warehouse
) -> DataFrame:
    """Write the joined trip-weather table and the insights derived from it; return the table."""
    integrated = publish_integrated(
        read_cleaned_trips(spark, warehouse),
        read_weather(spark, weather_path),
        warehouse,
    )
    publish_insights(insights.aggregate_integrated_totals(integrated), warehouse)
    return integrated


def publish_integrated(
    zoned_trips: DataFrame, weather: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write one row per trip and weather report, joined on pickup date, and return the written data."""
    write_table(build_integrated_table(zoned_trips, weather), warehouse.integrated_data)
    return read_integrated(zoned_trips.sparkSession, warehouse)


def read_integrated(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Read the joined trip-weather table from the warehouse."""
    return read_output(spark, warehouse.integrated_data, schemas.INTEGRATED_SCHEMA)


def publish_insights(pair_totals: DataFrame, warehouse: Warehouse) -> None:
    """Write each insight as CSV with a header. The totals are materialized once and shared by all insights."""
    totals = materialize(pair_totals, "pair-totals")
    writes = [
        partial(write_csv, build_insight(totals), warehouse.report(name))
        for name, build_insight in INSIGHTS.items()
    ]
    run_concurrently(totals.sparkSession, writes)

"""Queries that run a streaming job until all available input is processed, then return its output."""

from pyspark.sql import DataFrame, SparkSession

from fareline.models.quotes import BASIC
from fareline.plans.quotes import publish_for_all_tools, publish_for_quotes
from fareline.plans.sql_views import build_statement, time_sql
from fareline.sources.exports import unpack_exports
from fareline.sources.tables import DataFolder
from fareline.sources.warehouse import Warehouse
from fareline.sources.workspace import new_work_dir
from fareline.streaming import boroughs, cleaning, demand, quotes, weather


def stream_trip_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid trips, enrich them with time and zone columns and append them to the output."""
    data = DataFolder(spark, data_dir)
    output_dir = new_work_dir(spark, "trip-stream")
    query = cleaning.start_trip_cleaning(
        spark, data.path("taxi_trips"), data.path("taxi_zones"), output_dir
    )
    query.awaitTermination()
    zone_columns = ["pu_zone", "pu_borough", "do_zone", "do_borough"]
    return cleaning.read_streamed_trips(spark, output_dir).select(
        "trip_id",
        "received_at",
        "parsed_datetime",
        "time_bin",
        *zone_columns,
        "trip_distance",
        "total_amount",
    )


STREAM_TRIP_CLEANING_SQL = build_statement("""
    SELECT trip_id, received_at, parsed_datetime, time_bin, pu_zone, pu_borough, do_zone, do_borough,
        trip_distance, total_amount
    FROM zoned_trips
""")


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a directory of CSV exports and report loaded rows, valid trips and their total amount per pickup date."""
    export_dir = new_work_dir(spark, "exports")
    output_dir = new_work_dir(spark, "export-stream")
    unpack_exports(DataFolder(spark, data_dir).csv_lines, export_dir)
    cleaning.start_export_intake(spark, export_dir, output_dir).awaitTermination()
    return cleaning.summarize_daily_loads(cleaning.read_intake(spark, output_dir))


STREAM_CSV_INGEST_SQL = build_statement(f"""
    SELECT ({time_sql("lpep_pickup_datetime")})::DATE AS join_date, count(*) AS loaded_rows,
        count(*) FILTER (fare_amount > 0 AND trip_distance > 0) AS valid_trips,
        coalesce(sum(total_amount) FILTER (fare_amount > 0 AND trip_distance > 0), 0) AS valid_amount
    FROM checked_lines WHERE status = 'ok' GROUP BY 1
""")


def stream_borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert trip count, mean total amount and latest ``received_at`` per pickup borough from the trip stream."""
    data = DataFolder(spark, data_dir)
    output_dir = new_work_dir(spark, "borough-stream")
    query = boroughs.start_borough_summary(
        spark, data.path("taxi_trips"), data.path("taxi_zones"), output_dir
    )
    query.awaitTermination()
    return boroughs.read_streamed_summary(spark, output_dir)


STREAM_BOROUGH_SUMMARY_SQL = build_statement("""
    SELECT pu_borough, count(*) AS trips, avg(total_amount) AS avg_fare, max(received_at) AS last_received_at
    FROM zoned_trips GROUP BY pu_borough
""")


def stream_zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct trips per pickup location and hourly window, excluding late and future-dated records."""
    data = DataFolder(spark, data_dir)
    output_dir = new_work_dir(spark, "demand-stream")
    demand.start_hourly_demand(
        spark, data.path("taxi_trips"), output_dir
    ).awaitTermination()
    return demand.read_hourly_demand(spark, output_dir)


STREAM_ZONE_HOURLY_DEMAND_SQL = build_statement("""
    SELECT date_trunc('hour', parsed_datetime) AS window_start, pulocationid, time_bin,
        count(DISTINCT trip_id) AS trips
    FROM valid_trips
    WHERE pulocationid IS NOT NULL
        AND received_at BETWEEN parsed_datetime AND parsed_datetime + INTERVAL 24 HOURS
    GROUP BY ALL
""")


def stream_weather_integration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the trip and weather streams and return daily trip statistics by rain condition."""
    data = DataFolder(spark, data_dir)
    output_dir = new_work_dir(spark, "weather-stream")
    input_paths = data.path("taxi_trips"), data.path("daily_weather")
    weather.start_weather_integration(
        spark, *input_paths, output_dir
    ).awaitTermination()
    return weather.read_daily_rain_stats(spark, output_dir)


STREAM_WEATHER_INTEGRATION_SQL = build_statement("""
    SELECT join_date, condition, count(*) AS total_trips, avg(trip_distance) AS avg_distance,
        avg(total_amount) AS avg_fare
    FROM trip_pairs GROUP BY ALL
""")


def stream_fare_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the basic quote model and route distances, then score a stream of basic fare requests."""
    data = DataFolder(spark, data_dir)
    output_dir = new_work_dir(spark, "quote-stream")
    warehouse = Warehouse(new_work_dir(spark, "quote-models"))
    publish_for_quotes(data, warehouse, BASIC)
    requests_path, zones_path, aliases_path = (
        data.path(table) for table in ("fare_requests", "taxi_zones", "zone_aliases")
    )
    quotes.start_fare_quotes(
        spark, requests_path, zones_path, warehouse, output_dir, aliases_path
    ).awaitTermination()
    return quotes.read_streamed_quotes(spark, output_dir).drop("reply")


def stream_tool_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the models and tables for all six tools, then serve a stream of tool calls."""
    data = DataFolder(spark, data_dir)
    output_dir = new_work_dir(spark, "reply-stream")
    warehouse = Warehouse(new_work_dir(spark, "desk"))
    publish_for_all_tools(data, warehouse)
    requests_path, zones_path, aliases_path = (
        data.path(table) for table in ("fare_requests", "taxi_zones", "zone_aliases")
    )
    quotes.start_tool_replies(
        spark, requests_path, zones_path, warehouse, output_dir, aliases_path
    ).awaitTermination()
    return quotes.read_streamed_replies(spark, output_dir)

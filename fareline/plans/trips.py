"""Queries for trip cleaning and fare analysis."""

from pyspark.sql import DataFrame, SparkSession

from fareline.jobs import cleaning
from fareline.jobs.handover import export_rows
from fareline.operators import fares
from fareline.operators.routes import ROUTE_KEYS
from fareline.operators.trips import (
    cleaning_funnel,
    build_timed_trips,
    filter_valid_trips,
    with_zone,
    build_zoned_trips,
)
from fareline.plans.sql_views import build_statement
from fareline.sources.schemas import CLEANED_TRIPS_SCHEMA, TRIPS_SCHEMA
from fareline.sources.tables import DataFolder
from fareline.sources.warehouse import Warehouse
from fareline.sources.workspace import new_work_dir


def trip_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return valid trips with times, zones and fare deviation from the borough mean."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(new_work_dir(spark, "cleaning"))
    cleaned_df = cleaning.clean_trips(
        spark, data.path("taxi_trips"), data.path("taxi_zones"), warehouse
    )
    derived_cols = [
        name for name in CLEANED_TRIPS_SCHEMA.names if name not in TRIPS_SCHEMA.names
    ]
    return cleaned_df.select(
        "trip_id",
        *ROUTE_KEYS,
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "total_amount",
        *derived_cols
    )


TRIP_CLEANING_JOB_SQL = build_statement("""
    SELECT trip_id, pulocationid, dolocationid, passenger_count, trip_distance, fare_amount, total_amount,
        parsed_datetime, join_date, hour, day_of_week, time_bin, pu_zone, pu_borough, do_zone, do_borough,
        avg(total_amount) OVER (PARTITION BY pu_borough) AS borough_avg_fare,
        total_amount - borough_avg_fare AS fare_deviation
    FROM zoned_trips
""")


def borough_fare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the CSV report of trip count and mean total fare per pickup borough."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(new_work_dir(spark, "borough-summary"))
    return cleaning.publish_borough_summary(
        with_zone(filter_valid_trips(data.trips), data.zones), warehouse
    )


BOROUGH_FARE_SUMMARY_SQL = build_statement("""
    SELECT pu_borough, count(*) AS trips, avg(total_amount) AS avg_fare FROM zoned_trips GROUP BY pu_borough
""")


def cleaned_trips_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cleaned trips to CSV twice, overwriting the first export, and read the result back."""
    data = DataFolder(spark, data_dir)
    path = new_work_dir(spark, "trip-export")
    export_df = build_zoned_trips(data.trips, data.zones).select(
        "trip_id",
        "parsed_datetime",
        *ROUTE_KEYS,
        "passenger_count",
        "trip_distance",
        "total_amount",
        "pu_zone",
        "do_zone"
    )
    export_rows(export_df, path)
    return export_rows(export_df, path)


CLEANED_TRIPS_CSV_EXPORT_SQL = build_statement("""
    SELECT trip_id, parsed_datetime, pulocationid, dolocationid, passenger_count, trip_distance, total_amount,
        pu_zone, do_zone
    FROM zoned_trips
""")


def trip_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips by arrival month and cleaning outcome to show why rows are dropped before training."""
    data = DataFolder(spark, data_dir)
    return cleaning_funnel(data.trips, data.zones)


TRIP_CLEANING_FUNNEL_SQL = build_statement("""
    SELECT *, row_count / sum(row_count) OVER (PARTITION BY received_month) AS share
    FROM (
        SELECT date_trunc('month', received_at)::DATE AS received_month,
            CASE WHEN coalesce(fare_amount, 0) <= 0 THEN 'bad_fare'
                WHEN coalesce(trip_distance, 0) <= 0 THEN 'bad_distance'
                WHEN passenger_count IS NULL THEN 'no_passenger_count'
                WHEN parsed_datetime IS NULL THEN 'no_pickup_time'
                WHEN zone_name IS NULL THEN 'no_pickup_zone'
                WHEN coalesce(total_amount, 0) <= 0 THEN 'bad_total'
                ELSE 'kept' END AS outcome,
            count(*) AS row_count
        FROM all_trips LEFT JOIN taxi_zones ON locationid = pulocationid
        GROUP BY ALL
    )
""")


def avg_fare_by_pickup_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean total fare per pickup location ID, before any cleaning."""
    return fares.mean_fare_by_location(DataFolder(spark, data_dir).trips)


AVG_FARE_BY_PICKUP_LOCATION_SQL = build_statement("""
    SELECT pulocationid, avg(total_amount) AS avg_fare
    FROM taxi_trips WHERE pulocationid IS NOT NULL GROUP BY pulocationid
""")


def avg_fare_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean total fare of valid trips per pickup borough, without materializing any results."""
    data = DataFolder(spark, data_dir)
    return fares.mean_fare_by_borough(
        with_zone(filter_valid_trips(data.trips), data.zones)
    )


AVG_FARE_BY_BOROUGH_SQL = build_statement("""
    SELECT pu_borough, avg(total_amount) AS avg_fare FROM zoned_trips GROUP BY pu_borough
""")


def borough_fare_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far total fares deviate from the borough mean for rush-hour and off-peak trips."""
    data = DataFolder(spark, data_dir)
    return fares.fare_volatility(
        with_zone(build_timed_trips(data.trips), data.zones), data.zones
    )


BOROUGH_FARE_VOLATILITY_SQL = build_statement("""
    SELECT pu_borough, time_bin, count(*) AS trips, avg(total_amount) AS avg_fare,
        max(mean) AS borough_avg_fare, avg(abs(total_amount - mean)) AS mean_abs_deviation,
        sqrt(avg((total_amount - mean) ** 2)) AS rms_deviation
    FROM (SELECT *, avg(total_amount) OVER (PARTITION BY pu_borough) AS mean FROM zoned_trips)
    WHERE total_amount IS NOT NULL
    GROUP BY ALL
""")


def top_fare_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 trips furthest above each borough's mean total fare, as potential overcharges."""
    data = DataFolder(spark, data_dir)
    return fares.top_deviations(
        with_zone(filter_valid_trips(data.trips), data.zones), data.zones
    )


TOP_FARE_DEVIATIONS_SQL = build_statement("""
    SELECT pu_borough,
        (row_number() OVER (PARTITION BY pu_borough ORDER BY highest DESC, trip_id))::INTEGER AS position,
        trip_id, highest AS total_amount, mean AS borough_avg_fare, highest - mean AS fare_deviation
    FROM (
        SELECT pu_borough, trip_id, max(total_amount) AS highest, max(mean) AS mean
        FROM (SELECT *, avg(total_amount) OVER (PARTITION BY pu_borough) AS mean FROM zoned_trips)
        WHERE total_amount IS NOT NULL
        GROUP BY ALL
    )
    QUALIFY position <= 20
""")


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile total fare per pickup zone and time bin."""
    data = DataFolder(spark, data_dir)
    return fares.fare_quantiles(with_zone(build_timed_trips(data.trips), data.zones))

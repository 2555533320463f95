"""First pipeline stage: build the cleaned trips table and its summaries from raw trips."""

from pyspark.sql import DataFrame, SparkSession

from fareline.operators.trips import (
    borough_summary,
    filter_valid_trips,
    with_fare_deviation,
    with_zone,
    build_zoned_trips,
)
from fareline.operators.zones import require_unique_ids, rush_metrics
from fareline.sources import schemas
from fareline.sources.sinks import read_csv_output, read_output, write_csv, write_table
from fareline.sources.tables import read_trips, read_zones
from fareline.sources.warehouse import Warehouse


def clean_trips(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    warehouse: Warehouse,
    extra_types: str = "",
) -> DataFrame:
    """Write the borough summary, then write and return the cleaned trips with all input columns.

    The summary is written first and reused for the borough means, which avoids shuffling the trips.
    Extra CSV columns use the types in ``extra_types``; otherwise the narrowest type that fits all values is inferred.
    """
    raw_trips = read_trips(spark, trips_path, extra_types)
    zones = read_validated_zones(spark, zones_path)
    summary = publish_borough_summary(
        with_zone(filter_valid_trips(raw_trips), zones), warehouse
    )
    write_table(
        with_fare_deviation(build_zoned_trips(raw_trips, zones), zones, summary),
        warehouse.cleaned_trips,
    )
    return read_cleaned_trips(spark, warehouse)


def read_validated_zones(spark: SparkSession, zones_path: str) -> DataFrame:
    """Read the zone lookup and check that its join key is unique, so joins cannot duplicate trips."""
    zones = read_zones(spark, zones_path)
    require_unique_ids(zones)
    return zones


def read_cleaned_trips(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Read the cleaned trips from the warehouse."""
    return read_output(spark, warehouse.cleaned_trips, schemas.CLEANED_TRIPS_SCHEMA)


def publish_borough_summary(zoned: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the trip count and mean total per pickup borough as CSV with a header, and return the written data."""
    write_csv(borough_summary(zoned), warehouse.borough_summary)
    return read_borough_summary(zoned.sparkSession, warehouse)


def read_borough_summary(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Read the borough summary from the warehouse."""
    return read_csv_output(
        spark, warehouse.borough_summary, schemas.BOROUGH_SUMMARY_SCHEMA
    )


def publish_zone_metrics(zoned: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the rush-hour metrics served by the zone tool, and return the written data."""
    write_table(rush_metrics(zoned), warehouse.zone_metrics)
    return read_output(
        zoned.sparkSession, warehouse.zone_metrics, schemas.ZONE_METRICS_SCHEMA
    )


def build_zone_metrics(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compute and write rush-hour metrics per zone from the cleaned trips table."""
    return publish_zone_metrics(read_cleaned_trips(spark, warehouse), warehouse)

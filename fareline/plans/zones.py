"""Queries for city planners: demand, prices and traffic per zone."""

from pyspark.sql import DataFrame, SparkSession

from fareline.jobs.cleaning import publish_zone_metrics
from fareline.operators import fares, zones
from fareline.operators.trips import (
    build_timed_trips,
    filter_valid_trips,
    with_zone,
    build_zoned_trips,
)
from fareline.plans.sql_views import build_statement
from fareline.sources.tables import DataFolder
from fareline.sources.warehouse import Warehouse
from fareline.sources.workspace import new_work_dir


def zone_rush_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the zone tool's metrics: rush-hour trip count and mean total fare per pickup zone."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(new_work_dir(spark, "zone-metrics"))
    return publish_zone_metrics(
        with_zone(build_timed_trips(data.trips), data.zones), warehouse
    )


ZONE_RUSH_METRICS_SQL = build_statement("SELECT * FROM rush_figures")


def location_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and drop-offs per location ID, including IDs not in the zone lookup and zones with no trips."""
    data = DataFolder(spark, data_dir)
    return zones.location_traffic(filter_valid_trips(data.trips), data.zones)


LOCATION_TRAFFIC_SQL = build_statement("""
    SELECT id AS locationid, if(locationid IS NULL, id::VARCHAR, zone_name) AS location_name,
        locationid IS NOT NULL AS is_listed, pickups, dropoffs, dropoffs - pickups AS net_inflow
    FROM (
        SELECT id,
            (SELECT count(*) FROM valid_trips WHERE pulocationid = id) AS pickups,
            (SELECT count(*) FROM valid_trips WHERE dolocationid = id) AS dropoffs
        FROM (
            SELECT locationid AS id FROM taxi_zones
            UNION SELECT pulocationid FROM valid_trips
            UNION SELECT dolocationid FROM valid_trips
        )
        WHERE id IS NOT NULL
    ) LEFT JOIN taxi_zones ON locationid = id
""")


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the borough origin-destination matrix for rush-hour and off-peak trips."""
    data = DataFolder(spark, data_dir)
    return zones.borough_flows(build_zoned_trips(data.trips, data.zones))


BOROUGH_FLOW_MATRIX_SQL = build_statement("""
    SELECT pu_borough, do_borough, time_bin, count(*) AS trips,
        count(*) / sum(count(*)) OVER (PARTITION BY pu_borough, time_bin) AS origin_share,
        avg(trip_distance) AS avg_distance, avg(total_amount) AS avg_fare
    FROM zoned_trips GROUP BY pu_borough, do_borough, time_bin
""")


def zone_weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each zone's pickups for all 168 hours of the week and flag the peak hour."""
    data = DataFolder(spark, data_dir)
    return zones.weekly_demand(build_timed_trips(data.trips), data.zones)


ZONE_WEEKLY_DEMAND_PROFILE_SQL = build_statement("""
    SELECT *, trips > 0 AND 1 = row_number() OVER (
        PARTITION BY locationid ORDER BY trips DESC, day_of_week, hour
    ) AS is_peak
    FROM (
        SELECT locationid, w.day_of_week, w.hour, count(trip_id) AS trips, avg(total_amount) AS avg_fare
        FROM (
            SELECT locationid, (slot // 24 + 1)::INTEGER AS day_of_week, (slot % 24)::INTEGER AS hour
            FROM (SELECT locationid, unnest(range(168)) AS slot FROM taxi_zones)
        ) w
        LEFT JOIN valid_trips t
            ON pulocationid = locationid AND t.day_of_week = w.day_of_week AND t.hour = w.hour
        GROUP BY ALL
    )
""")


def zone_rush_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rush-hour and off-peak fare per mile for each pickup zone."""
    data = DataFolder(spark, data_dir)
    return fares.rush_premium(with_zone(build_timed_trips(data.trips), data.zones))


ZONE_RUSH_PREMIUM_SQL = build_statement("""
    SELECT pu_zone, count(*) FILTER (rush) AS rush_trips, count(*) FILTER (NOT rush) AS off_peak_trips,
        sum(total_amount) FILTER (rush) / sum(trip_distance) FILTER (rush) AS rush_per_mile,
        sum(total_amount) FILTER (NOT rush) / sum(trip_distance) FILTER (NOT rush) AS off_peak_per_mile,
        rush_per_mile / nullif(off_peak_per_mile, 0) AS premium_ratio
    FROM (
        SELECT pu_zone, trip_distance, total_amount::DECIMAL(28, 12) AS total_amount,
            time_bin = 'Rush_Hour' AS rush
        FROM zoned_trips WHERE total_amount IS NOT NULL
    )
    GROUP BY pu_zone
""")


def zone_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rush-hour and off-peak trip speeds for each pickup zone."""
    data = DataFolder(spark, data_dir)
    return zones.congestion(with_zone(build_timed_trips(data.trips), data.zones))


ZONE_CONGESTION_SQL = build_statement("""
    SELECT pu_zone, count(*) FILTER (rush) AS rush_trips, count(*) FILTER (NOT rush) AS off_peak_trips,
        3600 * sum(trip_distance) FILTER (rush) / sum(seconds) FILTER (rush) AS rush_mph,
        3600 * sum(trip_distance) FILTER (NOT rush) / sum(seconds) FILTER (NOT rush) AS off_peak_mph,
        off_peak_mph / rush_mph AS congestion_ratio
    FROM (SELECT *, time_bin = 'Rush_Hour' AS rush FROM zoned_trips WHERE seconds BETWEEN 1 AND 10800)
    GROUP BY pu_zone
""")

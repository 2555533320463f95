"""Queries that incrementally update stored tables, batched by arrival month."""

from pyspark.sql import DataFrame, SparkSession

from fareline.jobs.current_trips import upsert_trips
from fareline.jobs.route_table import merge_routes
from fareline.plans.sql_views import build_statement
from fareline.sources.tables import DataFolder
from fareline.sources.workspace import new_work_dir


def incremental_trip_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current valid trips after monthly upserts that handle duplicates, late data, corrections and voids."""
    trips_path = DataFolder(spark, data_dir).path("taxi_trips")
    return upsert_trips(spark, trips_path, new_work_dir(spark, "current-trips"))


INCREMENTAL_TRIP_UPSERT_SQL = build_statement("""
    SELECT * FROM (
        SELECT trip_id, received_at, total_amount, fare_amount, trip_distance, pulocationid, dolocationid,
            parsed_datetime
        FROM all_trips
        QUALIFY 1 = row_number() OVER (
            PARTITION BY trip_id
            ORDER BY received_at DESC, total_amount DESC NULLS LAST, fare_amount DESC NULLS LAST,
                trip_distance DESC NULLS LAST, pulocationid DESC NULLS LAST, dolocationid DESC NULLS LAST,
                parsed_datetime DESC NULLS LAST
        )
    )
    WHERE fare_amount > 0 AND trip_distance > 0
""")


def route_distance_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge monthly batches into the route distance table and return its change log."""
    data = DataFolder(spark, data_dir)
    table_path = new_work_dir(spark, "route-table")
    return merge_routes(
        spark, data.path("taxi_trips"), data.path("daily_weather"), table_path
    ).drop("batch")


ROUTE_DISTANCE_MERGE_SQL = build_statement("""
    SELECT batch_month, pulocationid, dolocationid,
        if(row_number() OVER so_far = 1, 'insert', 'update') AS action, count(*) AS new_rows,
        (sum(count(*)) OVER so_far)::BIGINT AS history_rows,
        sum(sum(trip_distance)) OVER so_far / history_rows AS avg_distance
    FROM (SELECT *, date_trunc('month', received_at)::DATE AS batch_month FROM route_history)
    GROUP BY batch_month, pulocationid, dolocationid
    WINDOW so_far AS (PARTITION BY pulocationid, dolocationid ORDER BY batch_month)
""")

"""Clean and enrich raw taximeter trip records."""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.barriers import pushdown_barrier
from fareline.functions.labels import is_valid_trip, month_of, time_bin
from fareline.functions.measures import SECONDS_PER_HOUR
from fareline.functions.parsing import (
    is_valid_meter_time,
    readable_date,
    readable_hour,
    readable_seconds,
    readable_time,
)
from fareline.sources.schemas import NATIVE_TIMESTAMP_COLUMNS
from fareline.sources.workspace import broadcast_if_small

MAX_TRIP_DURATION_SECONDS = 3 * SECONDS_PER_HOUR

PICKUP_TIME_COLUMN = "lpep_pickup_datetime"


def filter_valid_trips(raw_trips: DataFrame) -> DataFrame:
    """Keep records with a positive fare and distance, without deduplicating."""
    return raw_trips.filter(is_valid_trip())


def pickup_time(raw_trips: DataFrame) -> Column:
    """Return the local pickup time from the native timestamp column if present, else parse the string."""
    return (
        F.col(NATIVE_TIMESTAMP_COLUMNS[PICKUP_TIME_COLUMN])
        if NATIVE_TIMESTAMP_COLUMNS[PICKUP_TIME_COLUMN] in raw_trips.columns
        else readable_time(PICKUP_TIME_COLUMN)
    )


def build_timed_trips(raw_trips: DataFrame) -> DataFrame:
    """Return valid trips with their pickup time, date, hour, weekday (Sunday is 1) and time bin.

    Trips with an unparseable pickup time are kept with null time fields and classified as off-peak.
    """
    pickup_ts = pickup_time(raw_trips)
    has_native_ts = NATIVE_TIMESTAMP_COLUMNS[PICKUP_TIME_COLUMN] in raw_trips.columns
    time_cols = {
        "parsed_datetime": pickup_ts,
        "join_date": (
            pickup_ts.cast("date")
            if has_native_ts
            else readable_date(PICKUP_TIME_COLUMN)
        ),
        "hour": (
            F.hour(pickup_ts) if has_native_ts else readable_hour(PICKUP_TIME_COLUMN)
        ),
    }
    category_cols = {
        "day_of_week": F.dayofweek("join_date"),
        "time_bin": time_bin(F.col("hour")),
    }
    return (
        filter_valid_trips(raw_trips).withColumns(time_cols).withColumns(category_cols)
    )


def with_duration(trips: DataFrame) -> DataFrame:
    """Add the trip duration as ``seconds`` and drop trips with a null or out-of-range duration."""
    seconds = readable_seconds("lpep_dropoff_datetime") - readable_seconds(
        "lpep_pickup_datetime"
    )
    trips_with_duration = trips.withColumn("seconds", pushdown_barrier(seconds))
    return trips_with_duration.filter(
        F.col("seconds").between(1, MAX_TRIP_DURATION_SECONDS)
    )


def with_zone(
    df: DataFrame, zones: DataFrame, prefix: Literal["pu", "do"] = "pu"
) -> DataFrame:
    """Add ``<prefix>_zone`` and ``<prefix>_borough`` for the pickup or drop-off; null for unmatched ids."""
    lookup = zones.select(
        F.col("locationid").alias("listed_id"),
        F.col("zone_name").alias(f"{prefix}_zone"),
        F.col("borough").alias(f"{prefix}_borough"),
    )
    join_cond = F.col(f"{prefix}locationid") == lookup["listed_id"]
    return (
        df.drop(*lookup.columns[1:])
        .join(broadcast_if_small(lookup), join_cond, "left")
        .drop(lookup["listed_id"])
    )


def build_zoned_trips(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return valid trips with time columns and both zones. Stateless, so it also supports streaming."""
    return with_zone(with_zone(build_timed_trips(raw_trips), zones, "pu"), zones, "do")


def borough_summary(zoned_trips: DataFrame) -> DataFrame:
    """Compute trip count and mean total amount per pickup borough; unknown boroughs are grouped as null."""
    return zoned_trips.groupBy("pu_borough").agg(
        F.count("*").alias("trips"), F.avg("total_amount").alias("avg_fare")
    )


def join_boroughs(
    zoned_trips: DataFrame, borough_stats: DataFrame, zones: DataFrame
) -> DataFrame:
    """Left join a table with one row per ``pu_borough``, using null-safe equality on the join key."""
    lookup = broadcast_if_small(
        borough_stats.withColumnRenamed("pu_borough", "borough_key"), bounded_by=zones
    )
    return zoned_trips.join(
        lookup, F.col("pu_borough").eqNullSafe(F.col("borough_key")), "left"
    ).drop("borough_key")


def with_fare_deviation(
    zoned_trips: DataFrame, zones: DataFrame, summary: DataFrame | None = None
) -> DataFrame:
    """Add the pickup borough's mean total amount and each trip's deviation from it.

    A window over the borough would shuffle all trips into a few partitions. Aggregating the means
    and joining them back avoids shuffling the trips. Pass ``summary`` if it is already computed.
    """
    summary = borough_summary(zoned_trips) if summary is None else summary
    means = summary.select("pu_borough", F.col("avg_fare").alias("borough_avg_fare"))
    deviation = F.col("total_amount") - F.col("borough_avg_fare")
    return join_boroughs(zoned_trips, means, zones).withColumn(
        "fare_deviation", deviation
    )


def cleaning_funnel(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count raw records per month received by the first fare-model cleaning rule they fail, or ``kept``."""
    rules = {
        "bad_fare": F.col("fare_amount") > 0,
        "bad_distance": F.col("trip_distance") > 0,
        "no_passenger_count": F.col("passenger_count").isNotNull(),
        "no_pickup_time": is_valid_meter_time("lpep_pickup_datetime"),
        "no_pickup_zone": F.col("pu_zone").isNotNull(),
        "bad_total": F.col("total_amount") > 0,
    }
    violations = [
        F.when(~predicate.eqNullSafe(True), outcome)
        for outcome, predicate in rules.items()
    ]
    counts = (
        with_zone(raw_trips, zones)
        .groupBy(
            month_of("received_at").alias("received_month"),
            F.coalesce(*violations, F.lit("kept")).alias("outcome"),
        )
        .agg(F.count("*").alias("row_count"))
    )
    month_total = F.sum("row_count").over(Window.partitionBy("received_month"))
    return counts.withColumn("share", F.col("row_count") / month_total)

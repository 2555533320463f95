"""Zone lookup helpers and planning reports on demand and traffic per zone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.errors import InvalidInputError
from fareline.functions.labels import RUSH_HOUR, time_bin_conditions
from fareline.functions.measures import miles_per_hour
from fareline.operators.trips import with_duration
from fareline.sources.workspace import broadcast_if_small


def require_unique_ids(zones: DataFrame) -> None:
    """Raise if the lookup has duplicate location ids, since joining it would duplicate trips."""
    duplicates = (
        zones.dropna(subset="locationid")
        .groupBy("locationid")
        .count()
        .filter(F.col("count") > 1)
    )
    duplicate_ids = [
        str(row.locationid) for row in duplicates.orderBy("locationid").collect()
    ]
    if duplicate_ids:
        raise InvalidInputError(
            f"The zone lookup repeats the location ids {', '.join(duplicate_ids)}"
        )


def with_zone_name(df: DataFrame, zones: DataFrame, output_col: str) -> DataFrame:
    """Add a display name for ``locationid``: its zone name, or the id as a string if not in the lookup."""
    lookup = zones.select("locationid", F.struct("zone_name").alias(output_col))
    zone = F.col(output_col)
    display_name = F.when(zone.isNull(), F.col("locationid").cast("string")).otherwise(
        zone["zone_name"]
    )
    return df.join(broadcast_if_small(lookup), "locationid", "left").withColumn(
        output_col, display_name
    )


def rush_metrics(zoned_trips: DataFrame) -> DataFrame:
    """Compute the rush-hour trip count and mean total amount per pickup zone name."""
    return (
        zoned_trips.filter(F.col("time_bin") == RUSH_HOUR)
        .groupBy("pu_zone")
        .agg(F.count("*").alias("trip_count"), F.avg("total_amount").alias("avg_fare"))
    )


def location_traffic(valid_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups and drop-offs for every location id in the lookup or the trips, in one scan."""
    traffic = (
        valid_trips.select(
            F.posexplode(F.array("pulocationid", "dolocationid")).alias(
                "end", "locationid"
            )
        )
        .filter(F.col("locationid").isNotNull())
        .groupBy("locationid")
        .agg(
            F.count_if(F.col("end") == 0).alias("pickups"),
            F.count_if(F.col("end") == 1).alias("dropoffs"),
        )
    )
    lookup = zones.select("locationid", "zone_name", F.lit(True).alias("is_listed"))
    display_name = F.when(F.col("is_listed"), F.col("zone_name")).otherwise(
        F.col("locationid").cast("string")
    )
    return (
        traffic.join(lookup, "locationid", "full")
        .fillna({"is_listed": False, "pickups": 0, "dropoffs": 0})
        .select(
            "locationid",
            display_name.alias("location_name"),
            "is_listed",
            "pickups",
            "dropoffs",
        )
        .withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))
    )


def borough_flows(zoned_trips: DataFrame) -> DataFrame:
    """Aggregate trips by borough pair and time bin, with each destination's share of the origin's trips."""
    origin_window = Window.partitionBy("pu_borough", "time_bin")
    return (
        zoned_trips.groupBy("pu_borough", "do_borough", "time_bin")
        .agg(
            F.count("*").alias("trips"),
            F.avg("trip_distance").alias("avg_distance"),
            F.avg("total_amount").alias("avg_fare"),
        )
        .withColumn("origin_share", F.col("trips") / F.sum("trips").over(origin_window))
        .select(
            "pu_borough",
            "do_borough",
            "time_bin",
            "trips",
            "origin_share",
            "avg_distance",
            "avg_fare",
        )
    )


def weekly_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups for all 168 hours of the week for each zone in the lookup, and flag its peak hour."""
    join_keys = ["locationid", "day_of_week", "hour"]
    grid = (
        zones.select("locationid")
        .withColumn("day_of_week", F.explode(F.sequence(F.lit(1), F.lit(7))))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    demand = trips.groupBy(
        F.col("pulocationid").alias("locationid"), "day_of_week", "hour"
    ).agg(F.count("*").alias("trips"), F.avg("total_amount").alias("avg_fare"))
    peak_window = Window.partitionBy("locationid").orderBy(
        F.desc("trips"), "day_of_week", "hour"
    )
    # The grid has no nulls. Null-safe equality only avoids a not-null scan filter that would reparse times.
    return (
        grid.join(
            demand, [grid[key].eqNullSafe(demand[key]) for key in join_keys], "left"
        )
        .select(
            *(grid[key] for key in join_keys),
            F.coalesce("trips", F.lit(0)).alias("trips"),
            "avg_fare",
        )
        .withColumn(
            "is_peak", (F.row_number().over(peak_window) == 1) & (F.col("trips") > 0)
        )
    )


def congestion(zoned_trips: DataFrame) -> DataFrame:
    """Compute the ratio of off-peak speed to rush-hour speed per pickup zone."""
    bin_conditions = time_bin_conditions()
    miles = F.col("trip_distance")
    seconds = F.col("seconds")
    counts = [
        F.count_if(condition).alias(f"{name}_trips")
        for name, condition in bin_conditions.items()
    ]
    speeds = [
        miles_per_hour(
            F.sum(F.when(condition, miles)), F.sum(F.when(condition, seconds))
        ).alias(f"{name}_mph")
        for name, condition in bin_conditions.items()
    ]
    return (
        with_duration(zoned_trips)
        .groupBy("pu_zone")
        .agg(*counts, *speeds)
        .withColumn("congestion_ratio", F.try_divide("off_peak_mph", "rush_mph"))
    )

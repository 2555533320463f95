"""Weather impact metrics based on daily means, counting each trip once regardless of station count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.labels import (
    CLEAR,
    RAINY,
    has_route,
    rain_condition,
    road_condition,
    temperature_band,
)
from fareline.functions.measures import miles_per_hour
from fareline.operators.trips import with_duration
from fareline.operators.weather import (
    MEASURES,
    rounded_daily_means,
    daily_means,
    join_on_date,
)
from fareline.sources.workspace import broadcast_if_small

# Daily means within this relative tolerance are treated as equal.
RELATIVE_TOLERANCE = 1e-12


def rain_impact_by_borough(zoned_trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute trips per day, mean distance and mean total amount by pickup borough and rain condition."""
    daily_conditions = (
        rounded_daily_means(weather)
        .select("weather_date", rain_condition().alias("condition"))
        .withColumn("days", F.count("*").over(Window.partitionBy("condition")))
    )
    return (
        join_on_date(zoned_trips, daily_conditions)
        .groupBy("pu_borough", "condition", "days")
        .agg(
            F.count("*").alias("trips"),
            (F.count("*") / F.col("days")).alias("trips_per_day"),
            F.avg("trip_distance").alias("avg_distance"),
            F.avg("total_amount").alias("avg_fare"),
        )
    )


def daily_demand_by_temperature(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute trips per day by temperature band; days without a valid temperature form a null band."""
    demand = trips.groupBy("join_date").agg(F.count("*").alias("daily_trips"))
    return (
        rounded_daily_means(weather)
        .join(demand, F.col("weather_date").eqNullSafe(F.col("join_date")), "left")
        .fillna({"daily_trips": 0})
        .groupBy(temperature_band(F.col("tavg")).alias("temp_bin"))
        .agg(
            F.count("*").alias("days"),
            F.sum("daily_trips").alias("trips"),
            F.avg("daily_trips").alias("trips_per_day"),
            F.min("daily_trips").alias("min_daily_trips"),
            F.max("daily_trips").alias("max_daily_trips"),
        )
    )


def route_rain_premium(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the ratio of rainy-day to clear-day mean total amount for routes with trips on both."""
    daily_conditions = rounded_daily_means(weather).select(
        "weather_date", rain_condition().alias("condition")
    )
    paid_trips = trips.filter(has_route() & (F.col("total_amount") > 0))
    rainy_fare, clear_fare = (
        F.when(F.col("condition") == label, F.col("total_amount"))
        for label in (RAINY, CLEAR)
    )
    return (
        join_on_date(paid_trips, daily_conditions)
        .groupBy("pulocationid", "dolocationid")
        .agg(
            F.count(rainy_fare).alias("rainy_trips"),
            F.count(clear_fare).alias("clear_trips"),
            F.avg(rainy_fare).alias("rainy_avg_fare"),
            F.avg(clear_fare).alias("clear_avg_fare"),
        )
        .filter((F.col("rainy_trips") > 0) & (F.col("clear_trips") > 0))
        .withColumn("premium_ratio", F.col("rainy_avg_fare") / F.col("clear_avg_fare"))
    )


def speeds_by_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute mean duration and speed per pickup hour on snowy, rainy and clear days."""
    daily_conditions = rounded_daily_means(weather).select(
        "weather_date", road_condition().alias("condition")
    )
    return (
        join_on_date(with_duration(trips), daily_conditions)
        .groupBy("condition", "hour")
        .agg(
            F.count("*").alias("trips"),
            (F.avg("seconds") / 60).alias("avg_minutes"),
            miles_per_hour(F.sum("trip_distance"), F.sum("seconds")).alias("mph"),
        )
    )


def demand_correlation(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and regression slope of daily trips per location and weather measure.

    Days without trips count as zeros. Because the readings are mean-centred, those days contribute
    nothing to the sums over trips, which avoids a cross join of all locations and days.
    """
    centred = _centred_readings(weather)
    measure_stats = centred.groupBy("measure").agg(
        F.count("*").alias("days"), F.sum(F.pow("offset", 2)).alias("weather_variation")
    )
    demand = (
        trips.filter(F.col("pulocationid").isNotNull())
        .groupBy("pulocationid", F.col("join_date").alias("weather_date"))
        .agg(F.count("*").alias("daily_trips"))
        .withColumn("measure", F.explode(F.lit(list(MEASURES))))
    )
    matched_count = (
        F.when(F.col("offset").isNotNull(), F.col("daily_trips"))
        .otherwise(0)
        .cast("decimal(14,0)")
    )
    sums = (
        demand.join(
            broadcast_if_small(centred, bounded_by=weather),
            ["weather_date", "measure"],
            "left",
        )
        .groupBy("pulocationid", "measure")
        .agg(
            F.sum(matched_count).alias("trips"),
            F.sum(matched_count * matched_count).alias("squares"),
            F.coalesce(F.sum(F.col("offset") * F.col("daily_trips")), F.lit(0.0)).alias(
                "covariation"
            ),
        )
    )
    # Use exact integer arithmetic so that constant demand has a variance of exactly zero.
    scaled_variation = F.col("days") * F.col("squares") - F.col("trips") * F.col(
        "trips"
    )
    demand_variation = scaled_variation.cast("double") / F.col("days")
    return sums.join(
        broadcast_if_small(measure_stats, bounded_by=weather), "measure", "left"
    ).select(
        "pulocationid",
        "measure",
        F.coalesce("days", F.lit(0)).alias("days"),
        F.col("trips").cast("bigint").alias("trips"),
        F.try_divide(
            "covariation", F.sqrt(F.col("weather_variation") * demand_variation)
        ).alias("correlation"),
        F.try_divide("covariation", "weather_variation").alias("slope"),
    )


def _centred_readings(weather: DataFrame) -> DataFrame:
    """Return each daily mean's ``offset`` from the measure's mean over all dates; 0 for constant measures."""
    measure_window = Window.partitionBy("measure")
    min_value = F.min("value").over(measure_window)
    max_value = F.max("value").over(measure_window)
    has_variance = max_value - min_value > F.abs(max_value) * RELATIVE_TOLERANCE
    offset = F.when(
        has_variance, F.col("value") - F.avg("value").over(measure_window)
    ).otherwise(0.0)
    return (
        daily_means(weather)
        .unpivot("weather_date", list(MEASURES), "measure", "value")
        .filter(F.col("value").isNotNull())
        .select("weather_date", "measure", offset.alias("offset"))
    )

"""Reports on the impact of rain, snow and temperature on trips.

The reports read pre-aggregated *totals*: counts and sums of the joined (trip, weather report) pairs that share
the same readings. There is at most one such row per station report, so one scan of the trips serves all insights.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.labels import (
    is_rainy,
    is_snowy,
    rain_condition,
    temperature_band,
)
from fareline.functions.measures import (
    mean_from_millionths,
    mean_to_two_decimals,
    to_millionths,
)
from fareline.operators.weather import MEASURES, join_weather_reports


def aggregate_trip_weather_totals(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate trips by date before joining the weather reports, avoiding a trip-level join."""
    return join_weather_reports(
        trips.groupBy("join_date").agg(*_total_aggregates()), weather
    )


def aggregate_integrated_totals(joined_df: DataFrame) -> DataFrame:
    """Aggregate already joined trip-weather rows by their weather readings."""
    return joined_df.groupBy(*MEASURES).agg(*_total_aggregates())


def rain_impact(totals: DataFrame) -> DataFrame:
    """Compute the trip-weather pair count, mean distance and mean total fare for rainy and clear weather."""
    return totals.groupBy(rain_condition().alias("condition")).agg(
        F.sum("pairs").alias("total_trips"),
        mean_to_two_decimals("miles", "pairs").alias("avg_distance"),
        mean_to_two_decimals("amount", "charged").alias("avg_fare"),
    )


def temperature_demand(totals: DataFrame) -> DataFrame:
    """Compute the trip-weather pair count and mean total fare per ten-degree band, coldest first."""
    return (
        totals.groupBy(temperature_band(F.col("tavg")).alias("temp_bin"))
        .agg(
            F.sum("pairs").alias("trip_count"),
            mean_to_two_decimals("amount", "charged").alias("avg_fare"),
        )
        .orderBy("temp_bin")
    )


def snow_impact(totals: DataFrame) -> DataFrame:
    """Return one row with the mean total fare and trip-weather pair count for snowy weather."""
    return totals.filter(is_snowy()).agg(
        mean_from_millionths(F.sum("amount"), F.sum("charged")).alias(
            "avg_fare_snowy_day"
        ),
        F.coalesce(F.sum("pairs"), F.lit(0)).alias("snow_trips"),
    )


def weather_stats(totals: DataFrame) -> DataFrame:
    """Return one row with the rainy versus clear mean trip distance and the temperature band with peak demand."""
    conditions = {"rainy": is_rainy(), "clear": ~is_rainy()}
    band_totals = totals.groupBy(temperature_band(F.col("tavg")).alias("band")).agg(
        F.sum("pairs").alias("pairs"),
        *(
            F.sum(F.when(condition, F.col(metric))).alias(f"{name}_{metric}")
            for name, condition in conditions.items()
            for metric in ("pairs", "miles")
        ),
    )
    rainy_avg, clear_avg = (
        mean_from_millionths(F.sum(f"{name}_miles"), F.sum(f"{name}_pairs"))
        for name in conditions
    )
    return band_totals.agg(
        rainy_avg.alias("rainy_avg_distance"),
        clear_avg.alias("clear_avg_distance"),
        F.try_divide(100 * (rainy_avg - clear_avg), clear_avg).alias(
            "distance_change_pct"
        ),
        F.max_by("band", F.struct("pairs", -F.col("band"))).alias("peak_temp_bin"),
        F.max("pairs").alias("peak_trips"),
    )


def _total_aggregates() -> list[Column]:
    return [
        F.count("*").alias("pairs"),
        F.sum(to_millionths("trip_distance")).alias("miles"),
        F.count("total_amount").alias("charged"),
        F.sum(to_millionths("total_amount")).alias("amount"),
    ]

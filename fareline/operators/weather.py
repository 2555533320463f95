"""Parse weather station reports and join them to trips.

A date usually has several reports. ``join_weather_reports`` returns one row per trip and report,
used to train the weather models. ``with_daily_weather`` averages them, giving one row per trip.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.labels import is_snowy, rain_condition, temperature_band
from fareline.functions.parsing import readable_number
from fareline.sources import schemas
from fareline.sources.workspace import broadcast_if_small

MEASURES = ("tavg", "prcp", "snow")

# Daily means are compared with thresholds at this precision, so three readings of 0.1 average to 0.1.
CLASSIFICATION_DECIMALS = 6


def parse_readings(weather: DataFrame) -> DataFrame:
    """Parse each report's readings as numbers; unparseable values (such as ``T``) become null."""
    parsed_cols = [readable_number(measure).alias(measure) for measure in MEASURES]
    return weather.select("station", "weather_date", *parsed_cols)


def impute_readings(weather: DataFrame) -> DataFrame:
    """Parse each report's readings and fill missing or unparseable values with 0."""
    return parse_readings(weather).fillna(0.0, subset=MEASURES)


def classify_readings(weather: DataFrame) -> DataFrame:
    """Return imputed readings with each report's imputed value count and weather categories."""
    null_count = sum(F.col(measure).isNull().cast("int") for measure in MEASURES)
    category_cols = {
        "condition": rain_condition(),
        "temp_bin": temperature_band(F.col("tavg")),
        "is_snowy": is_snowy(),
    }
    imputed = (
        parse_readings(weather)
        .withColumn("filled_readings", null_count)
        .fillna(0.0, subset=MEASURES)
    )
    return imputed.withColumns(category_cols)


def daily_means(weather: DataFrame) -> DataFrame:
    """Compute the report count and mean readings per date; a mean is null if no value parses."""
    return (
        parse_readings(weather)
        .filter(F.col("weather_date").isNotNull())
        .groupBy("weather_date")
        .agg(
            F.count("*").alias("weather_rows"),
            *(F.avg(measure).alias(measure) for measure in MEASURES)
        )
    )


def rounded_daily_means(weather: DataFrame) -> DataFrame:
    """Round the daily means so that floating-point error does not affect threshold comparisons."""
    return daily_means(weather).withColumns(
        {measure: F.round(measure, CLASSIFICATION_DECIMALS) for measure in MEASURES}
    )


def join_on_date(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner join ``df`` to ``weather`` on ``join_date`` = ``weather_date``."""
    lookup = broadcast_if_small(weather.filter(F.col("weather_date").isNotNull()))
    # The lookup has no null dates, so nulls never match. Null-safe equality only stops Spark from
    # adding a not-null filter to the trip scan, which would parse every pickup time a second time.
    return df.join(lookup, F.col("join_date").eqNullSafe(F.col("weather_date")))


def join_weather_reports(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each trip to every report for its pickup date, dropping trips without a report."""
    return join_on_date(trips, impute_readings(weather))


def build_integrated_table(zoned_trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Join trips to weather reports and select the columns used by the weather models and fare tools."""
    return join_weather_reports(zoned_trips, weather).select(
        *schemas.INTEGRATED_SCHEMA.names
    )


def with_daily_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner join each trip to the mean readings for its pickup date, filling null means with 0."""
    return join_on_date(trips, daily_means(weather).fillna(0.0, subset=MEASURES))


def join_coverage(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Report per date whether the weather join drops, preserves or fans out the trips."""
    trip_counts = trips.groupBy("join_date").agg(F.count("join_date").alias("trips"))
    report_counts = (
        weather.filter(F.col("weather_date").isNotNull())
        .groupBy(F.col("weather_date").alias("join_date"))
        .agg(
            F.count("*").alias("weather_rows"),
            F.count_distinct("station").alias("stations"),
        )
    )
    effect = (
        F.when(F.col("trips") == 0, "no_trips")
        .when(F.col("weather_rows") == 0, "dropped")
        .when(F.col("weather_rows") == 1, "kept")
        .otherwise("multiplied")
    )
    return (
        trip_counts.filter(F.col("trips") > 0)
        .join(report_counts, "join_date", "full")
        .fillna(0)
        .withColumns(
            {"joined_rows": F.col("trips") * F.col("weather_rows"), "effect": effect}
        )
    )

"""Business rules for classifying trips, hours and weather."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RUSH_HOURS = (16, 17, 18, 19)
RUSH_HOUR, OFF_PEAK = "Rush_Hour", "Off_Peak"

RAIN_THRESHOLD_INCHES = 0.1
RAINY, SNOWY, CLEAR = "Rainy", "Snowy", "Clear"

BAND_DEGREES = 10


def is_valid_trip() -> Column:
    """Return whether a trip has a positive fare and a positive distance."""
    return (F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)


def has_route() -> Column:
    """Return whether the pickup and dropoff location ids are both non-null."""
    return F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull()


def time_bin(hour: Column) -> Column:
    """Classify an hour as rush hour or off-peak. A null hour is off-peak."""
    return F.when(hour.isin(*RUSH_HOURS), RUSH_HOUR).otherwise(OFF_PEAK)


def time_bin_conditions() -> dict[str, Column]:
    """Map each time bin's column prefix to its filter condition, for reports that pivot on time bin."""
    return {
        "rush": F.col("time_bin") == RUSH_HOUR,
        "off_peak": F.col("time_bin") == OFF_PEAK,
    }


def is_rainy() -> Column:
    """Return whether ``prcp`` is strictly greater than the rain threshold."""
    return F.col("prcp") > RAIN_THRESHOLD_INCHES


def is_snowy() -> Column:
    """Return whether ``snow`` is greater than zero."""
    return F.col("snow") > 0


def rain_condition() -> Column:
    """Classify the weather as rainy or clear."""
    return F.when(is_rainy(), RAINY).otherwise(CLEAR)


def road_condition() -> Column:
    """Classify the weather as snowy, rainy or clear. Snow takes precedence over rain."""
    return F.when(is_snowy(), SNOWY).otherwise(rain_condition())


def temperature_band(degrees: Column) -> Column:
    """Bucket a temperature into ten-degree bands, truncating toward zero, so band 0 includes both -9 and 9."""
    return F.try_multiply((degrees / BAND_DEGREES).try_cast("int"), F.lit(BAND_DEGREES))


def month_of(time_col: str) -> Column:
    """Truncate a date or TIMESTAMP_NTZ column to the first day of its month."""
    return F.trunc(F.col(time_col).cast("date"), "month")

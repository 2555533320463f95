"""Templates and formatters for tool replies."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareline.functions.formatting import (
    format_dollars,
    format_template,
    format_fixed,
    format_signed_dollars,
)

# Tool callers depend on these reply formats.
BASIC_FARE_TEMPLATE = "GBT Estimate: {} ({} miles)"
WEATHER_FARE_TEMPLATE = "Weather Adjusted Fare: {}"
ZONE_METRICS_TEMPLATE = "📊 {}: {} rush-hour trips, Avg Fare {}"
NO_ZONE_DATA_TEMPLATE = "No data for {} (ID: {})"
WEATHER_STATS_TEMPLATE = "Rain {} trip distance by {}%. Demand peaks at {}F."
COMPARISON_TEMPLATE = "Clear (GBT): {} | Rain (RF): {} | Impact: {}"
HOURLY_PRICE_TEMPLATE = "{}:00 -> {}"
TOOL_ERROR_TEMPLATE = "Tool Error: {}"
TOOL_NOT_FOUND = "Tool not found"

MODEL_NOT_LOADED = TOOL_ERROR_TEMPLATE.format("Model not loaded")
MISSING_ARGUMENTS_TEMPLATE = TOOL_ERROR_TEMPLATE.format("Missing arguments: {}")
NO_WEATHER_DATA = "No data on the impact of weather"


def format_missing_arguments(names: Column) -> Column:
    """Format the error reply for a call with missing required arguments."""
    return format_template(MISSING_ARGUMENTS_TEMPLATE, names)


def format_basic_fare(estimate: Column, distance: Column) -> Column:
    """Format the reply to a basic fare request."""
    return format_template(
        BASIC_FARE_TEMPLATE, format_dollars(estimate), format_fixed(distance, 1)
    )


def format_weather_fare(estimate: Column) -> Column:
    """Format the reply to a weather-adjusted fare request."""
    return format_template(WEATHER_FARE_TEMPLATE, format_dollars(estimate))


def format_zone_metrics(zone: Column, trips: Column, avg_fare: Column) -> Column:
    """Format a zone's rush-hour trip count and average fare."""
    return format_template(
        ZONE_METRICS_TEMPLATE,
        zone,
        trips,
        F.coalesce(format_dollars(avg_fare), F.lit("unknown")),
    )


def format_no_zone_data(zone: Column, location_id: Column) -> Column:
    """Format the reply for a zone with no rush-hour trips."""
    return format_template(
        NO_ZONE_DATA_TEMPLATE, F.coalesce(zone, F.lit("an unnamed zone")), location_id
    )


def weather_stats(distance_change_pct: Column, peak_band: Column) -> Column:
    """Format the effect of rain on trip distance and the temperature band with peak demand."""
    direction = F.when(distance_change_pct < 0, "decreases").otherwise("increases")
    return format_template(
        WEATHER_STATS_TEMPLATE,
        direction,
        format_fixed(F.abs(distance_change_pct), 1),
        peak_band,
    )


def format_comparison(clear_fare: Column, rain_fare: Column) -> Column:
    """Format the clear and rainy fare estimates and their difference."""
    return format_template(
        COMPARISON_TEMPLATE,
        format_dollars(clear_fare),
        format_dollars(rain_fare),
        format_signed_dollars(rain_fare - clear_fare),
    )


def format_hourly_prices(prices: Mapping[int, Column]) -> Column:
    """Format the price for each candidate hour."""
    entries = [
        format_template(HOURLY_PRICE_TEMPLATE, F.lit(hour), format_dollars(price))
        for hour, price in prices.items()
    ]
    return F.concat_ws(" | ", *entries)

"""Validate and enrich requests to the fare and planning tools, applying quote defaults."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions.parsing import readable_number
from fareline.operators.places import with_location
from fareline.operators.routes import DEFAULT_MILES, ROUTE_KEYS, with_route_mean
from fareline.operators.zones import with_zone_name
from fareline.sources.workspace import broadcast_if_small

# Tool names as they appear in requests.
BASIC_FARE = "predict_fare_basic"
WEATHER_FARE = "predict_fare_weather"
ZONE_METRICS = "get_zone_metrics"
WEATHER_STATS = "get_weather_impact_stats"
COMPARE_MODELS = "compare_models"
TRAVEL_TIME = "optimize_travel_time"

FARE_TOOLS = (BASIC_FARE, WEATHER_FARE, COMPARE_MODELS, TRAVEL_TIME)
ALL_TOOLS = (*FARE_TOOLS, ZONE_METRICS, WEATHER_STATS)
TOOLS_TAKING_DISTANCE = (BASIC_FARE, WEATHER_FARE)

TOOLS_BY_REQUIRED_ARGUMENT = {
    "origin": FARE_TOOLS,
    "destination": FARE_TOOLS,
    "travel_hour": (WEATHER_FARE,),
    "weather": (WEATHER_FARE,),
    "zone_name": (ZONE_METRICS,),
}

# Quote defaults: day of week (Tuesday), hours of day, and precipitation in inches for rainy quotes.
QUOTE_WEEKDAY = 3
DEFAULT_HOUR = 14
COMPARISON_HOUR = 17
CANDIDATE_HOURS = (9, 14, 19)
RAIN_INCHES = 0.5


def calls_tool(*tools: str) -> Column:
    """Check whether the request's tool name exactly matches one of ``tools``."""
    return F.col("tool_name").isin(*tools)


def calls_unknown_tool() -> Column:
    """Check whether the tool name is null or unrecognized."""
    return F.col("tool_name").isNull() | ~calls_tool(*ALL_TOOLS)


def missing_arguments() -> Column:
    """Return the comma-separated names of required arguments that are null, or null if there are none."""
    missing = [
        F.when(calls_tool(*tools) & F.col(name).isNull(), name)
        for name, tools in TOOLS_BY_REQUIRED_ARGUMENT.items()
    ]
    return F.nullif(F.concat_ws(",", *missing), F.lit(""))


def validate(requests: DataFrame) -> DataFrame:
    """Add ``status`` (the first failed validation rule, or ``ok``) and ``missing_arguments``."""
    is_invalid_distance = (
        F.col("distance_text").isNotNull() & readable_number("distance_text").isNull()
    )
    status = (
        F.when(calls_unknown_tool(), "unknown_tool")
        .when(F.col("missing_arguments").isNotNull(), "missing_argument")
        .when(calls_tool(*TOOLS_TAKING_DISTANCE) & is_invalid_distance, "bad_distance")
        .otherwise("ok")
    )
    return requests.withColumn("missing_arguments", missing_arguments()).withColumn(
        "status", status
    )


def requested_hour() -> Column:
    """Return the requested hour without validating it, or the default if it is null."""
    return F.coalesce("travel_hour", F.lit(DEFAULT_HOUR))


def quoted_hours() -> Column:
    """Return the hours of day at which a request is priced."""
    return (
        F.when(calls_tool(WEATHER_FARE), F.array(requested_hour()))
        .when(calls_tool(COMPARE_MODELS), F.lit([COMPARISON_HOUR]))
        .when(calls_tool(TRAVEL_TIME), F.lit(list(CANDIDATE_HOURS)))
        .otherwise(F.lit([DEFAULT_HOUR]))
    )


def quoted_rain() -> Column:
    """Return the precipitation in inches used to price a request; null for tools that do not use it."""
    mentions_rain = F.col("weather").rlike("(?i)rain")
    return F.when(
        calls_tool(COMPARE_MODELS) | (calls_tool(WEATHER_FARE) & mentions_rain),
        RAIN_INCHES,
    ).when(calls_tool(WEATHER_FARE, TRAVEL_TIME), 0.0)


def with_route(
    requests: DataFrame, place_index: DataFrame, routes: DataFrame
) -> DataFrame:
    """Add both location ids, the ``distance`` to price and its ``distance_source``.

    Uses the requested distance if the tool accepts one and it parses, else the route's historical
    mean, else the default. Stateless, so it also supports streaming DataFrames.
    """
    resolved = with_location(requests, place_index, "origin", "pulocationid")
    resolved = with_location(resolved, place_index, "destination", "dolocationid")
    requested_distance = F.when(
        calls_tool(*TOOLS_TAKING_DISTANCE), readable_number("distance_text")
    )
    distance_source = (
        F.when(requested_distance.isNotNull(), "request")
        .when(F.col("avg_distance").isNotNull(), "history")
        .otherwise("default")
    )
    return with_route_mean(resolved, routes).select(
        *requests.columns,
        *ROUTE_KEYS,
        F.coalesce(requested_distance, "avg_distance", F.lit(DEFAULT_MILES)).alias(
            "distance"
        ),
        distance_source.alias("distance_source"),
    )


def build_model_inputs(routed_requests: DataFrame) -> DataFrame:
    """Build one model input row per fare request and quoted hour."""
    return routed_requests.filter(calls_tool(*FARE_TOOLS)).select(
        "request_id",
        F.explode(quoted_hours()).alias("hour"),
        *ROUTE_KEYS,
        "distance",
        "distance_source",
        F.lit(QUOTE_WEEKDAY).alias("day_of_week"),
        quoted_rain().alias("prcp"),
    )


def with_zone_metrics(
    requests: DataFrame, place_index: DataFrame, zones: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Resolve ``zone_name`` and add the matched zone, its rush-hour metrics and a ``has_data`` flag."""
    resolved = with_zone_name(
        with_location(requests, place_index, "zone_name"), zones, "matched_zone"
    )
    metrics_lookup = broadcast_if_small(
        metrics.withColumnRenamed("pu_zone", "matched_zone"), bounded_by=zones
    )
    return resolved.join(metrics_lookup, "matched_zone", "left").select(
        *requests.columns,
        "locationid",
        "matched_zone",
        F.col("trip_count").isNotNull().alias("has_data"),
        "trip_count",
        "avg_fare",
    )

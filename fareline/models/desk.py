"""Serve a mixed batch of tool calls. Calls that cannot be served get an error status instead of raising."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions import replies
from fareline.functions.barriers import with_codegen_barrier
from fareline.models.quotes import BASIC, WEATHER, with_estimate_where
from fareline.operators import requests as tools
from fareline.operators.routes import ROUTE_KEYS

OK = "ok"
TOOL_NOT_FOUND = "tool_not_found"
MISSING_ARGUMENT = "missing_argument"
MODEL_NOT_LOADED = "model_not_loaded"
NO_DATA = "no_data"

REQUIRED_MODELS = {
    tools.BASIC_FARE: {BASIC},
    tools.WEATHER_FARE: {WEATHER},
    tools.COMPARE_MODELS: {BASIC, WEATHER},
    tools.TRAVEL_TIME: {WEATHER},
}


@dataclass(frozen=True)
class ServingContext:
    """The lookup tables and models used to serve tool calls.

    ``models`` holds the available quote models, and ``failures`` maps each unavailable resource to its error.
    """

    zones: DataFrame
    places: DataFrame
    zone_metrics: DataFrame
    routes: DataFrame
    weather_reply: str
    models: Mapping[str, PipelineModel]
    failures: Mapping[str, str] = field(default_factory=dict)

    def triage(self, requests: DataFrame, require_arguments: bool = False) -> DataFrame:
        """Add each call's ``status``, its zone metrics, and an error ``message`` if the status is not ``ok``.

        Missing arguments fall back to defaults, unless ``require_arguments`` is set to reject such calls.
        """
        unavailable_tools = [
            tool
            for tool, required in REQUIRED_MODELS.items()
            if not required <= set(self.models)
        ]
        status = (
            F.when(tools.calls_unknown_tool(), TOOL_NOT_FOUND)
            .when(
                F.lit(require_arguments) & tools.missing_arguments().isNotNull(),
                MISSING_ARGUMENT,
            )
            .when(tools.calls_tool(*unavailable_tools), MODEL_NOT_LOADED)
            .when(tools.calls_tool(tools.ZONE_METRICS) & ~F.col("has_data"), NO_DATA)
            .otherwise(OK)
        )
        message = (
            F.when(F.col("status") == TOOL_NOT_FOUND, replies.TOOL_NOT_FOUND)
            .when(
                F.col("status") == MISSING_ARGUMENT,
                replies.format_missing_arguments(tools.missing_arguments()),
            )
            .when(F.col("status") == MODEL_NOT_LOADED, replies.MODEL_NOT_LOADED)
            .when(
                F.col("status") == NO_DATA,
                replies.format_no_zone_data(F.col("matched_zone"), F.col("locationid")),
            )
        )
        enriched = tools.with_zone_metrics(
            requests, self.places, self.zones, self.zone_metrics
        )
        return enriched.withColumn("status", status).withColumn("message", message)

    def answer(self, requests: DataFrame, require_arguments: bool = False) -> DataFrame:
        """Return one row per call with its ``status`` and ``reply``, plus the route and distance if it was priced.

        Calls are read and resolved once, with no shuffle, so this also works on streaming DataFrames.
        """
        routed = tools.with_route(
            self.triage(requests, require_arguments), self.places, self.routes
        )
        hourly_prices = {
            hour: F.col(f"weather_{hour_index}")
            for hour_index, hour in enumerate(tools.CANDIDATE_HOURS)
        }
        basic_price = F.col("basic_0")
        weather_price = F.col("weather_0")
        tool_replies = {
            tools.BASIC_FARE: replies.format_basic_fare(basic_price, F.col("distance")),
            tools.WEATHER_FARE: replies.format_weather_fare(weather_price),
            tools.COMPARE_MODELS: replies.format_comparison(basic_price, weather_price),
            tools.TRAVEL_TIME: replies.format_hourly_prices(hourly_prices),
            tools.ZONE_METRICS: replies.format_zone_metrics(
                F.col("matched_zone"), F.col("trip_count"), F.col("avg_fare")
            ),
            tools.WEATHER_STATS: F.lit(self.weather_reply),
        }
        reply = F.coalesce(
            "message",
            *(
                F.when(tools.calls_tool(tool), text)
                for tool, text in tool_replies.items()
            ),
        )
        was_priced = (F.col("status") == OK) & tools.calls_tool(*tools.FARE_TOOLS)
        route_cols = [
            F.when(was_priced, F.col(name)).alias(name)
            for name in (*ROUTE_KEYS, "distance")
        ]
        priced = with_codegen_barrier(self._with_prices(with_codegen_barrier(routed)))
        return priced.select(
            "request_id", "tool_name", "status", *route_cols, reply.alias("reply")
        )

    def _with_prices(self, routed: DataFrame) -> DataFrame:
        """Add ``<model>_<hour_index>`` columns with each model's price at a call's first, second or third quoted hour."""
        routed = routed.withColumns(
            {"quoted_hours": tools.quoted_hours(), "quoted_rain": tools.quoted_rain()}
        )
        for name, num_hours in ((BASIC, 1), (WEATHER, len(tools.CANDIDATE_HOURS))):
            dependent_tools = [
                tool for tool, required in REQUIRED_MODELS.items() if name in required
            ]
            for hour_index in range(num_hours):
                if name in self.models:
                    hour = F.get("quoted_hours", hour_index)
                    needs_price = (
                        (F.col("status") == OK)
                        & tools.calls_tool(*dependent_tools)
                        & hour.isNotNull()
                    )
                    overrides = {"hour": hour, "prcp": F.col("quoted_rain")}
                    routed = with_estimate_where(
                        routed,
                        needs_price,
                        self.models[name],
                        f"{name}_{hour_index}",
                        **overrides,
                    )
                else:
                    routed = routed.withColumn(
                        f"{name}_{hour_index}", F.lit(None).cast("double")
                    )
        return routed


def weather_reply(weather_stats: DataFrame) -> str:
    """Build the weather tool's reply from the single row of statistics. It is the same for every caller."""
    reply = replies.weather_stats(F.col("distance_change_pct"), F.col("peak_temp_bin"))
    row = weather_stats.dropna().select(reply).first()
    return row[0] if row else replies.NO_WEATHER_DATA

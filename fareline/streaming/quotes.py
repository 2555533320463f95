"""Stateless streaming jobs that respond to tool calls.

Both jobs snapshot their models and tables at startup, so rebuilding those does not affect a
running stream. Restart the stream to pick up new versions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareline.jobs.quoting import read_route_distances
from fareline.jobs.serving import open_desk
from fareline.models.quotes import BASIC, basic_quotes
from fareline.operators.places import build_place_index
from fareline.operators.requests import with_route
from fareline.sources.schemas import (
    BIGINT,
    DOUBLE,
    REPLIES_SCHEMA,
    REQUESTS_SCHEMA,
    STRING,
    schema,
)
from fareline.sources.sinks import load_model
from fareline.sources.tables import read_aliases, read_if_present, read_zones
from fareline.sources.warehouse import Warehouse
from fareline.sources.workspace import materialize
from fareline.streaming.runner import AVAILABLE_NOW, TriggerConfig, create_append_writer

QUOTES_SCHEMA = schema(
    request_id=BIGINT,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    distance=DOUBLE,
    estimate=DOUBLE,
    reply=STRING,
)


def start_fare_quotes(
    spark: SparkSession,
    requests_path: str,
    zones_path: str,
    warehouse: Warehouse,
    output_path: str,
    aliases_path: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that appends a quote for each basic request, using the saved model and route distances."""
    model = load_model(spark, warehouse.quote_model(BASIC))
    routes_df = materialize(read_route_distances(spark, warehouse), "route-distances")
    place_index = build_place_index(
        read_zones(spark, zones_path), read_aliases(spark, aliases_path)
    )
    routed_df = with_route(
        pace.watch(spark, requests_path, REQUESTS_SCHEMA), place_index, routes_df
    )
    return pace.start(
        create_append_writer(basic_quotes(routed_df, model), f"{output_path}/quotes"),
        output_path,
    )


def read_streamed_quotes(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the quotes written so far."""
    return read_if_present(spark, f"{output_path}/quotes", QUOTES_SCHEMA)


def start_tool_replies(
    spark: SparkSession,
    requests_path: str,
    zones_path: str,
    warehouse: Warehouse,
    output_path: str,
    aliases_path: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that appends a status and a reply for each call to any of the six tools."""
    service = open_desk(spark, zones_path, warehouse, aliases_path)
    replies_df = service.answer(pace.watch(spark, requests_path, REQUESTS_SCHEMA))
    return pace.start(
        create_append_writer(replies_df, f"{output_path}/replies"), output_path
    )


def read_streamed_replies(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the replies written so far."""
    return read_if_present(spark, f"{output_path}/replies", REPLIES_SCHEMA)

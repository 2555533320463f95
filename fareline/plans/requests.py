"""Tool call queries that need no model: request validation, place resolution and zone metrics."""

from pyspark.sql import DataFrame, SparkSession

from fareline.jobs.cleaning import publish_zone_metrics
from fareline.jobs.intake import screen_requests
from fareline.jobs.serving import open_desk
from fareline.operators import places, requests
from fareline.operators.trips import build_timed_trips, with_zone
from fareline.operators.zones import rush_metrics
from fareline.plans.sql_views import number_sql, build_statement
from fareline.sources.tables import DataFolder
from fareline.sources.warehouse import Warehouse
from fareline.sources.workspace import new_work_dir

_FARE_TOOLS = "('predict_fare_basic', 'predict_fare_weather', 'compare_models', 'optimize_travel_time')"


def validate_fare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each tool call's arguments and write accepted and quarantined requests separately."""
    requests_path = DataFolder(spark, data_dir).path("fare_requests")
    validation_df = screen_requests(
        spark, requests_path, new_work_dir(spark, "request-intake")
    )
    return validation_df.select("request_id", "status", "missing_arguments")


VALIDATE_FARE_REQUESTS_SQL = build_statement(f"""
    SELECT request_id,
        CASE WHEN NOT coalesce(
                tool_name IN {_FARE_TOOLS} OR tool_name IN ('get_zone_metrics', 'get_weather_impact_stats'),
                false
            ) THEN 'unknown_tool'
            WHEN missing <> '' THEN 'missing_argument'
            WHEN tool_name LIKE 'predict%' AND distance_text IS NOT NULL
                AND {number_sql("distance_text")} IS NULL THEN 'bad_distance'
            ELSE 'ok' END AS status,
        nullif(missing, '') AS missing_arguments
    FROM (
        SELECT *, concat_ws(',',
            if(tool_name IN {_FARE_TOOLS} AND origin IS NULL, 'origin', NULL),
            if(tool_name IN {_FARE_TOOLS} AND destination IS NULL, 'destination', NULL),
            if(tool_name = 'predict_fare_weather' AND travel_hour IS NULL, 'travel_hour', NULL),
            if(tool_name = 'predict_fare_weather' AND weather IS NULL, 'weather', NULL),
            if(tool_name = 'get_zone_metrics' AND zone_name IS NULL, 'zone_name', NULL)
        ) AS missing
        FROM fare_requests
    )
""")


def resolve_place_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each free-text place name to a zone and report the match type: alias, exact, substring or fallback."""
    data = DataFolder(spark, data_dir)
    return places.resolve_requests(
        data.requests, places.build_place_index(data.zones, data.aliases), data.zones
    )


RESOLVE_PLACE_TEXTS_SQL = build_statement("""
    SELECT request_id, field, p.locationid,
        if(z.locationid IS NULL, p.locationid::VARCHAR, zone_name) AS matched_zone, match_kind
    FROM typed_places JOIN resolved_places p USING (typed)
    LEFT JOIN taxi_zones z ON z.locationid = p.locationid
""")


def unresolved_place_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank place names that silently resolve to the fallback zone by frequency, to identify missing aliases."""
    data = DataFolder(spark, data_dir)
    return places.rank_unresolved_texts(
        data.requests, places.build_place_index(data.zones, data.aliases)
    )


UNRESOLVED_PLACE_TEXTS_SQL = build_statement("""
    SELECT place_text, count(*) AS uses, count(DISTINCT request_id) AS requests,
        max(requested_at) AS last_seen, rank() OVER (ORDER BY count(*) DESC) AS use_rank
    FROM typed_places JOIN resolved_places USING (typed)
    WHERE match_kind = 'fallback' AND place_text <> ''
    GROUP BY place_text
""")


def zone_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit zones for duplicate names and names that do not resolve to their own ID, with pickup counts."""
    data = DataFolder(spark, data_dir)
    return places.audit_lookup(data.zones, data.aliases, data.trips)


ZONE_LOOKUP_AUDIT_SQL = build_statement("""
    SELECT z.locationid, z.zone_name,
        (SELECT count(*) FROM taxi_zones o WHERE lower(o.zone_name) = lower(z.zone_name)) AS same_name_zones,
        coalesce(p.locationid, 1) AS resolved_id, resolved_id = z.locationid AS is_reachable,
        (SELECT count(*) FROM taxi_trips WHERE pulocationid = z.locationid) AS pickups
    FROM taxi_zones z LEFT JOIN resolved_places p ON p.typed = z.zone_name
""")


def answer_zone_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rush-hour trip count and mean total amount, if available, for each zone metrics request."""
    data = DataFolder(spark, data_dir)
    metrics_df = requests.with_zone_metrics(
        data.requests.filter(requests.calls_tool(requests.ZONE_METRICS)),
        places.build_place_index(data.zones, data.aliases),
        data.zones,
        rush_metrics(with_zone(build_timed_trips(data.trips), data.zones)),
    )
    return metrics_df.select(
        "request_id", "locationid", "matched_zone", "has_data", "trip_count", "avg_fare"
    )


ANSWER_ZONE_METRICS_SQL = build_statement("""
    SELECT * EXCLUDE (tool_name) FROM zone_answers WHERE tool_name = 'get_zone_metrics'
""")


def request_status_without_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status and message when no quote model has been trained yet."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(new_work_dir(spark, "desk"))
    publish_zone_metrics(
        with_zone(build_timed_trips(data.trips), data.zones), warehouse
    )
    service = open_desk(
        spark, data.path("taxi_zones"), warehouse, data.path("zone_aliases")
    )
    return service.triage(data.requests).select("request_id", "status", "message")


REQUEST_STATUS_WITHOUT_MODELS_SQL = build_statement(f"""
    SELECT request_id,
        CASE WHEN tool_name IN {_FARE_TOOLS} THEN 'model_not_loaded'
            WHEN tool_name = 'get_weather_impact_stats' THEN 'ok'
            WHEN tool_name = 'get_zone_metrics' THEN if(has_data, 'ok', 'no_data')
            ELSE 'tool_not_found' END AS status,
        CASE status WHEN 'model_not_loaded' THEN 'Tool Error: Model not loaded'
            WHEN 'tool_not_found' THEN 'Tool not found'
            WHEN 'no_data'
                THEN printf('No data for %s (ID: %d)', coalesce(matched_zone, 'an unnamed zone'), locationid)
            END AS message
    FROM zone_answers
""")

"""Physical plan checks that verify the queries scale to large tables."""

import inspect
import re

import pytest

from fareline.operators.trips import with_fare_deviation, build_zoned_trips
from fareline.plans.catalog import discover_queries
from fareline.sources import workspace
from fareline.sources.workspace import BROADCAST_LIMIT_SETTING
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()

# Expected number of trip table scans for each report query.
EXPECTED_TRIP_SCANS = {
    "avg_fare_by_borough": 1,
    "avg_fare_by_pickup_location": 1,
    "trip_cleaning_funnel": 1,
    "borough_fare_volatility": 2,
    "top_fare_deviations": 2,
    "location_traffic": 1,
    "borough_flow_matrix": 1,
    "zone_weekly_demand_profile": 1,
    "zone_rush_premium": 1,
    "zone_congestion": 1,
    "zone_lookup_audit": 1,
    "answer_zone_metrics": 1,
    "weather_join_coverage": 1,
    "rain_impact": 1,
    "temperature_demand": 1,
    "snow_impact": 1,
    "weather_impact_stats": 1,
    "rain_impact_by_borough": 1,
    "trips_per_day_by_temperature": 1,
    "demand_weather_correlation": 1,
    "route_rain_premium": 1,
    "weather_trip_speeds": 1,
    "route_distances": 1,
    "sampled_route_distances": 1,
    "route_distance_backtest": 1,
    "route_cheapest_observed_hour": 1,
    "approx_busiest_routes": 1,
    "trips_with_daily_weather": 1,
    "stable_train_test_split": 1,
    "random_train_test_split": 1,
    "pickup_zone_index": 1,
    "trip_feature_vectors": 2,
    "weather_feature_vectors": 2,
    "distance_fare_regression": 1,
    "distance_fare_cross_validation": 1,
    "mean_fare_baseline_metrics": 1,
}


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and AQE so queries are planned as if the tables were large."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan()


def find_scan_paths(table, node, ancestors=()):
    """Yield the ancestor operator names of each scan of the table, ordered from the scan to the root."""
    if (
        node.nodeName().startswith("Scan parquet")
        and table in node.relation().location().rootPaths().toString()
    ):
        yield ancestors
    for index in range(node.children().size()):
        yield from find_scan_paths(
            table, node.children().apply(index), (node.nodeName(), *ancestors)
        )


@pytest.mark.parametrize("name", EXPECTED_TRIP_SCANS)
def test_trips_are_aggregated_before_any_exchange(spark, data_dir, as_if_large, name):
    plan = get_physical_plan(QUERIES[name](spark, data_dir))
    assert not re.search("CartesianProduct|NestedLoop|Python", plan.toString())
    paths = list(find_scan_paths("taxi_trips", plan))
    assert len(paths) == EXPECTED_TRIP_SCANS[name]
    for operators in paths:
        exchanges_and_aggs = [
            operator
            for operator in operators
            if "Exchange" in operator or "Aggregate" in operator
        ]
        assert not exchanges_and_aggs or "Aggregate" in exchanges_and_aggs[0], operators


@pytest.mark.parametrize("name", ["approx_fare_quantiles", "approx_distinct_routes"])
def test_sketches_scan_once_without_sort_fallback_by_default(
    spark, data_dir, as_if_large, monkeypatch, name
):
    def count_sort_fallbacks(node):
        metric = node.metrics().get("numTasksFallBacked")
        child_total = sum(
            count_sort_fallbacks(node.children().apply(index))
            for index in range(node.children().size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    def materialize_spy(sketch_df, _):
        captured.append((len(sketch_df.collect()), get_physical_plan(sketch_df)))
        return sketch_df

    captured = []
    monkeypatch.setattr(workspace, "materialize", materialize_spy)
    QUERIES[name](spark, data_dir)
    ((group_count, plan),) = captured
    assert group_count > int(spark.conf.get(workspace.SKETCH_GROUPS_SETTING)) == 128
    assert (
        count_sort_fallbacks(plan) == 0
        and len(list(find_scan_paths("taxi_trips", plan))) == 1
    )


def test_cleaning_shuffles_only_borough_aggregates(data, as_if_large):
    cleaned_df = with_fare_deviation(
        build_zoned_trips(data.trips, data.zones), data.zones
    )
    detail_path, aggregate_path = find_scan_paths(
        "taxi_trips", get_physical_plan(cleaned_df)
    )
    assert not {"Exchange", "BroadcastExchange", "Sort", "Window"} & set(detail_path)
    assert aggregate_path.index("HashAggregate") < aggregate_path.index("Exchange")


@pytest.mark.parametrize(
    "name", ["request_features", "resolve_place_texts", "request_status_without_models"]
)
def test_requests_avoid_exchanges_and_nested_loop_joins(
    spark, data_dir, as_if_large, name
):
    (operators,) = find_scan_paths(
        "fare_requests", get_physical_plan(QUERIES[name](spark, data_dir))
    )
    assert not [
        operator
        for operator in operators
        if "Exchange" in operator or "NestedLoop" in operator
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, data_dir, as_if_large, capsys
):
    QUERIES["avg_fare_by_borough"](spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(
        r"PushedFilters: .*GreaterThan\(fare_amount,0.0\), GreaterThan\(trip_distance,0.0\)",
        plan,
    )
    assert (
        "struct<pulocationid:bigint,trip_distance:double,fare_amount:double,total_amount:double>"
        in plan
    )


@pytest.mark.parametrize(
    "name", ["top_fare_deviations", "request_features", "incremental_trip_upsert"]
)
def test_lookups_over_broadcast_limit_shuffle_with_same_result(
    spark, awkward_dir, as_if_large, configure, name
):
    configure({BROADCAST_LIMIT_SETTING: "0"})
    result_df = QUERIES[name](spark, awkward_dir)
    assert "Broadcast" not in get_physical_plan(result_df).toString()
    assert_matches_sql(
        result_df,
        awkward_dir,
        getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL"),
    )

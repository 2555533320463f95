"""Tests for route distances, shortest-path imputation of missing routes, and route sketches."""

import math
import random
from datetime import date
from itertools import pairwise, permutations

import numpy as np
import pytest

from fareline.plans import routes as queries
from tests.comparing import assert_same_rows, collect_sorted_rows, fetch_sql_rows
from tests.samples import report, make_trip, make_zone

parametrize_data_dirs = pytest.mark.parametrize(
    "folder", ["data_dir", "awkward_dir", "empty_dir"], indirect=True
)


@pytest.fixture
def folder(request):
    return request.getfixturevalue(request.param)


def make_route_trip(origin, dest, miles):
    return make_trip(pulocationid=origin, dolocationid=dest, trip_distance=miles)


def test_trips_are_weighted_by_daily_weather_report_count(spark, tables):
    trips = [
        make_trip(trip_distance=1.0),
        make_trip(pickup="03/06/2024 10:00:00 AM", trip_distance=5.0),
        make_trip(total_amount=None),
    ]
    weather = [report()] * 3 + [report(date(2024, 3, 6))]
    assert collect_sorted_rows(
        queries.route_distances(spark, tables(taxi_trips=trips, daily_weather=weather))
    ) == [(1, 2, 4, 2.0)]


def test_hours_with_the_same_decimal_price_tie(spark, tables):
    totals_by_hour = {"08": [0.1, 0.2], "09": [0.15], "10": [0.4]}
    trips = [
        make_trip(1, f"03/05/2024 {hour}:00:00 AM", total_amount=total)
        for hour in totals_by_hour
        for total in totals_by_hour[hour]
    ]
    assert collect_sorted_rows(
        queries.route_cheapest_observed_hour(spark, tables(taxi_trips=trips))
    ) == [(1, 2, 3, 8, 2, 0.15, 0.4)]


def floyd_warshall(input_dir):
    zone_ids = [
        row[0] for row in fetch_sql_rows(input_dir, "SELECT locationid FROM taxi_zones")
    ]
    observed = {
        (origin, dest): miles
        for origin, dest, _, miles in fetch_sql_rows(
            input_dir, "SELECT * FROM route_means"
        )
    }
    distances = np.array(
        [
            [observed.get((origin, dest), math.inf) for dest in zone_ids]
            for origin in zone_ids
        ]
    )
    for via in range(len(zone_ids)):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    for (row, origin), (column, dest) in permutations(enumerate(zone_ids), 2):
        if (origin, dest) in observed:
            yield origin, dest, observed[origin, dest], "history"
        elif math.isfinite(distances[row, column]):
            yield origin, dest, float(distances[row, column]), "chain"
        else:
            yield origin, dest, 5.0, "default"


@parametrize_data_dirs
def test_imputed_distances_match_shortest_paths(spark, folder):
    assert_same_rows(
        queries.route_distance_completion(spark, folder).collect(),
        floyd_warshall(folder),
    )


def test_shortest_paths_are_directed_with_no_hop_limit_and_use_only_known_zones(
    spark, tables
):
    zone_ids = range(1, 41)
    trips = [make_route_trip(*pair, 1.0) for pair in pairwise(zone_ids)] + [
        make_route_trip(1, 39, 100.0),
        make_route_trip(1, 99, 0.1),
        make_route_trip(99, 40, 0.1),
    ]
    input_dir = tables(
        taxi_trips=trips,
        daily_weather=[report()],
        taxi_zones=[make_zone(zone_id, "Stop") for zone_id in zone_ids],
    )
    distances = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            queries.route_distance_completion(spark, input_dir)
        )
    }
    assert distances[1, 40] == (39.0, "chain")
    assert distances[1, 39] == (100.0, "history")
    assert distances[40, 1] == (5.0, "default")


@parametrize_data_dirs
def test_sampled_distances_stay_within_sampling_error(spark, folder):
    population_stats = fetch_sql_rows(
        folder,
        """SELECT pulocationid, dolocationid, count(*), avg(trip_distance), stddev_pop(trip_distance),
        min(trip_distance), max(trip_distance) FROM route_history GROUP BY ALL""",
    )
    sample_stats = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.sampled_route_distances(spark, folder))
    }
    assert set(sample_stats) <= {row[:2] for row in population_stats}
    within_tolerance = []
    for (
        origin,
        dest,
        row_count,
        mean,
        stddev,
        min_distance,
        max_distance,
    ) in population_stats:
        sample_size, estimate = sample_stats.get((origin, dest), (0, mean))
        assert abs(sample_size - row_count / 2) <= 3 * math.sqrt(row_count)
        assert min_distance - 1e-9 <= estimate <= max_distance + 1e-9
        if row_count >= 40:
            within_tolerance.append(
                abs(estimate - mean) <= 4 * stddev / math.sqrt(row_count) + 1e-9
            )
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


def assert_distinct_route_counts_close(spark, input_dir):
    exact_counts = fetch_sql_rows(
        input_dir,
        """SELECT ['day', 'month', 'all'][grouping(join_date) + grouping(month) + 1], coalesce(join_date, month),
            count(*), count(DISTINCT (pulocationid, dolocationid))
        FROM (SELECT *, date_trunc('month', join_date)::DATE AS month FROM valid_trips)
        WHERE join_date IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
        GROUP BY ROLLUP (month, join_date)""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_distinct_routes(spark, input_dir))
    }
    assert len(estimates) == len(exact_counts)
    for period, period_start, trip_count, route_count in exact_counts:
        assert estimates[period, period_start] == (
            trip_count,
            pytest.approx(route_count, rel=0.05, abs=2),
        )


@parametrize_data_dirs
def test_distinct_route_counts_are_within_five_percent(spark, folder):
    assert_distinct_route_counts_close(spark, folder)


def test_distinct_route_counts_are_accurate_in_sketch_estimation_mode(spark, tables):
    rng = random.Random(4)
    trips = [
        make_route_trip(rng.randrange(400), rng.randrange(400), 1.0)
        for _ in range(80_000)
    ]
    assert_distinct_route_counts_close(spark, tables(taxi_trips=trips))

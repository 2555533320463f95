"""Tests for the trip-weather join and the weather impact reports."""

import csv
from datetime import date
from pathlib import Path

import pytest

from fareline.errors import MissingInputError
from fareline.jobs.cleaning import clean_trips
from fareline.jobs.integration import integrate_weather
from fareline.plans import weather as queries
from fareline.sources.tables import DataFolder
from tests.comparing import assert_same_rows, sort_rows, collect_sorted_rows
from tests.samples import report, make_trip

THREE_STATION_REPORTS = [
    report(station="A", tavg="40", prcp="0.3"),
    report(station="B", tavg="50", prcp="T"),
    report(station="C", tavg=None, prcp="0.1"),
]


def test_join_emits_one_row_per_trip_and_matching_weather_report(spark, tables):
    raw_trips = [
        make_trip(1),
        make_trip(2, "03/06/2024 10:00:00 AM"),
        make_trip(3, None),
    ]
    input_dir = tables(
        taxi_trips=raw_trips, daily_weather=[*THREE_STATION_REPORTS, report(None)]
    )
    pairs_df = queries.weather_integration_job(spark, input_dir)
    assert collect_sorted_rows(pairs_df, "trip_id", "tavg", "prcp") == [
        (1, 0.0, 0.1),
        (1, 40.0, 0.3),
        (1, 50.0, 0.0),
    ]


def test_daily_weather_averages_only_numeric_readings(spark, tables):
    joined_df = queries.trips_with_daily_weather(
        spark, tables(taxi_trips=[make_trip()], daily_weather=THREE_STATION_REPORTS)
    )
    assert_same_rows(
        collect_sorted_rows(joined_df, "weather_rows", "tavg", "prcp"), [(3, 45.0, 0.2)]
    )


def test_rain_impact_treats_threshold_as_clear_and_rounds_half_up(spark, tables):
    raw_trips = [
        make_trip(trip_distance=1.0, total_amount=-1.0),
        make_trip(trip_distance=1.01, total_amount=-1.01),
    ]
    impact_df = queries.rain_impact(
        spark, tables(taxi_trips=raw_trips, daily_weather=THREE_STATION_REPORTS)
    )
    assert collect_sorted_rows(impact_df) == [
        ("Clear", 4, 1.01, -1.01),
        ("Rainy", 2, 1.01, -1.01),
    ]


def test_day_with_three_readings_at_rain_threshold_is_clear(spark, tables):
    input_dir = tables(taxi_trips=[make_trip()], daily_weather=[report(prcp="0.1")] * 3)
    assert collect_sorted_rows(
        queries.rain_impact_by_borough(spark, input_dir), "condition", "trips"
    ) == [("Clear", 1)]


def test_snow_impact_excludes_trace_snowfall(spark, tables):
    input_dir = tables(taxi_trips=[make_trip()], daily_weather=[report(snow="T")])
    assert collect_sorted_rows(queries.snow_impact(spark, input_dir)) == [(None, 0)]


def test_temperature_bins_sort_ascending_and_ties_resolve_to_coldest(spark, tables):
    input_dir = tables(
        taxi_trips=[make_trip()],
        daily_weather=[
            report(tavg=temperature) for temperature in ("71", "-14", "M", "33")
        ],
    )
    assert [
        row.temp_bin for row in queries.temperature_demand(spark, input_dir).collect()
    ] == [-10, 0, 30, 70]
    assert collect_sorted_rows(queries.weather_impact_stats(spark, input_dir)) == [
        (None, 2.0, None, -10, 1)
    ]


def test_correlation_includes_days_without_trips(spark, tables):
    weather_reports = [
        report(date(2024, 3, day), tavg=str(10 * day), prcp="0.1", snow="M")
        for day in (4, 5, 6)
    ]
    raw_trips = [make_trip(), *[make_trip(pickup="03/06/2024 10:00:00 AM")] * 2]
    correlation_df = queries.demand_weather_correlation(
        spark, tables(taxi_trips=raw_trips, daily_weather=weather_reports)
    )
    expected = [
        (1, "tavg", 3, 3, 1.0, 0.1),
        (1, "prcp", 3, 3, None, None),
        (1, "snow", 0, 0, None, None),
    ]
    assert_same_rows(correlation_df.collect(), expected)


def test_stored_reports_match_queries_that_skip_row_level_join(
    spark, awkward_dir, warehouse
):
    data = DataFolder(spark, awkward_dir)
    clean_trips(spark, data.path("taxi_trips"), data.path("taxi_zones"), warehouse)
    integrate_weather(spark, data.path("daily_weather"), warehouse)
    queries_by_report = {
        "rain_impact": queries.rain_impact,
        "temperature_demand": queries.temperature_demand,
        "snow_impact": queries.snow_impact,
        "weather_stats": queries.weather_impact_stats,
    }
    for report_name, query in queries_by_report.items():
        expected_df = query(spark, awkward_dir)
        (report_path,) = Path(warehouse.report(report_name)).glob("*.csv")
        header, *actual_rows = csv.reader(report_path.read_text().splitlines())
        assert header == expected_df.columns
        expected_rows = [
            ["" if cell is None else str(cell) for cell in row]
            for row in expected_df.collect()
        ]
        assert sort_rows(actual_rows) == sort_rows(expected_rows)


def test_weather_integration_requires_cleaned_trips(spark, data, warehouse):
    with pytest.raises(MissingInputError, match="cleaned_trips"):
        integrate_weather(spark, data.path("daily_weather"), warehouse)

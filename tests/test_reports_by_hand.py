"""Check report queries on small synthetic datasets against manually calculated results."""

from datetime import date, datetime
from math import sqrt

import pytest

from fareline.plans.catalog import discover_queries
from tests.comparing import assert_same_rows
from tests.samples import CSV_HEADER, make_csv_line, make_export_rows, report, make_trip

MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)
WEDNESDAY = date(2024, 3, 6)
THURSDAY = date(2024, 3, 7)


def make_timed_trip(start, end, day=5, **fields):
    return make_trip(
        pickup=f"03/0{day}/2024 {start}",
        lpep_dropoff_datetime=f"03/0{day}/2024 {end}",
        **fields,
    )


def make_rush_hour_trip(**fields):
    return make_timed_trip("05:00:00 PM", "05:30:00 PM", **fields)


def morning(day, **fields):
    return make_timed_trip("10:00:00 AM", "10:30:00 AM", day, **fields)


# Trip IDs 1 and 3 (fold 0) fit y = 3 + 2x, IDs 2 and 4 (fold 1) fit y = 3 + 4x, and IDs 8 and 16 are held out.
TARIFF_TRIPS = [
    make_trip(trip_id, pulocationid=zone, trip_distance=miles, total_amount=total)
    for trip_id, zone, miles, total in [
        (1, 1, 1, 5),
        (3, 2, 3, 9),
        (2, 1, 1, 7),
        (4, 3, 3, 15),
        (8, 1, 2, 12),
        (16, 3, 4, 14),
    ]
]
MIXED_WEATHER_REPORTS = [
    *[report(prcp="0.1")] * 3,
    report(WEDNESDAY, prcp="0.3"),
    report(WEDNESDAY, prcp="0"),
    report(WEDNESDAY, prcp="T"),
    report(THURSDAY, prcp="1", snow="2"),
]

CASES = {
    "zone_congestion": (
        {
            "taxi_trips": [
                make_rush_hour_trip(trip_distance=2.0),
                make_timed_trip("07:59:59 PM", "08:59:59 PM", trip_distance=7.0),
                make_timed_trip("08:00:00 PM", "11:00:00 PM", trip_distance=45.0),
                make_timed_trip("08:00:00 PM", "11:00:01 PM"),
                make_timed_trip("08:00:00 PM", "08:00:00 PM"),
                make_trip(pulocationid=99),
            ]
        },
        [("Harbour", 2, 1, 6.0, 15.0, 2.5), (None, 0, 1, None, 4.0, None)],
    ),
    "zone_rush_premium": (
        {
            "taxi_trips": [
                *[
                    make_rush_hour_trip(total_amount=20.0),
                    make_rush_hour_trip(trip_distance=6.0, total_amount=40.0),
                    make_rush_hour_trip(total_amount=None),
                ],
                *[
                    make_trip(pickup=None),
                    make_rush_hour_trip(pulocationid=2),
                    make_trip(pulocationid=2, total_amount=0.0),
                ],
            ]
        },
        [("Harbour", 2, 1, 7.5, 5.0, 1.5), ("Old Town", 1, 1, 5.0, 0.0, None)],
    ),
    "borough_flow_matrix": (
        {
            "taxi_trips": [
                *[
                    make_trip(),
                    make_trip(pulocationid=2, trip_distance=5.0, total_amount=20.0),
                    make_trip(total_amount=None),
                ],
                *[
                    make_trip(dolocationid=None),
                    make_rush_hour_trip(dolocationid=3, total_amount=None),
                ],
            ]
        },
        [
            ("North", "North", "Off_Peak", 3, 0.75, 3.0, 15.0),
            ("North", None, "Off_Peak", 1, 0.25, 2.0, 10.0),
            ("North", "South", "Rush_Hour", 1, 1.0, 2.0, None),
        ],
    ),
    "borough_fare_volatility": (
        {
            "taxi_trips": [
                make_trip(total_amount=3.0),
                make_trip(total_amount=11.0),
                make_rush_hour_trip(total_amount=16.0),
                make_trip(pulocationid=None),
            ]
        },
        [
            ("North", "Off_Peak", 2, 7.0, 10.0, 4.0, 5.0),
            ("North", "Rush_Hour", 1, 16.0, 10.0, 6.0, 6.0),
            (None, "Off_Peak", 1, 10.0, 10.0, 0.0, 0.0),
        ],
    ),
    "location_traffic": (
        {
            "taxi_trips": [
                make_trip(),
                make_trip(dolocationid=1),
                make_trip(pulocationid=None, dolocationid=99),
                make_trip(fare_amount=0.0),
            ]
        },
        [
            (1, "Harbour", True, 2, 1, -1),
            (2, "Old Town", True, 0, 1, 1),
            (3, "Airfield", True, 0, 0, 0),
            (99, "99", False, 0, 1, 1),
        ],
    ),
    "trip_cleaning_funnel": (
        {
            "taxi_trips": [
                make_trip(fare_amount=None, trip_distance=0.0),
                make_trip(trip_distance=0.0, passenger_count=None),
                make_trip(passenger_count=None, pickup=None),
                make_trip(pickup="noon", pulocationid=99),
                make_trip(pulocationid=99, total_amount=0.0),
                *[
                    make_trip(total_amount=-1.0),
                    make_trip(),
                    make_trip(passenger_count=0),
                    make_trip(received_at=datetime(2024, 4, 30)),
                ],
            ]
        },
        [
            *(
                (MARCH, drop_reason, 1, 0.125)
                for drop_reason in ("bad_fare", "bad_distance", "no_passenger_count")
            ),
            *(
                (MARCH, drop_reason, 1, 0.125)
                for drop_reason in ("no_pickup_time", "no_pickup_zone", "bad_total")
            ),
            (MARCH, "kept", 2, 0.25),
            (APRIL, "kept", 1, 1.0),
        ],
    ),
    "weather_trip_speeds": (
        {
            "taxi_trips": [
                *map(morning, (5, 6, 7, 8)),
                make_timed_trip("10:15:00 AM", "11:45:00 AM", 6, trip_distance=4.0),
            ],
            "daily_weather": MIXED_WEATHER_REPORTS,
        },
        [
            ("Clear", 10, 1, 30.0, 4.0),
            ("Rainy", 10, 2, 60.0, 3.0),
            ("Snowy", 10, 1, 30.0, 4.0),
        ],
    ),
    "route_rain_premium": (
        {
            "taxi_trips": [
                *[
                    morning(5),
                    morning(5, total_amount=-3.0),
                    morning(6, total_amount=12.0),
                    morning(7, total_amount=18.0),
                ],
                *[morning(6, dolocationid=3), morning(8, dolocationid=3)],
            ],
            "daily_weather": MIXED_WEATHER_REPORTS,
        },
        [(1, 2, 2, 1, 15.0, 10.0, 1.5)],
    ),
    "route_distance_backtest": (
        {
            "taxi_trips": [
                *(
                    make_trip(trip_id, trip_distance=miles)
                    for trip_id, miles in [(1, 2.0), (2, 4.0), (8, 2.0), (16, 10.0)]
                ),
                make_trip(8, dolocationid=3),
            ],
            "daily_weather": [report()] * 2,
        },
        [("history", 4, 1, -3.0, 4.0, 5.0), ("default", 2, 1, 3.0, 3.0, 3.0)],
    ),
    "trip_csv_load_report": (
        {
            "trip_csv_lines": make_export_rows(
                {
                    "a": [
                        CSV_HEADER,
                        make_csv_line(),
                        make_csv_line(),
                        make_csv_line(total_amount="-4"),
                        " ",
                        "cut",
                        "cut",
                    ],
                    "b": [CSV_HEADER],
                }
            )
        },
        [("a", 7, 1, 1, 3, 2, 1, 16.0), ("b", 1, 1, 0, 0, 0, 0, 0.0)],
    ),
    "distance_fare_regression": (
        {"taxi_trips": TARIFF_TRIPS},
        [(4, 2, 3.0, 3.0, sqrt(5), -4.0)],
    ),
    "distance_fare_cross_validation": (
        {"taxi_trips": TARIFF_TRIPS},
        [
            (0, 2, 2, 4.0, 3.0, sqrt(20), sqrt(20)),
            (1, 2, 2, 2.0, 3.0, sqrt(20), sqrt(20)),
        ],
    ),
    "mean_fare_baseline_metrics": (
        {"taxi_trips": TARIFF_TRIPS},
        [
            ("overall", 2, sqrt(17), -16.0),
            ("borough", 2, sqrt(13), -12.0),
            ("zone", 2, sqrt(18.5), -17.5),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_report_matches_manually_calculated_rows(spark, tables, name):
    rows_by_table, expected = CASES[name]
    assert_same_rows(
        discover_queries()[name](spark, tables(**rows_by_table)).collect(), expected
    )

"""Tests for trip cleaning and the fare and zone reports."""

import random
from datetime import date, datetime
from pathlib import Path

import pytest

from fareline.errors import InvalidInputError, MissingInputError
from fareline.jobs import cleaning
from fareline.jobs.handover import export_table
from fareline.operators.fares import top_deviations
from fareline.operators.trips import build_timed_trips, with_duration, build_zoned_trips
from fareline.plans import trips as queries
from fareline.plans import zones as zone_queries
from fareline.sources import schemas
from tests.comparing import assert_same_rows, collect_sorted_rows, fetch_sql_rows
from tests.samples import ZONES, create_df, make_trip, write_file, make_zone


def run_cleaning(spark, input_dir, warehouse):
    return cleaning.clean_trips(
        spark,
        f"{input_dir}/taxi_trips.parquet",
        f"{input_dir}/taxi_zones.parquet",
        warehouse,
    )


def test_drops_trips_without_positive_fare_and_distance_and_keeps_duplicates(spark):
    invalid_trips = [
        make_trip(2, **{column: value})
        for column in ("fare_amount", "trip_distance")
        for value in (None, 0.0, -1.0)
    ]
    valid_df = build_timed_trips(
        create_df(
            spark,
            [
                make_trip(1),
                make_trip(1),
                make_trip(3, total_amount=None),
                *invalid_trips,
            ],
        )
    )
    assert collect_sorted_rows(valid_df, "trip_id") == [(1,), (1,), (3,)]


def test_derives_time_columns_and_handles_unparseable_timestamp(spark):
    timed_df = build_timed_trips(
        create_df(spark, [make_trip(1, "03/03/2024 07:59:59 PM"), make_trip(2, "soon")])
    )
    assert collect_sorted_rows(
        timed_df,
        "trip_id",
        "parsed_datetime",
        "join_date",
        "hour",
        "day_of_week",
        "time_bin",
    ) == [
        (1, datetime(2024, 3, 3, 19, 59, 59), date(2024, 3, 3), 19, 1, "Rush_Hour"),
        (2, None, None, None, None, "Off_Peak"),
    ]


def test_durations_use_wall_clock_time_and_exclude_trips_over_three_hours(spark):
    dropoff_times = [
        "12:59:59 AM",
        "01:00:00 AM",
        "01:00:01 AM",
        "04:00:00 AM",
        "04:00:01 AM",
        "noon",
    ]
    raw_trips = [
        make_trip(
            pickup="03/10/2024 01:00:00 AM",
            lpep_dropoff_datetime=f"03/10/2024 {dropoff_time}",
        )
        for dropoff_time in dropoff_times
    ]
    assert collect_sorted_rows(
        with_duration(build_timed_trips(create_df(spark, raw_trips))), "seconds"
    ) == [(1,), (10800,)]


def test_unknown_boroughs_are_averaged_as_one_group(spark, tables, warehouse):
    trips_by_id = {
        1: (1, 10.0),
        2: (2, 20.0),
        3: (1, None),
        4: (None, 1.0),
        5: (99, 5.0),
    }
    input_dir = tables(
        taxi_trips=[
            make_trip(trip_id, pulocationid=location_id, total_amount=total)
            for trip_id, (location_id, total) in trips_by_id.items()
        ]
    )
    assert collect_sorted_rows(
        run_cleaning(spark, input_dir, warehouse),
        "trip_id",
        "borough_avg_fare",
        "fare_deviation",
    ) == [
        (1, 15.0, -5.0),
        (2, 15.0, 5.0),
        (3, 15.0, None),
        (4, 3.0, -2.0),
        (5, 3.0, 2.0),
    ]
    assert collect_sorted_rows(cleaning.read_borough_summary(spark, warehouse)) == [
        ("North", 3, 15.0),
        (None, 2, 3.0),
    ]


def test_rerun_overwrites_cleaned_trips_and_borough_summary(spark, tables, warehouse):
    run_cleaning(spark, tables(taxi_trips=[make_trip(1), make_trip(2)]), warehouse)
    assert collect_sorted_rows(
        run_cleaning(
            spark, tables(taxi_trips=[make_trip(3, pulocationid=3)]), warehouse
        ),
        "trip_id",
    ) == [(3,)]
    (summary_path,) = Path(warehouse.borough_summary).glob("*.csv")
    assert summary_path.read_text() == "pu_borough,trips,avg_fare\nSouth,1,10.0\n"


def test_columns_outside_declared_schema_are_preserved(
    spark, tables, warehouse, tmp_path
):
    input_dir = tables()
    extended_schema = schemas.schema(schemas.TRIPS_SCHEMA, mta_tax=schemas.DOUBLE)
    write_file(
        Path(input_dir, "taxi_trips.parquet"),
        [make_trip(mta_tax=0.5, tip_amount=2.0)],
        extended_schema,
    )
    run_cleaning(spark, input_dir, warehouse)
    assert collect_sorted_rows(
        spark.read.parquet(warehouse.cleaned_trips), "mta_tax", "tip_amount"
    ) == [(0.5, 2.0)]
    assert collect_sorted_rows(
        export_table(spark, warehouse, str(tmp_path / "export")), "mta_tax"
    ) == [(0.5,)]


def test_duplicate_location_ids_fail_job_before_writing(spark, tables, warehouse):
    input_dir = tables(
        taxi_trips=[make_trip()],
        taxi_zones=[*ZONES, make_zone(3, "Twin"), make_zone(1, "Harbour")],
    )
    with pytest.raises(InvalidInputError, match="ids 1, 3"):
        run_cleaning(spark, input_dir, warehouse)
    assert not Path(warehouse.root).exists()


def test_missing_input_error_includes_path(spark, tmp_path, warehouse):
    with pytest.raises(MissingInputError, match="taxi_trips.parquet"):
        run_cleaning(spark, tmp_path, warehouse)


def test_export_and_zone_metrics_use_stored_trips(
    spark, awkward_dir, warehouse, tmp_path
):
    cleaned_df = run_cleaning(spark, awkward_dir, warehouse)
    assert collect_sorted_rows(
        export_table(spark, warehouse, str(tmp_path / "export"))
    ) == collect_sorted_rows(cleaned_df)
    metrics_df = cleaning.build_zone_metrics(spark, warehouse)
    assert_same_rows(
        metrics_df.collect(), fetch_sql_rows(awkward_dir, "SELECT * FROM rush_figures")
    )


@pytest.mark.parametrize("distinct_totals", [1, 5, 5000])
def test_top_deviations_ranking_is_exact_with_ties(spark, distinct_totals):
    rng = random.Random(distinct_totals)
    raw_trips = [
        make_trip(
            rng.randrange(1500), total_amount=float(rng.randrange(distinct_totals))
        )
        for _ in range(3000)
    ]
    raw_trips += [make_trip(7, total_amount=1e6)] * 1500
    ranked_ids = dict.fromkeys(
        row["trip_id"]
        for row in sorted(raw_trips, key=lambda r: (-r["total_amount"], r["trip_id"]))
    )
    zones_df = create_df(spark, ZONES, schemas.ZONES_SCHEMA)
    top_df = top_deviations(
        build_zoned_trips(create_df(spark, raw_trips), zones_df), zones_df
    )
    assert (
        sorted(collect_sorted_rows(top_df, "position", "trip_id"))
        == list(enumerate(ranked_ids, 1))[:20]
    )


def test_weekly_peak_breaks_ties_by_earliest_hour(spark, tables):
    pickups = [
        "03/05/2024 09:00:00 AM",
        "03/04/2024 11:00:00 PM",
        "03/04/2024 10:00:00 PM",
    ]
    profile_df = zone_queries.zone_weekly_demand_profile(
        spark, tables(taxi_trips=[make_trip(1, time) for time in pickups])
    )
    assert profile_df.count() == 3 * 168
    assert collect_sorted_rows(
        profile_df.filter("is_peak"), "locationid", "day_of_week", "hour"
    ) == [(1, 2, 22)]


def assert_quantiles_within_tolerance(spark, input_dir):
    groups = fetch_sql_rows(
        input_dir,
        """SELECT pu_zone, time_bin, list(total_amount ORDER BY total_amount)
        FROM zoned_trips WHERE total_amount IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        (row.pu_zone, row.time_bin): row
        for row in queries.approx_fare_quantiles(spark, input_dir).collect()
    }
    assert len(estimates) == len(groups)
    for zone, time_bin, totals in groups:
        row, count = estimates[zone, time_bin], len(totals)
        assert row.trips == count and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [rank for rank, total in enumerate(totals, 1) if total == estimate]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= count / 1000 + 1
            )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_quantile_rank_error_is_within_tolerance(spark, request, folder):
    assert_quantiles_within_tolerance(spark, request.getfixturevalue(folder))


def test_quantiles_stay_within_tolerance_when_group_exceeds_sketch_size(spark, tables):
    rng = random.Random(5)
    raw_trips = [
        make_trip(total_amount=round(rng.lognormvariate(5, 1), 2))
        for _ in range(120_000)
    ]
    assert_quantiles_within_tolerance(spark, tables(taxi_trips=raw_trips))


def test_error_lists_all_duplicate_location_ids(spark, tables, warehouse):
    input_dir = tables(
        taxi_zones=[make_zone(location_id, "Twin") for location_id in range(1500)] * 2
    )
    with pytest.raises(InvalidInputError, match="ids 0, 1, .*, 1498, 1499$"):
        run_cleaning(spark, input_dir, warehouse)

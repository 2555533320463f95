"""Tests for tables updated incrementally in monthly batches."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fareline.errors import InvalidInputError
from fareline.jobs import current_trips
from fareline.jobs.current_trips import CurrentTrips, upsert_trips
from fareline.jobs.route_table import RouteTable, merge_routes
from fareline.sources import schemas, sinks
from fareline.sources.deliveries import Delivery, find_delivery
from fareline.sources.tables import DataFolder
from fareline.sources.workspace import BROADCAST_LIMIT_SETTING
from tests.comparing import assert_same_rows, collect_sorted_rows, fetch_sql_rows
from tests.samples import create_df, report, make_trip, write_file

MARCH, APRIL, MAY = (date(2024, month, 1) for month in (3, 4, 5))


def version(trip_id, month, total, **fields):
    return make_trip(
        trip_id, received_at=datetime(2024, month, 1), total_amount=total, **fields
    )


TRIP_VERSIONS = [
    *[version(1, 3, 10.0)] * 2,
    *[version(2, 3, 20.0), version(2, 4, 5.0)],
    *[version(3, 3, 30.0), version(3, 5, 30.0, fare_amount=0.0)],
    *[version(4, 3, 40.0), version(4, 4, 40.0, fare_amount=None), version(4, 5, 41.0)],
    *[version(5, 4, None), version(5, 4, -50.0)],
    *[version(6, 4, 60.0), version(6, 4, 61.0, trip_distance=0.0)],
]
EXPECTED_AFTER_APRIL = [(1, 10.0), (2, 5.0), (3, 30.0), (5, -50.0)]
EXPECTED_AFTER_MAY = [(1, 10.0), (2, 5.0), (4, 41.0), (5, -50.0)]


def collect_trip_totals(df):
    return collect_sorted_rows(df, "trip_id", "total_amount")


def get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


@pytest.fixture
def staged(spark, tmp_path):
    table = CurrentTrips(spark, str(tmp_path))
    table.stage(Delivery(create_df(spark, TRIP_VERSIONS)))
    return table


def test_merge_handles_duplicates_corrections_voids_and_ties(staged):
    march, april, may = staged.batches.due()
    assert [march.month, april.month, may.month] == [MARCH, APRIL, MAY]
    assert collect_trip_totals(staged.read()) == []
    for batch in (march, april, april, march):
        staged.merge(batch)
    assert collect_trip_totals(staged.read()) == EXPECTED_AFTER_APRIL
    staged.merge(may)
    assert collect_trip_totals(staged.read()) == EXPECTED_AFTER_MAY


def test_batch_cannot_be_skipped(staged):
    with pytest.raises(InvalidInputError, match="2024-04-01"):
        staged.merge(staged.batches.due()[1])


def test_compaction_is_crash_safe_and_reads_need_no_shuffle_or_join(
    spark, staged, tmp_path, configure
):
    configure(
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    for batch in staged.batches.due():
        staged.merge(batch)
    staged.compact()
    # Simulate a crash during compaction by truncating the commit metadata and the rewritten files.
    for path in [
        tmp_path / "commits/3.json",
        *(tmp_path / "commits/3").rglob("*.parquet"),
    ]:
        path.write_text("")
    reopened = CurrentTrips(spark, str(tmp_path))
    assert collect_trip_totals(reopened.read()) == EXPECTED_AFTER_MAY
    reopened.compact()
    plan = reopened.read()._jdf.queryExecution().executedPlan().toString()
    assert (
        collect_trip_totals(reopened.read()) == EXPECTED_AFTER_MAY
        and "Exchange" not in plan
        and "Join" not in plan
    )


@pytest.mark.parametrize(
    "delivered",
    ["beside the first", "after archiving", "in the same file", "as a rewrite"],
)
def test_late_arriving_data_matches_full_load_and_replay_is_idempotent(
    spark, tmp_path, delivered
):
    initial_rows = [version(1, 3, 10.0)]
    late_rows = [
        version(2, 3, 20.0),
        make_trip(1, received_at=datetime(2024, 3, 9), fare_amount=0.0),
        version(3, 4, 30.0),
    ]
    source = tmp_path / "inbox"
    weather_path = write_file(
        tmp_path / "weather.parquet", [report()], schemas.WEATHER_SCHEMA
    )

    def run_jobs():
        merge_routes(spark, str(source), weather_path, str(tmp_path / "routes"))
        current_df = upsert_trips(spark, str(source), str(tmp_path / "current"))
        return collect_trip_totals(current_df), collect_sorted_rows(
            RouteTable(spark, str(tmp_path / "routes")).read()
        )

    write_file(source / "first file.parquet", initial_rows)
    assert run_jobs() == ([(1, 10.0)], [(1, 2, 1, 2.0)])
    if delivered in ("after archiving", "as a rewrite"):
        (source / "first file.parquet").unlink()
    file_name = (
        "first file.parquet" if delivered == "in the same file" else "second.parquet"
    )
    write_file(
        source / file_name,
        (
            initial_rows + late_rows
            if delivered in ("in the same file", "as a rewrite")
            else late_rows
        ),
    )
    assert run_jobs() == ([(2, 20.0), (3, 30.0)], [(1, 2, 3, 2.0)])
    mtimes_before = get_parquet_mtimes(tmp_path)
    assert (
        run_jobs() == ([(2, 20.0), (3, 30.0)], [(1, 2, 3, 2.0)])
        and get_parquet_mtimes(tmp_path) == mtimes_before
    )


def test_upsert_ignores_stale_versions_and_quarantines_null_received_at(
    spark, tmp_path
):
    source = tmp_path / "inbox"
    output = str(tmp_path / "current")
    for name, records in {
        "newer": TRIP_VERSIONS[::-1][:-3],
        "older": [*TRIP_VERSIONS[:7], make_trip(9, received_at=None)],
    }.items():
        write_file(source / f"{name}.parquet", records)
        current_df = upsert_trips(spark, str(source), output)
    assert collect_trip_totals(current_df) == EXPECTED_AFTER_MAY
    assert collect_sorted_rows(
        CurrentTrips(spark, output).batches.quarantined(), "trip_id"
    ) == [(9,)]


def test_next_run_applies_deferred_month_without_rewriting_files(spark, tmp_path):
    source = write_file(tmp_path / "trips.parquet", TRIP_VERSIONS)
    output = str(tmp_path / "current")
    assert (
        collect_trip_totals(
            upsert_trips(spark, source, output, before=date(2024, 5, 31))
        )
        == EXPECTED_AFTER_APRIL
    )
    mtimes_before = get_parquet_mtimes(output)
    assert (
        collect_trip_totals(upsert_trips(spark, source, output)) == EXPECTED_AFTER_MAY
    )
    assert mtimes_before.items() < get_parquet_mtimes(output).items()
    assert (
        collect_trip_totals(upsert_trips(spark, source, output)) == EXPECTED_AFTER_MAY
    )


def test_uncommitted_batch_is_ignored_on_read_and_reapplied(spark, tmp_path):
    source = write_file(tmp_path / "trips.parquet", TRIP_VERSIONS)
    output = str(tmp_path / "current")
    upsert_trips(spark, source, output)
    for commit_file in ("commits/2.json", "commits/3.json"):
        Path(output, commit_file).unlink()
    assert (
        collect_trip_totals(CurrentTrips(spark, output).read()) == EXPECTED_AFTER_APRIL
    )
    assert (
        collect_trip_totals(upsert_trips(spark, source, output)) == EXPECTED_AFTER_MAY
    )


def test_upsert_requires_trip_id_and_received_at_columns(spark, tmp_path):
    source = write_file(
        tmp_path / "trips.parquet", [make_trip()], schemas.METER_RECORD_SCHEMA
    )
    with pytest.raises(InvalidInputError, match="trip_id, received_at"):
        upsert_trips(spark, source, str(tmp_path / "current"))


def test_route_merge_is_idempotent_and_updates_only_affected_routes(spark, tmp_path):
    raw_trips = [
        version(1, 3, 9.0),
        version(2, 3, 9.0, dolocationid=3),
        version(3, 4, 9.0, trip_distance=5.0),
    ]
    table = RouteTable(spark, str(tmp_path / "routes"))
    table.stage(
        find_delivery(spark, write_file(tmp_path / "trips.parquet", raw_trips), {}),
        create_df(spark, [report()] * 2, schemas.WEATHER_SCHEMA),
    )
    for batch in table.batches.due() * 2:
        table.merge(batch)
    assert collect_sorted_rows(table.read()) == [(1, 2, 4, 3.5), (1, 3, 2, 2.0)]
    assert collect_sorted_rows(table.change_log()) == [
        (0, MARCH, 1, 2, "insert", 2, 2, 2.0),
        (0, MARCH, 1, 3, "insert", 2, 2, 2.0),
        (1, APRIL, 1, 2, "update", 2, 4, 3.5),
    ]


def test_route_table_matches_full_recompute_after_restart(spark, awkward_dir, tmp_path):
    data = DataFolder(spark, awkward_dir)
    output = str(tmp_path)
    input_paths = data.path("taxi_trips"), data.path("daily_weather")
    merge_routes(spark, *input_paths, output, before=APRIL)
    max(Path(output).glob("commits/*.json")).unlink()
    merge_routes(spark, *input_paths, output)
    assert_same_rows(
        RouteTable(spark, output).read().collect(),
        fetch_sql_rows(awkward_dir, "SELECT * FROM route_means"),
    )


def test_broadcasts_only_repeated_ids_when_ids_arrive_out_of_order(
    spark, tmp_path, monkeypatch
):
    def replicate_with_ids(row, start_id):
        return create_df(spark, [row]).withColumn(
            "trip_id", F.expr(f"explode(sequence({start_id}L, 120000L, 2L))")
        )

    trips_df = replicate_with_ids(version(0, 3, 10.0), 2).union(
        replicate_with_ids(version(0, 4, 10.0), 1)
    )
    trips_df.union(create_df(spark, [version(2, 4, 99.0)])).write.parquet(
        str(tmp_path / "trips")
    )
    broadcast_counts = []
    monkeypatch.setattr(
        current_trips,
        "broadcast_if_small",
        lambda ids_df: broadcast_counts.append(ids_df.count()) or ids_df,
    )
    current_df = upsert_trips(spark, str(tmp_path / "trips"), str(tmp_path / "current"))
    assert current_df.count() == 120_000 and collect_trip_totals(
        current_df.filter("total_amount != 10")
    ) == [(2, 99.0)]
    assert max(broadcast_counts) == 1


def test_read_amplification_does_not_grow_with_month_count(spark, tmp_path, rows_read):
    records = [
        version(100 * month + index, month, 10.0)
        for month in range(1, 13)
        for index in range(100)
    ]
    records += [version(100 + month, month, 99.0) for month in range(2, 13)]
    source = write_file(tmp_path / "trips.parquet", records)
    output = str(tmp_path / "current")
    assert rows_read(lambda: upsert_trips(spark, source, output)) < 6 * len(records)
    current_df = CurrentTrips(spark, output).read()
    assert (
        current_df.count() == 1200
        and current_df.filter("total_amount = 99").count() == 11
    )


@pytest.mark.parametrize("few_suspects", [0, current_trips.FEW_SUSPECTS])
def test_each_commit_reads_as_snapshot_after_its_batch(
    spark, tmp_path, monkeypatch, few_suspects
):
    monkeypatch.setattr(current_trips, "FEW_SUSPECTS", few_suspects)
    source = tmp_path / "inbox"
    output = str(tmp_path / "current")
    write_file(
        source / "first.parquet",
        [version(None, 2, 1.0), version(1, 5, 15.0), version(2, 3, 23.0)],
    )
    upsert_trips(spark, str(source), output)
    initial_commit_count = len(CurrentTrips(spark, output).batches.commits)
    march = [
        version(1, 3, 13.0),
        version(2, 3, 23.0),
        version(3, 3, 33.0),
        version(None, 3, 2.0),
    ]
    april = [version(2, 4, 24.0), version(3, 4, 34.0, fare_amount=None)]
    write_file(
        source / "second.parquet",
        march * 2 + april + [version(1, 5, 16.0), version(3, 5, None)],
    )
    upsert_trips(spark, str(source), output)

    null_id_rows = [(None, 1.0), (None, 2.0)]
    snapshots = [
        [(1, 15.0), (2, 23.0), (3, 33.0)],
        [(1, 15.0), (2, 24.0)],
        [(1, 16.0), (2, 24.0), (3, None)],
    ]
    for commit_count, expected in enumerate(snapshots, initial_commit_count + 1):
        table = CurrentTrips(spark, output)
        del table.batches.commits[commit_count:]
        assert_same_rows(collect_trip_totals(table.read()), expected + null_id_rows)


def test_merges_batches_across_deliveries_and_outlier_months(spark, tmp_path):
    misdated = [
        make_trip(7, received_at=datetime(year, 1, 9), total_amount=float(year))
        for year in (1001, 9999)
    ]
    source = tmp_path / "inbox"
    output = str(tmp_path / "current")
    write_file(source / "first.parquet", TRIP_VERSIONS[::2] + misdated)
    assert (
        collect_trip_totals(upsert_trips(spark, str(source), output, before=date.min))
        == []
    )
    write_file(source / "second.parquet", TRIP_VERSIONS[1::2])
    assert collect_trip_totals(upsert_trips(spark, str(source), output)) == [
        *EXPECTED_AFTER_MAY,
        (7, 9999.0),
    ]


def test_merge_sorts_at_most_once_per_write(staged, monkeypatch):
    original_write = sinks.write_table
    sort_counts = []

    def count_sorts_and_write(df, path, partition_by=()):
        sort_counts.append(
            df._jdf.queryExecution().executedPlan().toString().count("- Sort [")
            + bool(partition_by)
        )
        original_write(df, path, partition_by)

    monkeypatch.setattr(current_trips, "FEW_SUSPECTS", 0)
    for module in ("batches", "workspace"):
        monkeypatch.setattr(
            f"fareline.sources.{module}.write_table", count_sorts_and_write
        )
    staged.merge(*staged.batches.due())
    assert (
        max(sort_counts) == 1
        and collect_trip_totals(staged.read()) == EXPECTED_AFTER_MAY
    )

"""Check that streaming results match batch SQL regardless of arrival order, batch boundaries and restarts."""

import os
from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from fareline.errors import MissingInputError
from fareline.plans import streams as queries
from fareline.sources import schemas
from fareline.streaming import boroughs, cleaning, demand, weather
from fareline.streaming.arrivals import ArrivalLog
from fareline.streaming.runner import TriggerConfig
from tests.comparing import (
    assert_matches_sql,
    sort_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.samples import make_edge_case_tables, create_df, make_trip, write_file

ROWS = make_edge_case_tables()
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def zones(awkward_dir):
    return f"{awkward_dir}/taxi_zones.parquet"


def write_trip_batch(input_dir, batch_index):
    write_file(
        Path(input_dir, f"{batch_index}.parquet"), ROWS["taxi_trips"][batch_index::3]
    )


def run_with_crash_and_restart(start_query, write_batch, output_dir):
    """Process two input batches, simulate a crash between the last write and its commit, then restart with a third."""
    write_batch(2)
    write_batch(0)
    start_query().awaitTermination()
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)
    write_batch(1)
    start_query().awaitTermination()


def test_trip_cleaning_matches_sql_after_restart(
    spark, awkward_dir, inbox, zones, output
):
    run_with_crash_and_restart(
        lambda: cleaning.start_trip_cleaning(
            spark, inbox, zones, output, ONE_FILE_PER_BATCH
        ),
        lambda batch_index: write_trip_batch(inbox, batch_index),
        output,
    )
    cleaned_df = cleaning.read_streamed_trips(spark, output)
    assert collect_sorted_rows(cleaned_df) == sort_rows(
        fetch_sql_rows(
            awkward_dir, f"SELECT {', '.join(cleaned_df.columns)} FROM zoned_trips"
        )
    )


def test_borough_summary_matches_sql_after_restart(
    spark, awkward_dir, inbox, zones, output
):
    run_with_crash_and_restart(
        lambda: boroughs.start_borough_summary(
            spark, inbox, zones, output, ONE_FILE_PER_BATCH
        ),
        lambda batch_index: write_trip_batch(inbox, batch_index),
        output,
    )
    assert_matches_sql(
        boroughs.read_streamed_summary(spark, output),
        awkward_dir,
        queries.STREAM_BOROUGH_SUMMARY_SQL,
    )


def test_borough_state_partition_count_ignores_session_shuffle_partitions(
    spark, inbox, zones, output, configure
):
    configure({"spark.sql.shuffle.partitions": "5000"})
    write_trip_batch(inbox, 0)
    query = boroughs.start_borough_summary(spark, inbox, zones, output)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].numStateStoreInstances
        == boroughs.NUM_STATE_PARTITIONS
    )


def test_hourly_demand_matches_sql_after_restart(spark, awkward_dir, inbox, output):
    run_with_crash_and_restart(
        lambda: demand.start_hourly_demand(spark, inbox, output, ONE_FILE_PER_BATCH),
        lambda batch_index: write_trip_batch(inbox, batch_index),
        output,
    )
    assert_matches_sql(
        demand.read_hourly_demand(spark, output),
        awkward_dir,
        queries.STREAM_ZONE_HOURLY_DEMAND_SQL,
    )


def test_hourly_demand_deduplicates_trip_ids_within_hour_and_zone(spark, inbox, output):
    earlier_hour = "03/05/2024 09:59:59 AM"
    batches = [
        [make_trip(5)],
        [make_trip(9, fare_amount=0.0)],
        [make_trip(5), make_trip(4), make_trip(5, earlier_hour)],
        [make_trip(4), make_trip(6)],
    ]
    for batch_index, records in enumerate(batches):
        write_file(Path(inbox, f"{batch_index}.parquet"), records)
        demand.start_hourly_demand(spark, inbox, output).awaitTermination()
    counts_by_window = dict(
        collect_sorted_rows(
            demand.read_hourly_demand(spark, output), "window_start", "trips"
        )
    )
    assert counts_by_window == {datetime(2024, 3, 5, 9): 1, datetime(2024, 3, 5, 10): 3}


def test_hourly_demand_updates_immediately_and_rejects_late_and_future_dated_records(
    spark, inbox, output
):
    received_times = {
        1: (5, 10, 0, 0),
        2: (6, 10, 0, 0),
        3: (6, 10, 0, 1),
        4: (5, 9, 59, 59),
    }
    records = [
        make_trip(trip_id, received_at=datetime(2024, 3, *time_parts))
        for trip_id, time_parts in received_times.items()
    ]
    query = demand.start_hourly_demand(
        spark, inbox, output, TriggerConfig(every="1 second")
    )
    try:
        for batch_index, (batch_records, expected_count) in enumerate(
            [(records[:1], 1), (records, 2)]
        ):
            Path(write_file(Path(inbox, "_arriving"), batch_records)).rename(
                Path(inbox, f"{batch_index}.parquet")
            )
            query.processAllAvailable()
            demand_df = demand.read_hourly_demand(spark, output)
            assert collect_sorted_rows(demand_df) == [
                (datetime(2024, 3, 5, 10), 1, "Off_Peak", expected_count)
            ]
    finally:
        query.stop()
    assert collect_sorted_rows(
        demand.read_rejected_pickups(spark, output), "trip_id", "kind"
    ) == [(3, "late"), (4, "future_dated")]


def test_weather_join_matches_sql_regardless_of_arrival_order(
    spark, awkward_dir, inbox, output, tmp_path
):
    def write_batch(batch_index):
        write_trip_batch(inbox, batch_index)
        write_file(
            tmp_path / "reports" / f"{batch_index}.parquet",
            ROWS["daily_weather"][batch_index::3],
            schemas.WEATHER_SCHEMA,
        )

    reports_dir = str(tmp_path / "reports")
    run_with_crash_and_restart(
        lambda: weather.start_weather_integration(
            spark, inbox, reports_dir, output, ONE_FILE_PER_BATCH
        ),
        write_batch,
        output,
    )
    rain_stats_df = weather.read_daily_rain_stats(spark, output)
    assert_matches_sql(
        rain_stats_df, awkward_dir, queries.STREAM_WEATHER_INTEGRATION_SQL
    )
    pairs_df = weather.read_streamed_pairs(spark, output)
    assert collect_sorted_rows(pairs_df) == sort_rows(
        fetch_sql_rows(
            awkward_dir, f"SELECT {', '.join(pairs_df.columns)} FROM trip_pairs"
        )
    )


def test_arrival_log_lookback_file_count_stays_bounded_as_batches_accumulate(
    spark, output
):
    schema = schemas.schema(trip_id=schemas.BIGINT, join_date=schemas.DATE)
    expected_rows = []
    file_counts = []
    for batch_id in range(33):
        # Eight batches per day; the last one arrives very late. Each batch reopens the log to simulate a restart.
        day = date(2024, 3, 1) + timedelta(batch_id % 32 // 8)
        log = ArrivalLog(spark, output, schema)
        batch_df = create_df(spark, [{"trip_id": batch_id, "join_date": day}], schema)
        for _ in range(2 if batch_id % 11 == 7 else 1):
            log.append(batch_df, batch_id, [day])
        file_counts.append(len(log.before(batch_id, [day]).inputFiles()))
        expected_rows.append((batch_id, day))
    assert file_counts == [0, 1, 1, 2, 1, 2, 2, 3] * 4 + [1]
    assert (
        collect_sorted_rows(log.everything()) == sort_rows(expected_rows)
        and len(log.everything().inputFiles()) == 5
    )


def test_csv_exports_are_ingested_exactly_once(spark, awkward_dir, inbox, output):
    lines_by_file = defaultdict(list)
    for line in ROWS["trip_csv_lines"]:
        lines_by_file[line["file_name"]].append(line["line_text"])

    def write_batch(batch_index):
        file_name = list(lines_by_file)[batch_index]
        Path(inbox, file_name).write_text("\n".join(lines_by_file[file_name]))

    run_with_crash_and_restart(
        lambda: cleaning.start_export_intake(spark, inbox, output, ONE_FILE_PER_BATCH),
        write_batch,
        output,
    )
    ingested_df = cleaning.read_intake(spark, output)
    assert_matches_sql(
        cleaning.summarize_daily_loads(ingested_df),
        awkward_dir,
        queries.STREAM_CSV_INGEST_SQL,
    )
    malformed_sql = "SELECT file_name, line_text, status FROM checked_lines WHERE status IN ('field_count', 'bad_number')"
    quarantined_df = ingested_df.filter("outcome = 'quarantined'")
    assert collect_sorted_rows(
        quarantined_df, "file_name", "line_text", "status"
    ) == sort_rows(fetch_sql_rows(awkward_dir, malformed_sql))


def test_file_with_old_modification_time_is_processed(spark, inbox, zones, output):
    write_file(Path(inbox, "recent.parquet"), [make_trip(1)])
    cleaning.start_trip_cleaning(spark, inbox, zones, output).awaitTermination()
    os.utime(write_file(Path(inbox, "old.parquet"), [make_trip(2)]), (1000, 1000))
    cleaning.start_trip_cleaning(spark, inbox, zones, output).awaitTermination()
    assert collect_sorted_rows(
        cleaning.read_streamed_trips(spark, output), "trip_id"
    ) == [(1,), (2,)]


def test_missing_input_dir_error_includes_path(spark, tmp_path, output):
    with pytest.raises(MissingInputError, match="nowhere"):
        demand.start_hourly_demand(spark, str(tmp_path / "nowhere"), output)

"""Tests for readers, writers and the workspace."""

import gzip
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from fareline.concurrency import run_concurrently
from fareline.errors import InvalidInputError, MissingInputError
from fareline.jobs.cleaning import clean_trips
from fareline.operators.trips import with_duration
from fareline.sources import sinks, storage, tables, workspace
from fareline.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    NATIVE_TIMESTAMP_COLUMNS,
    STRING,
    TRIPS_SCHEMA,
    WALL_CLOCK,
    schema,
)
from tests.comparing import collect_sorted_rows
from tests.samples import create_df, make_trip, enumerate_strings, write_file


def test_csv_trip_columns_resolve_by_header_ignoring_case_and_order(spark, tmp_path):
    path = tmp_path / "Trips.CSV"
    path.write_text(
        "total_amount,PULocationID,DOLocationID,mta_tax,passenger_count,"
        "lpep_pickup_datetime,trip_distance,fare_amount\n"
        "9.5,74,75,0.5,2.0,03/05/2024 10:00:00 AM,1.2,8\n"
        'NaN,,75,0.5,two,,"1,204.4",8\n'
    )
    trips_df = tables.read_trips(spark, str(path))
    assert collect_sorted_rows(
        trips_df,
        "pulocationid",
        "passenger_count",
        "trip_distance",
        "total_amount",
        "mta_tax",
        "extra",
    ) == [
        (74, 2, 1.2, 9.5, "0.5", None),
        (None, None, None, None, "0.5", None),
    ]
    assert trips_df.select("trip_id").dropna().distinct().count() == 2


def test_extra_csv_columns_use_declared_or_inferred_types(
    spark, empty_dir, warehouse, tmp_path
):
    path = tmp_path / "trips.csv"
    zones_path = f"{empty_dir}/taxi_zones.parquet"
    path.write_text(
        "MTA tax.usd,kind,record,Zip,huge,label,unused,listed_id,"
        "lpep_pickup_datetime,pulocationid,dolocationid,trip_distance,fare_amount,total_amount\n"
        f'1,2,{2**63 - 1},007,{2**64},"a, b",,5,,1,2,1,1,1\n'
        "0.5,,3,008,1,4,,6,,1,2,1,1,1\n"
    )
    clean_trips(spark, str(path), zones_path, warehouse, extra_types="zip string")
    cleaned_df = sinks.read_output(spark, warehouse.cleaned_trips)
    assert [dtype for _, dtype in cleaned_df.dtypes[:8]] == [
        "double",
        "int",
        "bigint",
        *["string"] * 4,
        "int",
    ]
    assert sorted(row[:8] for row in cleaned_df.collect()) == [
        (0.5, None, 3, "008", "1", "4", None, 6),
        (1.0, 2, 2**63 - 1, "007", str(2**64), "a, b", None, 5),
    ]
    with pytest.raises(InvalidInputError, match="absent"):
        clean_trips(spark, str(path), zones_path, warehouse, extra_types="absent int")


def test_cleaning_preserves_native_timestamps(spark, empty_dir, warehouse, tmp_path):
    # The first timestamp falls in the session time zone's DST gap; the last two are midnight and noon.
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 250),
        datetime(1582, 10, 10),
        datetime(9999, 12, 31, 12),
    ]
    rows = [
        make_trip(trip_id, ts, lpep_dropoff_datetime=ts.replace(minute=45))
        for trip_id, ts in enumerate(timestamps)
    ]
    timestamp_schema = schema(
        **{
            field.name: (
                WALL_CLOCK if field.name in NATIVE_TIMESTAMP_COLUMNS else field.dataType
            )
            for field in TRIPS_SCHEMA
        }
    )
    source_path = write_file(
        tmp_path / "trips.parquet",
        [*rows, make_trip(3, None, lpep_dropoff_datetime=None)],
        timestamp_schema,
    )
    cleaned_df = clean_trips(
        spark, source_path, f"{empty_dir}/taxi_zones.parquet", warehouse
    )
    expected = [
        (trip_id, ts, ts.date(), ts.hour) for trip_id, ts in enumerate(timestamps)
    ]
    assert collect_sorted_rows(
        cleaned_df, "trip_id", "parsed_datetime", "join_date", "hour"
    ) == [*expected, (3, None, None, None)]
    assert collect_sorted_rows(with_duration(cleaned_df), "trip_id", "seconds") == [
        (0, 900),
        (1, 2700),
        (2, 2700),
    ]
    pickup_times = [
        text[11:]
        for _, text in collect_sorted_rows(
            cleaned_df, "trip_id", "lpep_pickup_datetime"
        )[:3]
    ]
    assert pickup_times == ["02:30:00 AM", "12:00:00 AM", "12:00:00 PM"]


def test_reads_zone_and_weather_files_with_source_headers(spark, tmp_path):
    (tmp_path / "zones.csv").write_text(
        '"LocationID","Borough","Zone"\n4,"North","Mill ""Yards"", East "\n'
    )
    with gzip.open(tmp_path / "weather.csv.gz", "wt") as gzip_file:
        gzip_file.write(
            '"STATION","NAME","DATE","PRCP","SNOW","TAVG"\n"A1","FIELD, XX","2024-03-05","T",,"41"\n'
        )
    zones_df = tables.read_zones(spark, str(tmp_path / "zones.csv"))
    weather_df = tables.read_weather(spark, str(tmp_path / "weather.csv.gz"))
    assert collect_sorted_rows(zones_df, "locationid", "zone_name") == [
        (4, 'Mill "Yards", East ')
    ]
    assert collect_sorted_rows(weather_df, "weather_date", "tavg", "prcp", "snow") == [
        (date(2024, 3, 5), "41", "T", None)
    ]


def test_input_path_supports_glob_patterns(spark, tmp_path):
    for name, text in {"a.csv": "jfk", "b.csv": "lga", "notes.txt": "skip"}.items():
        (tmp_path / name).write_text(f"alias_text,zone_name\n{text},Airport\n")
    assert collect_sorted_rows(
        tables.read_aliases(spark, f"{tmp_path}/*.csv"), "alias_text"
    ) == [("jfk",), ("lga",)]
    with pytest.raises(MissingInputError):
        tables.read_aliases(spark, f"{tmp_path}/*.parquet")


def test_error_lists_missing_columns(spark, tmp_path):
    (tmp_path / "zones.csv").write_text("LocationID\n1\n")
    with pytest.raises(InvalidInputError, match="borough, zone_name"):
        tables.read_zones(spark, str(tmp_path / "zones.csv"))


def test_csv_output_round_trips_and_overwrites_regular_file(spark, tmp_path):
    csv_schema = schema(
        text=STRING, whole=BIGINT, number=DOUBLE, moment=WALL_CLOCK, day=DATE
    )
    texts = [
        None,
        "",
        " padded ",
        'a,"b"',
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        "#hash",
        "null",
        "text",
        "Éire 🚕",
    ]
    rows = [{"text": text} for text in texts] + [
        {
            "whole": 2**63 - 1,
            "number": 0.1 + 0.2,
            "moment": datetime(2024, 3, 10, 2, 30, 0, 1),
            "day": date.max,
        },
        {
            "whole": -1,
            "number": 1e-300,
            "moment": datetime(1582, 10, 10),
            "day": date(1582, 10, 10),
        },
    ]
    df = create_df(spark, rows, csv_schema).coalesce(2)
    path = tmp_path / "export.csv"
    path.write_text("an earlier export")
    sinks.write_csv(df, str(path))
    assert collect_sorted_rows(
        sinks.read_csv_output(spark, str(path), csv_schema)
    ) == collect_sorted_rows(df)


def test_csv_round_trip_preserves_special_characters_in_any_position(spark, tmp_path):
    csv_schema = schema(first=STRING, number=BIGINT, last=STRING)
    texts = enumerate_strings('a,"\\ \r\n#\0\ufeff')
    rows = [
        {"first": text, "number": index, "last": text}
        for index, text in enumerate(texts)
    ]
    sinks.write_csv(create_df(spark, rows, csv_schema), str(tmp_path / "texts"))
    result_df = sinks.read_csv_output(
        spark, str(tmp_path / "texts"), csv_schema
    ).orderBy("number")
    assert [row.asDict() for row in result_df.collect()] == rows


def test_table_overwrite_ignores_cluster_partition_overwrite_mode(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    df = spark.range(3).selectExpr("id", "id AS part")
    path = str(tmp_path / "table")
    sinks.write_table(df, path, ["part"])
    sinks.write_table(df.filter("id = 1"), path, ["part"])
    assert collect_sorted_rows(sinks.read_output(spark, path, df.schema)) == [(1, 1)]


def test_rejects_table_without_success_marker(spark, tmp_path):
    df, path = spark.range(3), str(tmp_path / "table")
    sinks.write_table(df, path)
    Path(path, "_SUCCESS").unlink()
    with pytest.raises(MissingInputError, match="Unfinished input"):
        sinks.read_output(spark, path, df.schema)


def test_truncated_metadata_reads_as_empty(spark, tmp_path):
    (tmp_path / "note.json").write_text('{"finished_st')
    assert storage.read_metadata(spark, str(tmp_path / "note.json")) == {}


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in workspace.materialize(spark.range(3), "numbers").inputFiles()
    )
    assert workspace.checkpoint_rows(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(cluster_session)


def test_private_workspace_cleans_up_only_its_own_files(spark):
    existing_df = workspace.materialize(spark.range(3), "numbers")
    with workspace.private_workspace(spark):
        work_dir = workspace.new_work_dir(spark, "numbers")
        sinks.write_table(existing_df, work_dir)
    assert not Path(work_dir).parent.exists()
    assert existing_df.count() == 3
    assert Path(workspace.new_work_dir(spark, "numbers")).parent.exists()


def test_all_concurrent_steps_run_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]

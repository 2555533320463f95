"""End-to-end CLI tests, from CSV ingestion to tool call responses."""

import csv
from datetime import date
from pathlib import Path

import pytest

from fareline import cli
from fareline.sources.schemas import METER_RECORD_SCHEMA
from fareline.streaming.demand import read_hourly_demand
from tests.comparing import collect_sorted_rows
from tests.samples import make_tariff_trips, make_trip


@pytest.fixture
def fareline(spark, capsys):
    """Provide a CLI runner that uses the test Spark session and returns the exit status and captured output."""

    def run(*args):
        status = cli.run(
            spark, cli.build_parser().parse_args([str(arg) for arg in args])
        )
        captured = capsys.readouterr()
        return status, captured.out + captured.err

    return run


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: fareline {command}" in capsys.readouterr().out


def test_list_queries_prints_descriptions(capsys):
    assert cli.main(["--list-queries"]) == 0
    assert "\nzone_congestion: How much slower" in capsys.readouterr().out


def test_default_batch_cutoff_excludes_current_month():
    options = cli.build_parser().parse_args(
        ["upsert-trips", "--trips", "in", "--output", "out"]
    )
    assert 0 <= (date.today() - options.before).days <= 1


def test_end_to_end_from_csv_to_responses(spark, fareline, tmp_path):
    trips, zones, weather, requests = (
        tmp_path / f"{name}.csv" for name in ("trips", "zones", "weather", "calls")
    )
    with trips.open("w", newline="") as file:
        writer = csv.DictWriter(file, METER_RECORD_SCHEMA.names, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(make_tariff_trips())
    zones.write_text(
        "LocationID,Borough,Zone\n1,Queens,JFK Airport\n2,Manhattan,SoHo\n3,Manhattan,Central Park\n"
    )
    weather.write_text(
        "DATE,TAVG,PRCP,SNOW\n"
        + "".join(f"2024-03-0{day},41,0.{day % 3},\n" for day in range(4, 9))
    )
    requests.write_text(
        "request_id,tool_name,origin,destination,zone_name,hour,weather\n"
        "1,predict_fare_weather,kennedy,soho,,8,rain\n2,get_zone_metrics,,,park,,\n3,get_weather_impact_stats,,,,,\n"
    )
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    steps = [
        (
            [
                "refresh",
                "--trips",
                trips,
                "--zones",
                zones,
                "--weather",
                weather,
                "--last-stage",
                3,
            ],
            "|600 ",
        ),
        (["report", "--name", "rain_impact"], "|Rainy "),
        (["report", "--name", "fare_models"], "|boosted|ok "),
        (["train-weather", "--split", "random"], "r2"),
        (
            [
                "score",
                "--trips",
                trips,
                "--zones",
                zones,
                "--output",
                tmp_path / "scored",
            ],
            "boosted_prediction",
        ),
        (
            [
                "export",
                "--table",
                "integrated_data",
                "--output",
                tmp_path / "integrated.csv",
            ],
            "|41.0|",
        ),
        (["zone-metrics"], "Central Park"),
        (["build-quotes", "--fraction", 0.5], "|300 "),
        (["price-grid"], "is_rain"),
        (
            [
                "answer",
                "--requests",
                requests,
                "--zones",
                zones,
                "--output",
                tmp_path / "replies",
            ],
            "Central Park: ",
        ),
        (
            [
                "ask",
                "--zones",
                zones,
                "--tool",
                "compare_models",
                "--origin",
                "jfk",
                "--destination",
                "soho",
            ],
            "Impact",
        ),
    ]
    for args, expected in steps:
        status, output = fareline(*args, *warehouse_args)
        assert status == 0 and expected in output, output
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "replies")), "status")
        == [("ok",)] * 3
    )
    scored_df = spark.read.parquet(str(tmp_path / "scored"))
    assert (
        scored_df.filter("abs(linear_prediction - total_amount) < 1e-6").count() == 600
    )


def test_stream_stops_after_processing_available_data(
    spark, fareline, tables, tmp_path
):
    trips_path = Path(
        tables(taxi_trips=[make_trip(1), make_trip(2)]), "taxi_trips.parquet"
    )
    assert (
        fareline("stream-demand", "--trips", trips_path, "--output", tmp_path)[0] == 0
    )
    assert collect_sorted_rows(read_hourly_demand(spark, str(tmp_path)), "trips") == [
        (2,)
    ]


def test_query_output_persists_after_workspace_cleanup(
    spark, fareline, tables, tmp_path
):
    input_dir = tables(taxi_trips=[make_trip()])
    assert (
        fareline(
            "query",
            "--name",
            "borough_fare_summary",
            "--data",
            input_dir,
            "--output",
            tmp_path / "out",
        )[0]
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("North", 1, 10.0)
    ]


def test_missing_input_prints_error_and_exits_nonzero(fareline, tmp_path):
    status, output = fareline("train-fares", "--warehouse", tmp_path)
    assert (status, output) == (
        1,
        f"fareline train-fares: Missing input: {tmp_path}/cleaned_trips\n",
    )


def test_query_reports_missing_table(fareline, tmp_path):
    status, output = fareline("query", "--name", "rain_impact", "--data", tmp_path)
    assert status == 1 and "taxi_trips.parquet" in output


def test_output_cannot_overwrite_input(fareline, tables):
    requests_path = Path(tables(), "fare_requests.parquet")
    status, output = fareline(
        "screen", "--requests", requests_path, "--output", requests_path.parent
    )
    assert status == 1 and "would replace the input" in output
    assert requests_path.exists()

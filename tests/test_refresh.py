"""Tests for refresh stage selection and reporting, mostly using stub stages that only write _SUCCESS markers."""

from pathlib import Path

import pytest
from pyspark.ml.feature import VectorAssembler

from fareline.errors import MissingInputError
from fareline.jobs import refresh
from fareline.jobs.training import load_fare_models
from fareline.models import estimators
from tests.comparing import collect_sorted_rows
from tests.samples import report, make_tariff_trips, make_trip


@pytest.fixture
def failing(monkeypatch):
    """Stub the refresh stages and return a mutable set of the stage names that should fail."""
    failing_names = set()
    original_stages = refresh._stages

    def stub_stage(stage):
        def run():
            if stage.name in failing_names:
                raise RuntimeError(stage.name)
            for output in stage.outputs:
                Path(output).mkdir(parents=True, exist_ok=True)
                Path(output, "_SUCCESS").touch()

        return stage._replace(run=run)

    monkeypatch.setattr(
        refresh, "_stages", lambda *args: list(map(stub_stage, original_stages(*args)))
    )
    return failing_names


@pytest.fixture
def run(spark, empty_dir, warehouse, failing):
    def run_stages(input_dir=empty_dir, **options):
        input_paths = [
            f"{input_dir}/{table}.parquet"
            for table in ("taxi_trips", "taxi_zones", "daily_weather")
        ]
        return refresh.run_stages(spark, *input_paths, warehouse, **options)

    return run_stages


def test_partial_run_resumes_and_completed_run_restarts(run):
    assert run(last_stage=2) == [1, 2]
    assert run() == [3, 4]
    assert run() == [1, 2, 3, 4]


def test_failed_stage_reruns_despite_stale_outputs(run, failing):
    run()
    failing.add("weather integration")
    with pytest.raises(RuntimeError):
        run()
    failing.clear()
    assert run() == [3, 4]


def test_missing_success_marker_reruns_stage_and_downstream_stages(run, warehouse):
    run(last_stage=3)
    Path(warehouse.fare_model("forest"), "_SUCCESS").unlink()
    assert run() == [2, 3, 4]


def test_changed_inputs_or_start_over_reset_progress(run, awkward_dir):
    run(last_stage=2)
    assert run(last_stage=3, start_over=True) == [1, 2, 3]
    assert run(awkward_dir) == [1, 2, 3, 4]


def test_missing_inputs_are_reported_before_any_stage_runs(run, tmp_path, warehouse):
    with pytest.raises(MissingInputError, match="taxi_trips.*daily_weather"):
        run(tmp_path)
    assert not Path(warehouse.root).exists()


def test_empty_warehouse_inventory_has_zero_counts(spark, warehouse):
    assert (
        collect_sorted_rows(refresh.inventory(spark, warehouse), "item_count")
        == [(0,)] * 5
    )


@pytest.mark.usefixtures("binned_trees_only")
def test_corrupt_or_stale_models_are_not_counted_or_loaded(spark, tables, warehouse):
    def write_inputs(trips):
        input_dir = tables(taxi_trips=trips)
        return [
            f"{input_dir}/{table}.parquet"
            for table in ("taxi_trips", "taxi_zones", "daily_weather")
        ]

    def count_fare_models():
        return dict(
            collect_sorted_rows(
                refresh.inventory(spark, warehouse), "output", "item_count"
            )
        )["fare_models"]

    refresh.run_stages(
        spark, *write_inputs(make_tariff_trips(60)), warehouse, last_stage=2
    )
    assert count_fare_models() == 3
    for part_file in Path(warehouse.fare_model("forest"), "metadata").glob("part-*"):
        part_file.write_text("deliberately unreadable")
    assert count_fare_models() == 2

    untrainable_inputs = write_inputs([make_trip(passenger_count=None)])
    assert refresh.run_stages(spark, *untrainable_inputs, warehouse, last_stage=2) == [
        1,
        2,
    ]
    assert count_fare_models() == 0
    with pytest.raises(MissingInputError, match="Unfinished"):
        load_fare_models(spark, warehouse)
    assert refresh.run_stages(spark, *untrainable_inputs, warehouse, last_stage=2) == [
        2
    ]


def test_refresh_assembles_feature_vectors_per_zone_not_per_trip(
    spark, tables, warehouse, monkeypatch
):
    learners = {
        "linear": estimators.linear(),
        "forest": estimators.forest(2, 2),
        "boosted": estimators.boosted(2, 2),
    }
    monkeypatch.setattr("fareline.jobs.training.fare_learners", lambda: learners)
    original_transform = VectorAssembler._transform
    row_counts = []

    def transform_spy(assembler, df):
        row_counts.append(df.count())
        return original_transform(assembler, df)

    monkeypatch.setattr(VectorAssembler, "_transform", transform_spy)
    input_dir = tables(taxi_trips=make_tariff_trips(), daily_weather=[report()])
    input_paths = [
        f"{input_dir}/{table}.parquet"
        for table in ("taxi_trips", "taxi_zones", "daily_weather")
    ]
    inventory = dict(
        collect_sorted_rows(
            refresh.refresh(spark, *input_paths, warehouse), "output", "item_count"
        )
    )
    assert (inventory["fare_models"], inventory["weather_model"], row_counts) == (
        3,
        1,
        [30] * 3,
    )

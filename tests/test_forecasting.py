"""Tests for the per-zone demand models, using NumPy least squares as the reference."""

from datetime import date, timedelta

import numpy as np
import pytest

from fareline.jobs.forecasting import forecast_days, train_demand_models
from fareline.plans.training import zone_demand_forecast_job
from fareline.sources import schemas
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.samples import report, make_trip, write_file

DAYS = [date(2024, 3, 1) + timedelta(offset) for offset in range(31)]
RNG = np.random.default_rng(0)
WEATHER_READINGS = RNG.integers(0, 9, (len(DAYS), 3))
DAILY_TRIP_COUNTS = {
    1: RNG.integers(1, 9, len(DAYS)),
    2: 4 * (RNG.random(len(DAYS)) < 0.2),
    3: np.zeros(len(DAYS), int),
}


def write_forecast_tables(tables, readings, days=DAYS):
    trips = [
        make_trip(pickup=f"{day:%m/%d/%Y} 10:00:00 AM", pulocationid=zone)
        for zone, counts in DAILY_TRIP_COUNTS.items()
        for day, count in zip(days, counts, strict=False)
        for _ in range(count)
    ]
    weather = [
        report(day, tavg=str(tavg), prcp=str(prcp), snow=str(snow))
        for day, (tavg, prcp, snow) in zip(DAYS, readings, strict=True)
    ]
    return tables(
        taxi_trips=[
            *trips,
            make_trip(pickup=None),
            make_trip(pickup="01/01/2020 10:00:00 AM"),
        ],
        daily_weather=weather,
    )


def test_forecasts_match_per_zone_least_squares(spark, tables, warehouse, tmp_path):
    design_matrix = np.column_stack(
        [np.eye(7)[[day.weekday() for day in DAYS]], WEATHER_READINGS]
    )
    fitted = {
        zone: design_matrix @ np.linalg.lstsq(design_matrix[:24], counts[:24])[0]
        for zone, counts in DAILY_TRIP_COUNTS.items()
    }
    expected = [
        (
            zone,
            DAYS[day],
            int(counts[day]),
            float(counts[:24].mean()),
            max(float(fitted[zone][day]), 0.0),
        )
        for zone, counts in DAILY_TRIP_COUNTS.items()
        for day in range(24, 31)
    ]
    input_dir = write_forecast_tables(tables, WEATHER_READINGS)
    input_paths = [
        f"{input_dir}/{table}.parquet"
        for table in ("taxi_trips", "taxi_zones", "daily_weather")
    ]
    assert fitted[2][24:].min() < 0
    assert_same_rows(
        train_demand_models(spark, *input_paths, warehouse).collect(), expected
    )

    first_day_weather = dict(
        zip(("tavg", "prcp", "snow"), map(str, WEATHER_READINGS[0]), strict=True)
    )
    future_weather_path = write_file(
        tmp_path / "outlook.parquet",
        [report(DAYS[0] + timedelta(70), **first_day_weather)],
        schemas.WEATHER_SCHEMA,
    )
    forecasts = dict(
        collect_sorted_rows(
            forecast_days(
                spark, future_weather_path, warehouse, str(tmp_path / "ahead")
            ),
            "locationid",
            "forecast",
        )
    )
    assert forecasts[1] == pytest.approx(fitted[1][0])


def test_constant_feature_falls_back_to_baseline(spark, tables):
    input_dir = write_forecast_tables(
        tables, [(tavg, prcp, 0.1) for tavg, prcp, _ in WEATHER_READINGS]
    )
    forecasts = zone_demand_forecast_job(spark, input_dir).collect()
    assert len(forecasts) == 21
    assert all(
        row.forecast == row.baseline == DAILY_TRIP_COUNTS[row.locationid][:24].mean()
        for row in forecasts
    )


def test_insufficient_history_produces_no_forecasts(spark, tables):
    single_day_df = zone_demand_forecast_job(
        spark, write_forecast_tables(tables, WEATHER_READINGS, DAYS[:1])
    )
    assert collect_sorted_rows(single_day_df) == [
        (zone, DAYS[0], counts[0], None, None)
        for zone, counts in DAILY_TRIP_COUNTS.items()
    ]
    assert zone_demand_forecast_job(spark, tables()).collect() == []

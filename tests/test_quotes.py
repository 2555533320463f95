"""Quote tests on the city dataset: validate features against reference SQL and cross-check the estimates."""

from pathlib import Path

import numpy as np
import pytest

from fareline.jobs.integration import publish_integrated
from fareline.jobs.quoting import build_quote_models
from fareline.operators import requests as tools
from fareline.operators.routes import ROUTE_KEYS
from fareline.operators.trips import build_zoned_trips
from fareline.plans import quotes as queries
from fareline.plans import streams
from fareline.sources import schemas
from tests.comparing import (
    assert_same_rows,
    to_pandas,
    sort_rows,
    fetch_sql_pandas,
    fetch_sql_rows,
)
from tests.samples import ZONES, create_df, report, make_tariff_trips, make_trip


def make_result_fixture(query):
    @pytest.fixture(scope="module")
    def result(spark, data_dir):
        return to_pandas(query(spark, data_dir))

    return result


basic = make_result_fixture(queries.quote_basic_fares)
weather = make_result_fixture(queries.quote_weather_fares)
comparisons = make_result_fixture(queries.compare_rain_quotes)
hours = make_result_fixture(queries.cheapest_travel_hour)
grid = make_result_fixture(queries.route_price_grid)
replies = make_result_fixture(queries.answer_mixed_requests)


@pytest.fixture(scope="module")
def inputs(data_dir):
    features_sql = queries.REQUEST_FEATURES_SQL
    return fetch_sql_pandas(
        data_dir,
        f"SELECT f.*, tool_name FROM ({features_sql}) f JOIN fare_requests USING (request_id)",
    )


def values(pdf, *columns):
    return sort_rows(pdf[list(columns)].itertuples(index=False))


def assert_valid_quotes(quotes, requests, estimate_col="estimate"):
    """Assert that features match the requests and estimates are finite, consistent and correlated with distance."""
    feature_cols = [
        name for name in (*ROUTE_KEYS, "distance", "hour", "prcp") if name in quotes
    ]
    assert_same_rows(
        values(quotes, "request_id", *feature_cols),
        values(requests, "request_id", *feature_cols),
    )
    assert np.isfinite(quotes[estimate_col]).all()
    assert quotes.groupby(feature_cols)[estimate_col].nunique().max() == 1
    known_distance_quotes = quotes[
        quotes.request_id.isin(
            requests.request_id[requests.distance_source != "default"]
        )
    ]
    assert (
        known_distance_quotes[estimate_col]
        .rank()
        .corr(known_distance_quotes.distance.rank())
        > 0.6
    )


@pytest.mark.usefixtures("binned_trees_only")
def test_both_models_train_on_full_history(spark, data_dir):
    metrics = to_pandas(queries.quote_model_build_job(spark, data_dir))
    ((row_count, variance),) = fetch_sql_rows(
        data_dir, "SELECT count(total_amount), var_pop(total_amount) FROM trip_pairs"
    )
    route_count = len(fetch_sql_rows(data_dir, "SELECT * FROM route_means"))
    assert values(metrics, "model", "feature_count", "train_rows", "routes") == [
        ("basic", 5, row_count, route_count),
        ("weather", 6, row_count, route_count),
    ]
    assert np.allclose(metrics.train_r2, 1 - metrics.train_rmse**2 / variance)
    assert metrics.train_r2.min() >= 0.5


@pytest.mark.usefixtures("binned_trees_only")
def test_holdout_error_is_lower_with_stated_distance(spark, data_dir):
    metrics = (
        to_pandas(queries.quote_backtest(spark, data_dir))
        .set_index(["distance_basis", "model"])
        .sort_index()
    )
    ((holdout_count,),) = fetch_sql_rows(
        data_dir, "SELECT count(total_amount) FROM trip_pairs WHERE bucket >= 80"
    )
    assert list(metrics.test_rows) == [holdout_count] * 4
    assert (metrics.mean_error.abs() <= metrics.mean_abs_error).all() and (
        metrics.mean_abs_error <= metrics.rmse
    ).all()
    assert (metrics.mean_abs_error["stated"] < metrics.mean_abs_error["assumed"]).all()
    assert metrics.r2["stated"].min() >= 0.5


def test_basic_quotes(basic, inputs):
    assert_valid_quotes(basic, inputs[inputs.tool_name == tools.BASIC_FARE])
    for row in basic.itertuples():
        assert (
            row.reply == f"GBT Estimate: ${row.estimate:.2f} ({row.distance:.1f} miles)"
        )


def test_weather_quotes(weather, inputs):
    assert_valid_quotes(weather, inputs[inputs.tool_name == tools.WEATHER_FARE])
    assert list(weather.reply) == [
        f"Weather Adjusted Fare: ${estimate:.2f}" for estimate in weather.estimate
    ]


def test_rain_comparisons(comparisons, inputs):
    for estimate_col in ("basic_estimate", "rain_estimate", "dry_estimate"):
        assert_valid_quotes(
            comparisons, inputs[inputs.tool_name == tools.COMPARE_MODELS], estimate_col
        )
    assert (
        comparisons.impact == comparisons.rain_estimate - comparisons.basic_estimate
    ).all()
    assert (
        comparisons.rain_effect == comparisons.rain_estimate - comparisons.dry_estimate
    ).all()
    assert (
        comparisons.impact_text.str[:2] == np.where(comparisons.impact > 0, "+$", "-$")
    ).all()
    assert (
        comparisons.impact_text.str[2:] == comparisons.impact.abs().map("{:.2f}".format)
    ).all()


def test_flags_cheapest_hours(hours, inputs):
    assert_valid_quotes(hours, inputs[inputs.tool_name == tools.TRAVEL_TIME])
    assert (
        hours.is_cheapest
        == (hours.estimate == hours.groupby("request_id").estimate.transform("min"))
    ).all()


def test_price_grid_covers_every_route_hour_and_rain_flag(grid, data_dir):
    routes = fetch_sql_rows(
        data_dir, "SELECT pulocationid, dolocationid, avg_distance FROM route_means"
    )
    assert_same_rows(
        values(
            grid.drop_duplicates([*ROUTE_KEYS, "distance"]), *ROUTE_KEYS, "distance"
        ),
        routes,
    )
    assert (
        len(grid)
        == len(grid.drop_duplicates([*ROUTE_KEYS, "hour", "is_rain"]))
        == 48 * len(routes)
    )
    assert set(grid.hour) == set(range(24))
    assert grid.estimate.rank().corr(grid.distance.rank()) > 0.6


def test_price_grid_matches_individual_quotes(grid, comparisons):
    joined = grid[grid.hour == 17].merge(comparisons, on=ROUTE_KEYS)
    assert len(joined) > 0
    assert (
        joined.estimate
        == np.where(joined.is_rain, joined.rain_estimate, joined.dry_estimate)
    ).all()


def test_mixed_batch_replies_match_per_tool_replies(
    replies, basic, weather, comparisons, hours, data_dir
):
    assert values(replies, "request_id") == sort_rows(
        fetch_sql_rows(data_dir, "SELECT request_id FROM fare_requests")
    )
    assert (replies.reply.str.len() > 0).all()
    expected = dict(
        values(basic, "request_id", "reply") + values(weather, "request_id", "reply")
    )
    for row in comparisons.itertuples():
        prices = f"Clear (GBT): ${row.basic_estimate:.2f} | Rain (RF): ${row.rain_estimate:.2f}"
        expected[row.request_id] = f"{prices} | Impact: {row.impact_text}"
    for request_id, quotes in hours.sort_values("hour").groupby("request_id"):
        expected[request_id] = " | ".join(
            f"{row.hour}:00 -> ${row.estimate:.2f}" for row in quotes.itertuples()
        )
    fare_replies = replies[
        (replies.status == "ok") & replies.tool_name.isin(tools.FARE_TOOLS)
    ]
    assert set(fare_replies.tool_name) == set(tools.FARE_TOOLS)
    assert list(fare_replies.reply) == list(fare_replies.request_id.map(expected))


def test_streaming_quotes_match_batch_quotes(spark, data_dir, basic):
    streamed = to_pandas(streams.stream_fare_quotes(spark, data_dir))
    assert values(streamed, *streamed.columns) == values(basic, *streamed.columns)


@pytest.mark.usefixtures("binned_trees_only")
def test_streaming_replies_match_batch_replies(spark, data_dir, replies):
    streamed = to_pandas(streams.stream_tool_replies(spark, data_dir))
    assert (
        streamed.set_index("request_id")
        .sort_index()
        .equals(replies.set_index("request_id").sort_index())
    )


def test_model_build_does_not_require_zone_lookup(spark, tables):
    input_dir = tables(taxi_trips=make_tariff_trips(60), daily_weather=[report()])
    Path(input_dir, "taxi_zones.parquet").unlink()
    assert queries.quote_model_build_job(spark, input_dir).count() == 2


def test_routes_use_full_history_when_training_on_a_sample(spark, warehouse):
    trips_df = create_df(spark, [make_trip(i, dolocationid=i) for i in range(40)])
    publish_integrated(
        build_zoned_trips(trips_df, create_df(spark, ZONES, schemas.ZONES_SCHEMA)),
        create_df(spark, [report()], schemas.WEATHER_SCHEMA),
        warehouse,
    )
    assert {
        (row.train_rows, row.routes)
        for row in build_quote_models(spark, warehouse, 0.25).collect()
    } == {(10, 40)}


@pytest.mark.usefixtures("binned_trees_only")
def test_rain_comparisons_from_binned_trees_are_deterministic(
    spark, data_dir, comparisons
):
    rerun = to_pandas(queries.compare_rain_quotes(spark, data_dir))
    assert sorted(rerun.impact) == sorted(comparisons.impact)


@pytest.mark.usefixtures("binned_trees_only")
def test_mixed_replies_from_binned_trees_are_deterministic(spark, data_dir, replies):
    rerun = to_pandas(queries.answer_mixed_requests(spark, data_dir))
    assert sorted(rerun.reply) == sorted(replies.reply)

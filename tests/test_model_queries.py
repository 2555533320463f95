"""Tests for training queries on the city dataset: row selection, test accuracy and parity with NumPy least squares."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pytest

from fareline.models.features import TRIP_FEATURES, WEATHER_FEATURES
from fareline.plans import training as queries
from tests.comparing import to_pandas, sort_rows, fetch_sql_pandas

TRIP_R2, WEATHER_R2 = 0.47, 0.51


class TrainTestSplit(NamedTuple):
    train: pd.DataFrame
    test: pd.DataFrame

    @property
    def sizes(self):
        return len(self.train), len(self.test)


def load_train_test_split(data_dir, view):
    df = fetch_sql_pandas(data_dir, f"SELECT * FROM {view}")
    train = df[df.split == "train"]
    return TrainTestSplit(
        train, df[(df.split == "test") & df.pu_zone.isin(train.pu_zone)]
    )


@pytest.fixture(scope="module")
def trips(data_dir):
    return load_train_test_split(data_dir, "trip_model_rows")


@pytest.fixture(scope="module")
def pairs(data_dir):
    return load_train_test_split(data_dir, "weather_model_rows")


def rmse(actual, predicted):
    return np.sqrt(np.mean((actual - predicted) ** 2))


def r_squared(rmse_value, labels):
    return 1 - rmse_value**2 / np.var(labels)


def least_squares_rmse(split, features):
    zones = split.train.pu_zone.unique()

    def build_design_matrix(df):
        return np.hstack(
            [
                df[list(features.numbers)].to_numpy(float),
                df.pu_zone.to_numpy()[:, None] == zones,
            ]
        )

    coefficients = np.linalg.lstsq(
        build_design_matrix(split.train), split.train.total_amount, rcond=None
    )[0]
    return rmse(split.test.total_amount, build_design_matrix(split.test) @ coefficients)


def values(df, *columns):
    return sort_rows(df[list(columns)].itertuples(index=False))


@pytest.mark.usefixtures("binned_trees_only")
def test_fare_training_reports_metrics_for_all_models(spark, data_dir, trips):
    report = to_pandas(queries.fare_model_training_job(spark, data_dir)).set_index(
        "model"
    )
    assert report.status.to_dict() == dict.fromkeys(
        ["linear", "forest", "boosted"], "ok"
    )
    assert set(values(report, "train_rows", "test_rows")) == {trips.sizes}
    assert report.error.isna().all() and (report.cv_rmse > 0).all()
    assert report.rmse["linear"] == pytest.approx(
        least_squares_rmse(trips, TRIP_FEATURES)
    )
    assert np.allclose(report.r2, r_squared(report.rmse, trips.test.total_amount))
    assert report.r2[["forest", "boosted"]].min() >= TRIP_R2


@pytest.mark.usefixtures("binned_trees_only")
def test_weather_model_training_reports_metrics(spark, data_dir, pairs):
    (report,) = queries.weather_model_training_job(spark, data_dir).collect()
    assert (report.train_rows, report.test_rows, report.zones) == (
        *pairs.sizes,
        pairs.train.pu_zone.nunique(),
    )
    assert report.r2 == pytest.approx(r_squared(report.rmse, pairs.test.total_amount))
    assert report.r2 >= WEATHER_R2


@pytest.mark.usefixtures("binned_trees_only")
def test_saved_fare_models_score_test_set(spark, data_dir, trips):
    scored = to_pandas(queries.saved_fare_models_scoring(spark, data_dir))
    assert values(scored, "trip_id", "total_amount") == values(
        trips.test, "trip_id", "total_amount"
    )
    test_labels = scored.total_amount
    train_labels = trips.train.total_amount
    assert rmse(test_labels, scored.linear_prediction) == pytest.approx(
        least_squares_rmse(trips, TRIP_FEATURES)
    )
    assert scored.forest_prediction.between(
        train_labels.min(), train_labels.max()
    ).all()
    for predicted in (scored.forest_prediction, scored.boosted_prediction):
        assert r_squared(rmse(test_labels, predicted), test_labels) >= TRIP_R2


@pytest.mark.usefixtures("binned_trees_only")
def test_saved_weather_model_scores_test_set(spark, data_dir, pairs):
    scored = to_pandas(queries.saved_weather_model_scoring(spark, data_dir))
    columns = ("trip_id", "station", "prcp", "total_amount")
    assert values(scored, *columns) == values(pairs.test, *columns)
    assert (scored.residual == scored.total_amount - scored.prediction).all()
    assert scored.prediction.between(
        pairs.train.total_amount.min(), pairs.train.total_amount.max()
    ).all()
    assert (
        r_squared(rmse(scored.total_amount, scored.prediction), scored.total_amount)
        >= WEATHER_R2
    )


@pytest.mark.usefixtures("binned_trees_only")
def test_forest_grid_search_evaluates_only_best_model_on_test_set(
    spark, data_dir, trips
):
    report = to_pandas(queries.forest_grid_search(spark, data_dir)).sort_values(
        ["cv_rmse", "num_trees", "max_depth"]
    )
    assert values(report, "num_trees", "max_depth") == [
        (20, 5),
        (20, 8),
        (50, 5),
        (50, 8),
    ]
    assert set(values(report, "train_rows", "test_rows")) == {trips.sizes}
    assert (
        list(report.is_best)
        == list(report.test_rmse.notna())
        == [True, False, False, False]
    )
    assert report.test_r2.iloc[0] >= TRIP_R2


@pytest.mark.usefixtures("binned_trees_only")
def test_weather_uplift_compares_feature_sets_on_same_split(spark, data_dir, pairs):
    report = to_pandas(queries.weather_feature_uplift(spark, data_dir)).set_index(
        ["model", "feature_set"]
    )
    assert values(report, "train_rows", "test_rows") == [pairs.sizes] * 4
    assert report.rmse["linear", "trip"] == pytest.approx(
        least_squares_rmse(pairs, TRIP_FEATURES)
    )
    assert report.rmse["linear", "weather"] == pytest.approx(
        least_squares_rmse(pairs, WEATHER_FEATURES)
    )
    for (model, _), row in report.iterrows():
        assert row.r2_gain == row.r2 - report.r2[model, "trip"]
    assert report.r2["forest"].min() >= TRIP_R2


@pytest.mark.usefixtures("binned_trees_only")
def test_boosting_training_error_decreases_monotonically(spark, data_dir, trips):
    curve = (
        to_pandas(queries.boosting_error_curve(spark, data_dir))
        .set_index("trees")
        .sort_index()
    )
    assert list(curve.index) == list(range(1, 21))
    assert set(values(curve, "train_rows", "test_rows")) == {trips.sizes}
    assert curve.train_rmse.is_monotonic_decreasing
    assert list(curve.index[curve.is_best]) == [curve.test_rmse.idxmin()]
    assert r_squared(curve.test_rmse[20], trips.test.total_amount) >= TRIP_R2


def test_linear_coefficients_satisfy_normal_equations(spark, data_dir, trips):
    terms = to_pandas(queries.linear_fare_coefficients(spark, data_dir))
    train = trips.train
    numeric_coefs = terms[terms.term != "zone"].set_index("term").coefficient
    zone_coefs = terms[terms.term == "zone"].set_index("pu_zone").coefficient
    _, reference_zone = max(
        (-count, name) for name, count in train.pu_zone.value_counts().items()
    )
    assert set(zone_coefs.index) == set(train.pu_zone) - {reference_zone}
    numeric_features = (
        train[list(TRIP_FEATURES.numbers)].astype(float).assign(intercept=1.0)
    )
    residuals = (
        train.total_amount
        - numeric_features @ numeric_coefs
        - train.pu_zone.map(zone_coefs).fillna(0)
    )
    assert np.allclose(residuals.groupby(train.pu_zone).mean(), 0, atol=1e-6)
    assert np.allclose(residuals @ numeric_features / len(train), 0, atol=1e-6)


def test_error_segments_cover_test_set(spark, data_dir, pairs):
    keys = ["pu_borough", "time_bin", "condition"]
    segments = to_pandas(queries.fare_error_by_segment(spark, data_dir))
    expected = (
        pairs.test.groupby(keys, dropna=False)
        .total_amount.agg(rows="count", paid="mean")
        .reset_index()
    )
    joined = segments.fillna("-").merge(
        expected.fillna("-"), on=keys, how="outer", validate="one_to_one"
    )
    assert (joined.test_rows == joined.rows).all() and np.allclose(
        joined.avg_actual, joined.paid
    )
    assert (
        joined.rmse + 1e-9 >= (joined.avg_actual - joined.avg_prediction).abs()
    ).all()
    pooled_rmse = np.sqrt(np.average(joined.rmse**2, weights=joined.test_rows))
    assert r_squared(pooled_rmse, pairs.test.total_amount) >= WEATHER_R2


@pytest.mark.usefixtures("binned_trees_only")
def test_trip_distance_has_highest_feature_importance(spark, data_dir):
    ranking = to_pandas(
        queries.weather_model_feature_importance(spark, data_dir)
    ).sort_values("importance_rank")
    assert sorted(ranking.feature) == sorted(WEATHER_FEATURES.columns)
    assert list(ranking.importance_rank) == list(range(1, 9))
    assert ranking.importance.is_monotonic_decreasing and ranking.importance.min() >= 0
    assert ranking.importance.sum() == pytest.approx(1)
    assert ranking.feature.iloc[0] == "trip_distance"

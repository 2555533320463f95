"""Train the two quote models on the trip history and evaluate them on held-out trips."""

from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.concurrency import run_concurrently
from fareline.functions.measures import r_squared, rmse
from fareline.models import estimators
from fareline.models.features import BASIC_QUOTE_FEATURES, LABEL, WEATHER_QUOTE_FEATURES
from fareline.models.growing import ExpandingWindow
from fareline.models.quotes import BASIC, WEATHER
from fareline.models.training import TrainingSet
from fareline.operators.routes import DEFAULT_MILES, route_distances, with_route_mean
from fareline.operators.sampling import held_out_side, training_side
from fareline.sources.workspace import materialize

QUOTE_FEATURES = {BASIC: BASIC_QUOTE_FEATURES, WEATHER: WEATHER_QUOTE_FEATURES}
_ESTIMATORS = {
    BASIC: estimators.basic_quote_trees,
    WEATHER: estimators.weather_quote_forest,
}


def prepare_quote_model_rows(history: DataFrame, name: str) -> DataFrame:
    """Return the full history with nulls in the named quote model's feature columns filled with 0."""
    return history.fillna(0, subset=QUOTE_FEATURES[name].columns)


def fit_quote_model(history: DataFrame | ExpandingWindow, name: str) -> PipelineModel:
    """Fit the basic or weather quote model on a history, or an expanding window of its ``prepare_quote_model_rows``."""
    if isinstance(history, ExpandingWindow):
        return history.fit(_ESTIMATORS[name]())
    return TrainingSet(
        prepare_quote_model_rows(history, name), QUOTE_FEATURES[name]
    ).fit(_ESTIMATORS[name]())


def backtest(split_history: DataFrame) -> DataFrame:
    """Evaluate each quote model against the totals of held-out trips, with and without the actual distance.

    Models and route means are fitted on the training split. ``distance_basis`` is ``stated`` when the quote
    uses the actual trip distance, and ``assumed`` when it uses the fallback distance, as it does for most callers.
    """
    train_df = training_side(split_history)
    test_df = held_out_side(split_history)
    fit_jobs = [partial(fit_quote_model, train_df, name) for name in QUOTE_FEATURES]
    materialize_routes = partial(
        materialize, route_distances(train_df), "route-distances"
    )
    routes_df, *models = run_concurrently(
        train_df.sparkSession, [materialize_routes, *fit_jobs]
    )
    fallback_distance = F.coalesce("avg_distance", F.lit(DEFAULT_MILES))
    distance_by_basis = F.create_map(
        F.lit("stated"), "trip_distance", F.lit("assumed"), fallback_distance
    )
    eval_df = with_route_mean(test_df, routes_df).select(
        *test_df.drop("trip_distance").columns,
        F.explode(distance_by_basis).alias("distance_basis", "trip_distance")
    )
    actual = F.col(LABEL)
    predicted = F.col("prediction")
    prediction_dfs = [
        model.transform(prepare_quote_model_rows(eval_df, name)).withColumn(
            "model", F.lit(name)
        )
        for name, model in zip(QUOTE_FEATURES, models, strict=True)
    ]
    return (
        reduce(DataFrame.unionByName, prediction_dfs)
        .groupBy("model", "distance_basis")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(predicted - actual).alias("mean_error"),
            F.avg(F.abs(predicted - actual)).alias("mean_abs_error"),
            rmse(actual, predicted).alias("rmse"),
            r_squared(actual, predicted).alias("r2"),
        )
    )

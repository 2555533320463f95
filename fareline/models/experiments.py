"""Experiments that fit models on the training split and evaluate them on the test split.

``split_df`` holds model input rows with the ``split`` and ``fold`` columns from ``operators.sampling``.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fareline.concurrency import run_concurrently
from fareline.errors import summarize_error
from fareline.functions.measures import rmse
from fareline.models import estimators
from fareline.models.features import (
    LABEL,
    TRIP_FEATURES,
    WEATHER_FEATURES,
    FeatureSet,
    get_zone_labels,
    row_weight,
)
from fareline.models.training import (
    EncodedDataset,
    RegressionMetrics,
    TrainingSet,
    run_fits,
    score,
)
from fareline.operators.sampling import held_out_side, training_side
from fareline.sources.schemas import BIGINT, BOOLEAN, DOUBLE, INT, STRING, schema
from fareline.sources.tables import literal_table
from fareline.sources.workspace import stored_meanwhile

log = logging.getLogger(__name__)

_ROW_COUNTS_SCHEMA = schema(train_rows=BIGINT, test_rows=BIGINT)
COMPARISON_SCHEMA = schema(
    schema(model=STRING, status=STRING, error=STRING),
    _ROW_COUNTS_SCHEMA,
    cv_rmse=DOUBLE,
    rmse=DOUBLE,
    r2=DOUBLE,
)
WEATHER_REPORT_SCHEMA = schema(_ROW_COUNTS_SCHEMA, zones=INT, rmse=DOUBLE, r2=DOUBLE)
GRID_REPORT_SCHEMA = schema(
    schema(num_trees=INT, max_depth=INT),
    _ROW_COUNTS_SCHEMA,
    cv_rmse=DOUBLE,
    is_best=BOOLEAN,
    test_rmse=DOUBLE,
    test_r2=DOUBLE,
)
UPLIFT_SCHEMA = schema(
    schema(model=STRING, feature_set=STRING),
    _ROW_COUNTS_SCHEMA,
    rmse=DOUBLE,
    r2=DOUBLE,
    r2_gain=DOUBLE,
)
ERROR_CURVE_SCHEMA = schema(
    schema(trees=INT),
    _ROW_COUNTS_SCHEMA,
    train_rmse=DOUBLE,
    test_rmse=DOUBLE,
    is_best=BOOLEAN,
)


class _FitResult(NamedTuple):
    model: PipelineModel | None = None
    tested: RegressionMetrics | None = None
    error: str | None = None


def compare_estimators(
    split_df: DataFrame, learners: Mapping[str, Estimator]
) -> tuple[dict[str, PipelineModel], DataFrame]:
    """Cross-validate each estimator on trip features, refit it on all training rows and score it on the test set.

    Returns the fitted models by name and one report row per estimator. A failing estimator is
    reported as failed and does not stop the others.
    """
    spark = split_df.sparkSession
    # The fits with the most passes take longest, so they start first.
    names = sorted(learners, key=lambda name: -estimators.passes(learners[name]))
    with _materialize_split(split_df, TRIP_FEATURES, "fold") as df:
        test = held_out_side(df)
        train_set = TrainingSet(
            training_side(df), TRIP_FEATURES, folded=True, is_stored=True
        )
        splits = [(train_set, test), *train_set.folds()]
        fits = [
            partial(_try_fit_and_score, learners[name], *split)
            for name in names
            for split in splits
        ]
        results = iter(run_fits(spark, fits))
        results_by_name = {name: [next(results) for _ in splits] for name in names}
        test_counts = [
            refit.tested.rows for refit, *_ in results_by_name.values() if refit.tested
        ]
        counts = (
            train_set.rows,
            (
                test_counts[0]
                if test_counts
                else train_set.encoding.transform(test).count()
            ),
        )

    models, report = {}, []
    for name in learners:
        refit, *fold_results = results_by_name[name]
        if errors := [result.error for result in results_by_name[name] if result.error]:
            report.append((name, "failed", errors[0], *counts, None, None, None))
        else:
            models[name], cv_rmse = refit.model, _mean_or_none(
                [result.tested.rmse for result in fold_results]
            )
            report.append(
                (name, "ok", None, *counts, cv_rmse, refit.tested.rmse, refit.tested.r2)
            )
    return models, literal_table(spark, report, COMPARISON_SCHEMA)


def train_weather_forest(split_df: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit and evaluate the weather-aware forest. Returns the model and a one-row report."""
    with _materialize_split(split_df, WEATHER_FEATURES) as df:
        train_set = TrainingSet(training_side(df), WEATHER_FEATURES, is_stored=True)
        model = train_set.fit(estimators.build_weather_forest())
        metrics = score(model, held_out_side(df))
    report = (
        train_set.rows,
        metrics.rows,
        len(get_zone_labels(model)),
        metrics.rmse,
        metrics.r2,
    )
    return model, literal_table(split_df.sparkSession, [report], WEATHER_REPORT_SCHEMA)


def grid_search_forest(
    split_df: DataFrame,
    tree_counts: Sequence[int] = (20, 50),
    depths: Sequence[int] = (5, 8),
) -> tuple[PipelineModel, DataFrame]:
    """Select a forest's tree count and depth by cross-validation alone, then refit and evaluate the best model.

    Ties are broken by fewer trees, then lower depth. Returns the best model and one report row per combination.
    """
    spark = split_df.sparkSession
    grid = sorted(product(tree_counts, depths))
    train_set = TrainingSet(training_side(split_df), TRIP_FEATURES, folded=True)
    forests = [estimators.forest(*params) for params in grid]
    errors_by_fold = run_fits(
        spark, [partial(fold.errors, forests) for fold in train_set.folds()]
    )
    cv_errors = [
        _mean_or_none(fold_errors) for fold_errors in zip(*errors_by_fold, strict=True)
    ]
    best_params = grid[_argmin(cv_errors)]
    best_model = train_set.fit(estimators.forest(*best_params))
    metrics = score(best_model, held_out_side(split_df))
    report = []
    for params, cv_rmse in zip(grid, cv_errors, strict=True):
        test_result = (
            (True, metrics.rmse, metrics.r2)
            if params == best_params
            else (False, None, None)
        )
        report.append((*params, train_set.rows, metrics.rows, cv_rmse, *test_result))
    return best_model, literal_table(spark, report, GRID_REPORT_SCHEMA)


def evaluate_weather_uplift(
    split_df: DataFrame, learners: Mapping[str, Estimator]
) -> DataFrame:
    """Measure each estimator's R2 gain from weather features, using the same rows, split and hyperparameters."""
    spark = split_df.sparkSession
    feature_sets = {"trip": TRIP_FEATURES, "weather": WEATHER_FEATURES}
    with _materialize_split(split_df, WEATHER_FEATURES) as df:
        train, test = training_side(df), held_out_side(df)
        builders = [
            partial(TrainingSet, train, features, is_stored=True)
            for features in feature_sets.values()
        ]
        train_sets = dict(
            zip(feature_sets, run_concurrently(spark, builders), strict=True)
        )

        def fit_and_score(feature_set: str, name: str) -> RegressionMetrics:
            return score(train_sets[feature_set].fit(learners[name]), test)

        runs = list(product(train_sets, learners))
        scores = dict(
            zip(
                runs,
                run_fits(spark, [partial(fit_and_score, *run) for run in runs]),
                strict=True,
            )
        )
    report = []
    for (feature_set, name), metrics in scores.items():
        gain = None if metrics.r2 is None else metrics.r2 - scores["trip", name].r2
        report.append((name, feature_set, train_sets[feature_set].rows, *metrics, gain))
    return literal_table(spark, report, UPLIFT_SCHEMA)


def compute_boosting_curve(split_df: DataFrame) -> DataFrame:
    """Compute training and test RMSE after each boosting iteration of one model, in one pass per split."""
    train = training_side(split_df)
    test = held_out_side(split_df)
    train_set = TrainingSet(train, TRIP_FEATURES)
    model = train_set.fit(estimators.boosted())
    prediction_cols = [f"after_{tree}" for tree in range(model.stages[-1].getNumTrees)]

    def evaluate(df: DataFrame) -> Row:
        errors = [rmse(F.col(LABEL), F.col(name)) for name in prediction_cols]
        return model.predictions(df, prediction_cols).agg(F.count("*"), *errors).first()

    evaluations = [partial(evaluate, df) for df in (train_set.stored, test)]
    (_, *train_errors), (test_rows, *test_errors) = run_concurrently(
        split_df.sparkSession, evaluations
    )
    best_index = _argmin(test_errors)
    report = [
        (index + 1, train_set.rows, test_rows, *errors, index == best_index)
        for index, errors in enumerate(zip(train_errors, test_errors, strict=True))
    ]
    return literal_table(split_df.sparkSession, report, ERROR_CURVE_SCHEMA)


def _materialize_split(
    split_df: DataFrame, features: FeatureSet, *extra_cols: str
) -> AbstractContextManager[DataFrame]:
    """Temporarily materialize the rows, which is cheaper than recomputing them for training and every evaluation."""
    weight = row_weight(split_df).alias("weight")
    return stored_meanwhile(
        split_df.select(*features.columns, LABEL, "split", *extra_cols, weight)
    )


def _try_fit_and_score(
    learner: Estimator, examples: EncodedDataset, test: DataFrame
) -> _FitResult:
    try:
        model = examples.fit(learner)
        return _FitResult(model, score(model, test))
    except Exception as error:
        log.exception("Training %s failed", type(learner).__name__)
        return _FitResult(error=summarize_error(error))


def _mean_or_none(errors: Sequence[float | None]) -> float | None:
    return None if None in errors else fmean(errors)


def _argmin(errors: Sequence[float | None]) -> int:
    return min(
        range(len(errors)),
        key=lambda index: math.inf if errors[index] is None else errors[index],
    )

"""Estimators and their hyperparameters. All of them predict a trip's total amount from ``features``."""

from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor

from fareline.models.features import LABEL
from fareline.operators.sampling import SEED

FARE_MODELS = ("linear", "forest", "boosted")

_COLUMN_PARAMS = {"labelCol": LABEL, "weightCol": "weight"}
_TREE_PARAMS = {**_COLUMN_PARAMS, "maxBins": 64, "seed": SEED}


def linear() -> LinearRegression:
    """Build an unregularized linear regression, solved in one pass from the normal equations.

    The iteration settings only matter for collinear features, where MLlib solves the same
    equations iteratively without rescanning the data.
    """
    return LinearRegression(**_COLUMN_PARAMS, regParam=0.0, maxIter=1000, tol=1e-12)


def forest(trees: int = 20, depth: int = 5) -> RandomForestRegressor:
    """Build a random forest that considers a third of the features at each split."""
    return RandomForestRegressor(**_TREE_PARAMS, numTrees=trees, maxDepth=depth)


def boosted(trees: int = 20, depth: int = 5) -> GBTRegressor:
    """Build a gradient-boosted tree regressor with squared loss."""
    return GBTRegressor(**_TREE_PARAMS, maxIter=trees, maxDepth=depth, stepSize=0.1)


def build_weather_forest() -> RandomForestRegressor:
    """Build the larger random forest used with trip and weather features."""
    return forest(trees=50, depth=8)


def basic_quote_trees() -> GBTRegressor:
    """Build the lightweight estimator for quotes without weather."""
    return boosted(trees=10, depth=4)


def weather_quote_forest() -> RandomForestRegressor:
    """Build the lightweight estimator for quotes with weather. With only six features, each split considers all."""
    return forest(trees=10, depth=8).setFeatureSubsetStrategy("all")


def fare_learners() -> dict[str, Estimator]:
    """Return the three estimators compared on trip features alone, keyed by model name."""
    return dict(zip(FARE_MODELS, (linear(), forest(), boosted()), strict=True))


def passes(estimator: Estimator) -> int:
    """Return the number of passes over the training data: one per tree level per boosting iteration."""
    depth = estimator.getMaxDepth() if estimator.hasParam("maxDepth") else 1
    return depth * (
        estimator.getMaxIter() if isinstance(estimator, GBTRegressor) else 1
    )

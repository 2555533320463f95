"""Least squares from a single aggregation of the examples, instead of two passes over their feature vectors."""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fareline.errors import InvalidInputError
from fareline.models.features import LABEL, FeatureSet

_OLS_PARAMS = {
    "loss": "squaredError",
    "regParam": 0.0,
    "featuresCol": "features",
    "labelCol": LABEL,
    "weightCol": "weight",
}


def is_ordinary_least_squares(estimator: Estimator) -> bool:
    """Return whether the estimator's fit depends only on weighted sums of the columns and their pairwise products."""
    if type(estimator) is not LinearRegression:
        return False
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    return all(params.get(name) == value for name, value in _OLS_PARAMS.items())


def build_coreset(df: DataFrame, features: FeatureSet) -> DataFrame:
    """Reduce ``df`` to a few weighted rows per zone that preserve the squared error of every linear model."""
    column_names = [*features.numbers, LABEL]
    group_keys = ["pu_zone"] if features.has_zone else []
    weight, *columns = (
        F.col(name).cast("double") for name in ("weight", *column_names)
    )
    pairs = combinations_with_replacement(columns, 2)
    zone_stats_df = df.groupBy(*group_keys).agg(
        F.sum(weight).alias("weight"),
        F.count_if(sum(columns, weight).isNull()).alias("gaps"),
        F.array(*map(F.min, columns)).alias("lowest"),
        F.array(*map(F.max, columns)).alias("highest"),
        F.array(*(F.sum(weight * column) for column in columns)).alias("sums"),
        F.array(*(F.sum(weight * first * second) for first, second in pairs)).alias(
            "products"
        ),
    )
    # Safe to collect: at most one row per name in the zone lookup.
    zones = sorted(zone for zone in zone_stats_df.collect() if zone.weight)
    if not zones:
        raise InvalidInputError("There are no rows to train on")
    if any(zone.gaps or not np.isfinite(zone.products).all() for zone in zones):
        raise InvalidInputError(
            "Labels, weights and features must not be null, NaN or infinite"
        )
    points_per_zone = 2 * len(column_names)
    coreset = dict(
        zip(
            column_names,
            np.vstack([_sigma_points(zone) for zone in zones]).T,
            strict=True,
        )
    )
    coreset["weight"] = np.repeat(
        [zone.weight / points_per_zone for zone in zones], points_per_zone
    )
    coreset |= {
        key: [zone[key] for zone in zones for _ in range(points_per_zone)]
        for key in group_keys
    }
    return df.sparkSession.createDataFrame(pa.table(coreset)).coalesce(1)


def _sigma_points(zone: Row) -> np.ndarray:
    """Return two points per principal axis that together reproduce the zone's means and covariances."""
    has_variance = np.less(zone.lowest, zone.highest)
    means = np.where(has_variance, np.divide(zone.sums, zone.weight), zone.lowest)
    second_moments = np.zeros((len(means), len(means)))
    second_moments[np.triu_indices_from(second_moments)] = np.divide(
        zone.products, zone.weight
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        (second_moments - np.outer(means, means))
        * np.outer(has_variance, has_variance),
        "U",
    )
    offsets = (
        eigenvectors * np.sqrt(len(means) * eigenvalues.clip(0))
    ).T * has_variance
    return np.vstack([means + offsets, means - offsets])

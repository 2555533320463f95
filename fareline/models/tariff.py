"""The linear fare model's coefficients as a tariff table, computed from a single aggregation of the training rows."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.errors import InvalidInputError
from fareline.functions.measures import variance_or_null
from fareline.models.features import LABEL, FeatureSet
from fareline.sources.schemas import DOUBLE, STRING, schema
from fareline.sources.tables import literal_table

COEFFICIENT_SCHEMA = schema(term=STRING, pu_zone=STRING, coefficient=DOUBLE)

# Features are treated as collinear when less than this fraction of their variance is independent of the others.
COLLINEARITY_TOLERANCE = 1e-10


def fit_linear_coefficients(train_df: DataFrame, features: FeatureSet) -> DataFrame:
    """Fit a least-squares coefficient per numeric feature, and each zone's premium over the least frequent zone.

    With a separate intercept per zone, the slopes follow from the within-zone covariances, and the intercepts
    from the zone means (Frisch-Waugh-Lovell theorem). Spark aggregates these statistics without shuffling
    the input rows, which leaves a linear system with one unknown per numeric feature.
    """
    columns = [*features.numbers, LABEL]
    covariances = [
        (
            F.coalesce(variance_or_null(F.col(first)), F.lit(0.0))
            if first == second
            else F.covar_pop(first, second)
        )
        for first, second in combinations_with_replacement(columns, 2)
    ]
    zone_stats_df = train_df.groupBy("pu_zone").agg(
        F.count("*").alias("rows"),
        F.array(*map(F.avg, columns)).alias("means"),
        F.array(*covariances).alias("covariances"),
    )
    # Safe to collect: at most one row per name in the zone lookup.
    zones = sorted(zone_stats_df.collect(), key=lambda zone: (-zone.rows, zone.pu_zone))
    if not zones:
        raise InvalidInputError("There are no rows to train on")
    upper_scatter = np.zeros((len(columns), len(columns)))
    upper_scatter[np.triu_indices_from(upper_scatter)] = sum(
        zone.rows * np.array(zone.covariances) for zone in zones
    )
    slopes = _solve_normal_equations(upper_scatter + np.triu(upper_scatter, 1).T)
    zone_intercepts = {
        zone.pu_zone: zone.means[-1] - slopes @ zone.means[:-1] for zone in zones
    }
    base_intercept = zone_intercepts.pop(zones[-1].pu_zone)
    terms = [
        ("intercept", None, base_intercept),
        *(
            (name, None, slope)
            for name, slope in zip(features.numbers, slopes, strict=True)
        ),
        *(
            ("zone", name, intercept - base_intercept)
            for name, intercept in zone_intercepts.items()
        ),
    ]
    return literal_table(train_df.sparkSession, terms, COEFFICIENT_SCHEMA)


def _solve_normal_equations(scatter_matrix: np.ndarray) -> np.ndarray:
    """Solve the normal equations using standardized features. A constant feature gets a zero coefficient."""
    norms = np.sqrt(scatter_matrix.diagonal()[:-1])
    scale = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    correlations = scatter_matrix[:-1, :-1] * np.outer(scale, scale)
    return (
        scale
        * np.linalg.lstsq(
            correlations, scale * scatter_matrix[:-1, -1], rcond=COLLINEARITY_TOLERANCE
        )[0]
    )

"""A least-squares model of each zone's daily pickups, using weekday and weather features.

All zones are fitted on the same days, so they share one design matrix with just one row per day. Its
pseudo-inverse gives the contribution of one pickup on each day to each coefficient; Spark sums these per zone.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fareline.operators.weather import MEASURES, daily_means
from fareline.sources.schemas import BIGINT, DATE, DOUBLE, schema
from fareline.sources.tables import literal_table
from fareline.sources.workspace import broadcast_if_small

WEEKDAYS = (
    "sunday",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
)
TERMS = (*WEEKDAYS, *MEASURES)
DEMAND_MODEL_SCHEMA = schema(
    locationid=BIGINT, baseline=DOUBLE, **dict.fromkeys(TERMS, DOUBLE)
)

# Terms are treated as collinear if the scaled design matrix has a singular value below this threshold.
COLLINEARITY_TOLERANCE = 1e-9


def build_daily_weather_features(weather: DataFrame) -> DataFrame:
    """Return the mean readings for each reported ``day``, filling missing values with 0."""
    return (
        daily_means(weather)
        .fillna(0.0, subset=MEASURES)
        .select(F.col("weather_date").alias("day"), *MEASURES)
    )


def count_daily_pickups(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per pickup ``locationid`` and ``day``."""
    pickup_keys = trips.select(
        F.col("pulocationid").alias("locationid"), F.col("join_date").alias("day")
    )
    return pickup_keys.groupBy("locationid", "day").agg(F.count("*").alias("trips"))


def fit_demand_models(
    pickups: DataFrame, daily_features: DataFrame, zones: DataFrame
) -> DataFrame:
    """Fit each zone's mean count and coefficients over ``daily_features``, counting days without pickups as 0.

    The coefficients are null if the design matrix is rank-deficient. The mean is also null if there are no days.
    """
    day_rows = daily_features.select("day", F.array(*_term_columns())).collect()
    design = np.array([inputs for _, inputs in day_rows]).reshape(-1, len(TERMS))
    scales = np.maximum(np.linalg.norm(design, axis=0), np.finfo(float).tiny)
    is_full_rank = len(design) >= len(TERMS) and np.linalg.matrix_rank(
        design / scales, COLLINEARITY_TOLERANCE
    ) == len(TERMS)
    effects = (
        (np.linalg.pinv(design / scales).T / scales).tolist()
        if is_full_rank
        else [None] * len(design)
    )
    effect_rows = [
        (day.isoformat(), day_effects)
        for (day, _), day_effects in zip(day_rows, effects, strict=True)
    ]
    effects_df = literal_table(
        daily_features.sparkSession,
        effect_rows,
        schema(day=DATE, effects=ArrayType(DOUBLE)),
    )

    def weighted_sum(per_trip: Column) -> Column:
        return F.coalesce(F.sum(F.col("trips") * per_trip), F.lit(0.0))

    def coefficient(index: int) -> Column:
        return (
            weighted_sum(F.col("effects")[index])
            if is_full_rank
            else F.lit(None).cast(DOUBLE)
        )

    joined = zones.select("locationid").join(
        pickups.join(broadcast_if_small(effects_df), "day"), "locationid", "left"
    )
    return joined.groupBy("locationid").agg(
        F.try_divide(weighted_sum(F.lit(1.0)), F.lit(len(design))).alias("baseline"),
        *(coefficient(index).alias(term) for index, term in enumerate(TERMS)),
    )


def forecast_demand(models: DataFrame, daily_features: DataFrame) -> DataFrame:
    """Forecast pickups per zone and day, clipped at 0. Zones without coefficients fall back to their baseline."""
    days_array = daily_features.agg(F.collect_list(F.struct("day", *MEASURES))).scalar()
    predicted = sum(
        F.col(term) * value
        for term, value in zip(TERMS, _term_columns("asked."), strict=True)
    )
    forecast = F.when(predicted < 0, 0.0).otherwise(F.coalesce(predicted, "baseline"))
    zone_days = models.withColumn("asked", days_array).withColumn(
        "asked", F.explode("asked")
    )
    return zone_days.select(
        "locationid",
        F.col("asked.day").alias("forecast_date"),
        "baseline",
        forecast.alias("forecast"),
    )


def _term_columns(prefix: str = "") -> list[Column]:
    """Return one column expression for each of the ``TERMS``."""
    weekday = F.dayofweek(f"{prefix}day")
    weekday_indicators = [
        (weekday == number).cast("double") for number, _ in enumerate(WEEKDAYS, 1)
    ]
    return weekday_indicators + [F.col(prefix + name) for name in MEASURES]

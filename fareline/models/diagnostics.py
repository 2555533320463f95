"""Diagnostics for fitted models: predictions, error by segment and feature importance."""

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.labels import rain_condition
from fareline.functions.measures import rmse
from fareline.models.features import LABEL, FeatureSet
from fareline.sources.schemas import DOUBLE, INT, STRING, schema
from fareline.sources.tables import literal_table

IMPORTANCE_SCHEMA = schema(feature=STRING, importance=DOUBLE, importance_rank=INT)


def with_predictions(df: DataFrame, models: Mapping[str, PipelineModel]) -> DataFrame:
    """Add ``<name>_prediction`` for each model, in one pass. Rows with zones unseen in training are dropped."""
    for name, model in models.items():
        df = model.transform(df).select(
            *df.columns, F.col("prediction").alias(f"{name}_prediction")
        )
    return df


def error_by_segment(model: PipelineModel, trip_weather: DataFrame) -> DataFrame:
    """Compute a weather model's error per pickup borough, time bin and rain condition."""
    return (
        model.transform(trip_weather)
        .groupBy("pu_borough", "time_bin", rain_condition().alias("condition"))
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(LABEL).alias("avg_actual"),
            F.avg("prediction").alias("avg_prediction"),
            rmse(F.col(LABEL), F.col("prediction")).alias("rmse"),
        )
    )


def feature_importance(
    spark: SparkSession, model: PipelineModel, features: FeatureSet
) -> DataFrame:
    """Rank a tree model's features by importance, summing the one-hot zone slots into a single feature."""
    slot_importances = model.stages[-1].featureImportances.toArray().tolist()
    importances = dict(zip(features.numbers, slot_importances, strict=False))
    if features.has_zone:
        importances["pu_zone"] = sum(slot_importances[len(features.numbers) :])
    ranking = sorted(importances, key=lambda name: (-importances[name], name))
    return literal_table(
        spark,
        [(name, importances[name], rank) for rank, name in enumerate(ranking, 1)],
        IMPORTANCE_SCHEMA,
    )

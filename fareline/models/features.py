"""Training data filters and feature vector encoding."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.operators.sampling import training_side
from fareline.sources.workspace import broadcast_if_small

LABEL = "total_amount"

# OneHotEncoder names its slots after the categories and rejects empty names, so each category is prefixed.
_CATEGORY_PREFIX = "zone "


@dataclass(frozen=True)
class FeatureSet:
    """Numeric features, in vector order, optionally followed by the one-hot encoded pickup zone."""

    numbers: tuple[str, ...]
    has_zone: bool

    @property
    def columns(self) -> list[str]:
        """The input columns required to build the feature vector."""
        return [*self.numbers, "pu_zone"] if self.has_zone else list(self.numbers)

    def fit_encoding(self, train_df: DataFrame) -> PipelineModel:
        """Fit the pipeline stages that add ``features``. They drop rows with zones unseen in training."""
        stages = _fit_zone_stages(train_df) if self.has_zone else []
        zone_cols = (
            ["zone_slots"] if len(get_zone_labels(PipelineModel(stages))) > 1 else []
        )
        return PipelineModel(
            [
                *stages,
                VectorAssembler(
                    inputCols=[*self.numbers, *zone_cols], outputCol="features"
                ),
            ]
        )


TRIP_FEATURES = FeatureSet(
    ("trip_distance", "passenger_count", "hour", "day_of_week"), has_zone=True
)
WEATHER_FEATURES = FeatureSet(
    (*TRIP_FEATURES.numbers, "tavg", "prcp", "snow"), has_zone=True
)

BASIC_QUOTE_FEATURES = FeatureSet(
    ("trip_distance", "pulocationid", "dolocationid", "hour", "day_of_week"),
    has_zone=False,
)
WEATHER_QUOTE_FEATURES = FeatureSet(
    (*BASIC_QUOTE_FEATURES.numbers, "prcp"), has_zone=False
)


def trip_model_rows(zoned_trips: DataFrame) -> DataFrame:
    """Keep trips with a positive total, a valid pickup time, a passenger count and a zone name."""
    return zoned_trips.filter(
        (F.col(LABEL) > 0) & _has_passengers_and_zone() & F.col("hour").isNotNull()
    )


def weather_model_rows(trip_weather: DataFrame) -> DataFrame:
    """Keep joined trip-weather rows with a total, a passenger count and a zone name, including refunds.

    Joined rows always have a pickup time and non-null weather readings.
    """
    return trip_weather.filter(F.col(LABEL).isNotNull() & _has_passengers_and_zone())


def row_weight(df: DataFrame) -> Column:
    """Return each row's frequency weight: the ``weight`` column if present, otherwise 1."""
    return F.col("weight") if "weight" in df.columns else F.lit(1)


def get_zone_labels(model: PipelineModel) -> list[str]:
    """Return a model's zone names in index order. The last has no one-hot slot and is encoded as all zeros."""
    return [
        category.removeprefix(_CATEGORY_PREFIX)
        for stage in model.stages
        if isinstance(stage, StringIndexerModel)
        for category in stage.labels
    ]


def build_zone_index(df: DataFrame) -> DataFrame:
    """Index zones by descending frequency, then name, adding their one-hot slots and the total count as ``zones``."""
    counts = df.groupBy("pu_zone").agg(F.sum(row_weight(df)).alias("row_count"))
    # The collected list has at most one entry per name in the zone lookup.
    ranking = F.sort_array(
        F.collect_list(F.struct(-F.col("row_count"), "pu_zone", "row_count"))
    )
    has_slot = F.col("zone_index") < F.col("zones") - 1
    return (
        counts.agg(ranking.alias("ranking"), F.count("*").cast("int").alias("zones"))
        .select("zones", F.posexplode("ranking").alias("zone_index", "zone"))
        .select(
            "zone.pu_zone",
            "zone.row_count",
            "zone_index",
            F.when(has_slot, F.col("zone_index")).alias("one_hot_slot"),
            "zones",
        )
    )


def build_feature_vectors(
    split_df: DataFrame, features: FeatureSet, zones: DataFrame
) -> DataFrame:
    """Build each row's sparse vector as plain arrays of non-zero positions and values, for use outside MLlib.

    The vectors match those from ``FeatureSet.fit_encoding`` but are built without creating
    MLlib vector objects. Rows with zones unseen in training are dropped.
    """
    zone_offset = len(features.numbers)
    encoding = build_zone_index(training_side(split_df)).select(
        "pu_zone",
        (F.col("one_hot_slot") + zone_offset).alias("zone_position"),
        (F.col("zones") - 1 + zone_offset).alias("size"),
    )
    entries = [
        (F.lit(position), F.col(name).cast("double"))
        for position, name in enumerate(features.numbers)
    ]
    entries.append(
        (F.col("zone_position"), F.col("zone_position").isNotNull().cast("double"))
    )
    positions = F.array(
        *(F.when(value != 0, position).otherwise(-1) for position, value in entries)
    )
    values = F.array(*(value for _, value in entries))
    return split_df.join(
        broadcast_if_small(encoding, bounded_by=zones), "pu_zone"
    ).select(
        "trip_id",
        "split",
        F.col(LABEL).alias("label"),
        "size",
        F.array_remove(positions, -1).alias("feature_positions"),
        F.array_remove(values, 0.0).alias("feature_values"),
    )


def _has_passengers_and_zone() -> Column:
    return F.col("passenger_count").isNotNull() & F.col("pu_zone").isNotNull()


def _fit_zone_stages(df: DataFrame) -> list[Transformer]:
    # The zone vocabulary is safe to collect because its size is bounded by the zone lookup.
    zones = sorted(build_zone_index(df).select("zone_index", "pu_zone").collect())
    prefixer = SQLTransformer(
        statement=f"SELECT *, concat('{_CATEGORY_PREFIX}', pu_zone) AS zone_category FROM __THIS__"
    )
    indexer = StringIndexerModel.from_labels(
        [_CATEGORY_PREFIX + zone.pu_zone for zone in zones],
        "zone_category",
        "zone_index",
        handleInvalid="skip",
    )
    if len(zones) < 2:
        return [prefixer, indexer]
    indexed = indexer.transform(prefixer.transform(df))
    return [
        prefixer,
        indexer,
        OneHotEncoder(inputCol="zone_index", outputCol="zone_slots").fit(indexed),
    ]

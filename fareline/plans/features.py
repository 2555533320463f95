"""Queries that prepare model input: samples, splits, the zone encoding and feature vectors."""

from pyspark.sql import DataFrame, SparkSession

from fareline.models import features
from fareline.operators import sampling
from fareline.operators.trips import build_timed_trips, with_zone
from fareline.operators.weather import join_weather_reports
from fareline.plans.sql_views import build_statement
from fareline.sources.tables import DataFolder
from fareline.sources.workspace import materialize


def stable_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an 80/20 split and two training folds by trip ID hash, deterministic across clusters and runs."""
    return split_trips(DataFolder(spark, data_dir)).select(
        "trip_id", "total_amount", "bucket", "split", "fold"
    )


STABLE_TRAIN_TEST_SPLIT_SQL = build_statement("""
    SELECT trip_id, total_amount, bucket, split, if(bucket < 80, bucket % 2, NULL) AS fold FROM trip_model_rows
""")


def random_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the model input 80/20 using a seeded random value per row."""
    split_df = sampling.with_random_split(_model_rows(DataFolder(spark, data_dir)))
    return split_df.select("trip_id", "total_amount", "split")


def integrated_half_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample exactly half of the joined trip-weather rows."""
    data = DataFolder(spark, data_dir)
    trip_weather_df = join_weather_reports(
        build_timed_trips(data.trips), data.weather
    ).select(
        "trip_id",
        "station",
        "weather_date",
        "pulocationid",
        "dolocationid",
        "trip_distance",
        "total_amount",
    )
    return sampling.exact_sample(trip_weather_df, 0.5)


def pickup_zone_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index pickup zone names by descending frequency and assign their one-hot positions."""
    return features.build_zone_index(_model_rows(DataFolder(spark, data_dir))).drop(
        "zones"
    )


PICKUP_ZONE_INDEX_SQL = build_statement("""
    SELECT *, nullif(zone_index, max(zone_index) OVER ()) AS one_hot_slot
    FROM (
        SELECT pu_zone, count(*) AS row_count,
            (row_number() OVER (ORDER BY count(*) DESC, pu_zone) - 1)::INTEGER AS zone_index
        FROM trip_model_rows GROUP BY pu_zone
    )
""")


def _vectors_sql(rows: str, numeric_columns: str) -> str:
    return build_statement(f"""
        WITH learned AS (
            SELECT pu_zone, row_number() OVER (ORDER BY count(*) DESC, pu_zone) AS place,
                count(*) OVER () AS zones
            FROM {rows} WHERE split = 'train' GROUP BY pu_zone
        )
        SELECT trip_id, split, total_amount AS label, len(dense)::INTEGER AS size,
            [i::INTEGER FOR i IN range(len(dense)) IF dense[i + 1] <> 0] AS feature_positions,
            [x FOR x IN dense IF x <> 0] AS feature_values
        FROM (
            SELECT *, [{numeric_columns}]::DOUBLE[] || [(slot = place)::DOUBLE FOR slot IN range(1, zones)] AS dense
            FROM {rows} JOIN learned USING (pu_zone)
        )
    """)


def trip_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse feature vectors for the trip-only models, fitting the zone encoding on the training set."""
    data = DataFolder(spark, data_dir)
    return features.build_feature_vectors(
        split_trips(data), features.TRIP_FEATURES, data.zones
    )


TRIP_FEATURE_VECTORS_SQL = _vectors_sql(
    "trip_model_rows", "trip_distance, passenger_count, hour, day_of_week"
)


def weather_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse feature vectors for the weather model, fitting the zone encoding on the training set."""
    data = DataFolder(spark, data_dir)
    return features.build_feature_vectors(
        split_weather_rows(data), features.WEATHER_FEATURES, data.zones
    )


WEATHER_FEATURE_VECTORS_SQL = _vectors_sql(
    "weather_model_rows",
    "trip_distance, passenger_count, hour, day_of_week, tavg, prcp, snow",
)


def split_trips(data: DataFolder) -> DataFrame:
    """Return the trip-only model input with a deterministic train/test split."""
    return sampling.with_stable_split(_model_rows(data))


def split_weather_rows(data: DataFolder) -> DataFrame:
    """Return the weather model input with a deterministic split, hashed before the weather join fans out trips."""
    return features.weather_model_rows(
        join_weather_reports(_split_zoned_trips(data), data.weather)
    )


def materialize_weather_split(data: DataFolder, *extra_columns: str) -> DataFrame:
    """Return the weather model input with ``extra_columns``, materializing trips to parse and split them only once."""
    columns = [
        *features.TRIP_FEATURES.columns,
        features.LABEL,
        "join_date",
        "split",
        *extra_columns,
    ]
    trips_df = materialize(_split_zoned_trips(data).select(*columns), "split-trips")
    return features.weather_model_rows(join_weather_reports(trips_df, data.weather))


def _split_zoned_trips(data: DataFolder) -> DataFrame:
    return sampling.with_stable_split(
        with_zone(build_timed_trips(data.trips), data.zones)
    )


def _model_rows(data: DataFolder) -> DataFrame:
    return features.trip_model_rows(
        with_zone(build_timed_trips(data.trips), data.zones)
    )

"""Join the trip stream with a stream of weather reports, with no limit on late arrivals.

Spark's stream-stream join would keep every trip in state indefinitely and send all trips for a
date to one task. This job logs both sides to tables and joins incrementally instead: each batch
joins its new trips with all reports so far, and earlier trips with its new reports.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareline.functions.labels import rain_condition
from fareline.functions.parsing import is_valid_meter_time
from fareline.operators.trips import build_timed_trips
from fareline.operators.weather import MEASURES, impute_readings
from fareline.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TRIPS_SCHEMA,
    WEATHER_SCHEMA,
    schema,
)
from fareline.sources.sinks import read_output, overwrite_partitions, write_table
from fareline.sources.tables import read_if_present
from fareline.sources.workspace import broadcast_if_small, cached
from fareline.streaming.arrivals import ArrivalLog, collect_distinct_dates
from fareline.streaming.runner import AVAILABLE_NOW, TriggerConfig

TRIP_SCHEMA = schema(
    trip_id=BIGINT,
    trip_distance=DOUBLE,
    passenger_count=INT,
    hour=INT,
    day_of_week=INT,
    total_amount=DOUBLE,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
)
REPORT_SCHEMA = schema(station=STRING, **dict.fromkeys(MEASURES, DOUBLE))
PAIRS_SCHEMA = schema(schema(join_date=DATE), TRIP_SCHEMA, REPORT_SCHEMA)
DAILY_TOTALS_SCHEMA = schema(
    join_date=DATE,
    condition=STRING,
    pairs=BIGINT,
    miles=DOUBLE,
    charged=BIGINT,
    amount=DOUBLE,
)


def start_weather_integration(
    spark: SparkSession,
    trips_path: str,
    weather_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that appends each trip-report pair once to the integrated table and updates daily rain totals."""
    trips = (
        build_timed_trips(pace.watch(spark, trips_path, TRIPS_SCHEMA))
        .filter(is_valid_meter_time("lpep_pickup_datetime"))
        .select(F.lit("trips").alias("kind"), "join_date", *TRIP_SCHEMA.names)
    )
    reports = (
        impute_readings(pace.watch(spark, weather_path, WEATHER_SCHEMA))
        .filter(F.col("weather_date").isNotNull())
        .select(
            F.lit("reports").alias("kind"),
            F.col("weather_date").alias("join_date"),
            *REPORT_SCHEMA.names,
        )
    )
    trip_log = ArrivalLog(
        spark, f"{output_path}/trips", schema(TRIP_SCHEMA, join_date=DATE)
    )
    report_log = ArrivalLog(
        spark,
        f"{output_path}/reports",
        schema(REPORT_SCHEMA, join_date=DATE),
        by_date=False,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_trips = batch_df.filter(F.col("kind") == "trips").select(
                *trip_log.columns.names
            )
            write_table(
                batch_df.filter(F.col("kind") == "reports"),
                f"{output_path}/new_reports",
            )
            new_reports = read_output(
                spark, f"{output_path}/new_reports", report_log.columns
            )
            trip_dates = collect_distinct_dates(new_trips)
            report_dates = collect_distinct_dates(new_reports)
            trip_log.append(new_trips, batch_id, trip_dates)
            report_log.append(new_reports, batch_id, report_dates)
            pairs = _join_trips_to_reports(
                new_trips, report_log.before(batch_id + 1, trip_dates)
            )
            pairs = pairs.union(
                _join_trips_to_reports(
                    trip_log.before(batch_id, report_dates), new_reports
                )
            )
            overwrite_partitions(
                pairs.withColumn("batch", F.lit(batch_id)),
                f"{output_path}/integrated",
                ["batch"],
            )
        written_pairs = read_if_present(
            spark, f"{output_path}/integrated/batch={batch_id}", PAIRS_SCHEMA
        )
        _open_totals_log(spark, output_path).append(
            _aggregate_daily_totals(written_pairs),
            batch_id,
            collect_distinct_dates(written_pairs),
        )

    combined_stream = trips.unionByName(reports, allowMissingColumns=True)
    return pace.start(
        combined_stream.writeStream.foreachBatch(process_batch), output_path
    )


def read_streamed_pairs(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the trip-report pairs written so far."""
    return read_if_present(spark, f"{output_path}/integrated", PAIRS_SCHEMA)


def read_daily_rain_stats(spark: SparkSession, output_path: str) -> DataFrame:
    """Aggregate batch totals into pair count, mean distance and mean total amount per date and rain condition."""
    return (
        _open_totals_log(spark, output_path)
        .everything()
        .groupBy("join_date", "condition")
        .agg(
            F.sum("pairs").alias("total_trips"),
            (F.sum("miles") / F.sum("pairs")).alias("avg_distance"),
            F.try_divide(F.sum("amount"), F.sum("charged")).alias("avg_fare"),
        )
    )


def _join_trips_to_reports(trips: DataFrame, reports: DataFrame) -> DataFrame:
    return trips.join(broadcast_if_small(reports), "join_date").select(
        *PAIRS_SCHEMA.names
    )


def _open_totals_log(spark: SparkSession, output_path: str) -> ArrivalLog:
    key_columns = DAILY_TOTALS_SCHEMA.names[:2]
    sum_columns = DAILY_TOTALS_SCHEMA.names[2:]

    def merge_totals(totals: DataFrame) -> DataFrame:
        return totals.groupBy(*key_columns).agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        )

    return ArrivalLog(
        spark,
        f"{output_path}/daily_totals",
        DAILY_TOTALS_SCHEMA,
        by_date=False,
        combine=merge_totals,
    )


def _aggregate_daily_totals(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("join_date", rain_condition().alias("condition")).agg(
        F.count("*").alias("pairs"),
        F.sum("trip_distance").alias("miles"),
        F.count("total_amount").alias("charged"),
        F.sum("total_amount").alias("amount"),
    )

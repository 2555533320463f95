"""Stateless streaming jobs that clean trips and ingest CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareline.functions.labels import is_valid_trip
from fareline.functions.parsing import readable_date
from fareline.jobs.cleaning import read_validated_zones
from fareline.jobs.intake import ACCEPTED, classify_lines
from fareline.operators.trips import build_zoned_trips
from fareline.sources.exports import read_export_lines
from fareline.sources.schemas import (
    METER_RECORD_SCHEMA,
    STRING,
    TRIPS_SCHEMA,
    ZONED_TRIPS_SCHEMA,
    schema,
)
from fareline.sources.storage import require_inputs_exist
from fareline.sources.tables import read_if_present
from fareline.streaming.runner import AVAILABLE_NOW, TriggerConfig, create_append_writer

INTAKE_SCHEMA = schema(
    schema(file_name=STRING, line_text=STRING, status=STRING),
    METER_RECORD_SCHEMA,
    outcome=STRING,
)


def start_trip_cleaning(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that appends valid trips, enriched with time and zone columns, to the cleaned trip table."""
    cleaned_df = build_zoned_trips(
        pace.watch(spark, trips_path, TRIPS_SCHEMA),
        read_validated_zones(spark, zones_path),
    )
    return pace.start(
        create_append_writer(cleaned_df, f"{output_path}/cleaned_trips"), output_path
    )


def read_streamed_trips(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the trips cleaned so far."""
    return read_if_present(spark, f"{output_path}/cleaned_trips", ZONED_TRIPS_SCHEMA)


def start_export_intake(
    spark: SparkSession,
    exports_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that ingests each CSV export once, parsing well-formed lines and quarantining malformed ones."""
    require_inputs_exist(spark, exports_path)
    intake_df = classify_lines(read_export_lines(pace.reader(spark), exports_path))
    return pace.start(
        create_append_writer(intake_df, f"{output_path}/intake", "outcome"), output_path
    )


def read_intake(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the lines ingested so far, both accepted and quarantined."""
    return read_if_present(spark, f"{output_path}/intake", INTAKE_SCHEMA)


def summarize_daily_loads(intake_df: DataFrame) -> DataFrame:
    """Aggregate loaded rows, valid trips and their total amount by pickup date. Unparseable times group under null."""
    valid_amount = F.sum(F.when(is_valid_trip(), F.col("total_amount")))
    return (
        intake_df.filter(F.col("outcome") == ACCEPTED)
        .groupBy(readable_date("lpep_pickup_datetime").alias("join_date"))
        .agg(
            F.count("*").alias("loaded_rows"),
            F.count_if(is_valid_trip()).alias("valid_trips"),
            F.coalesce(valid_amount, F.lit(0.0)).alias("valid_amount"),
        )
    )

"""Streaming aggregation for the borough summary, with one state row per borough."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareline.jobs.cleaning import read_validated_zones
from fareline.operators.trips import filter_valid_trips, with_zone
from fareline.session import changed_setting
from fareline.sources.schemas import (
    BOROUGH_SUMMARY_SCHEMA,
    TRIPS_SCHEMA,
    WALL_CLOCK,
    schema,
)
from fareline.sources.sinks import overwrite_partitions
from fareline.sources.tables import read_if_present
from fareline.streaming.runner import AVAILABLE_NOW, TriggerConfig

SUMMARY_SCHEMA = schema(BOROUGH_SUMMARY_SCHEMA, last_received_at=WALL_CLOCK)

# Only partial aggregates per borough reach the state store, so a few partitions suffice for any cluster size.
NUM_STATE_PARTITIONS = 4


def start_borough_summary(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that upserts each micro-batch's updated boroughs into the summary table."""
    zones_df = read_validated_zones(spark, zones_path)
    summary_df = (
        with_zone(
            filter_valid_trips(pace.watch(spark, trips_path, TRIPS_SCHEMA)), zones_df
        )
        .groupBy("pu_borough")
        .agg(
            F.count("*").alias("trips"),
            F.avg("total_amount").alias("avg_fare"),
            F.max("received_at").alias("last_received_at"),
        )
    )

    def upsert(updates_df: DataFrame, _batch_id: int) -> None:
        # Partition paths cannot distinguish null from an empty string, and some file systems are case-insensitive.
        key = F.coalesce(
            F.concat(F.lit("name-"), F.md5("pu_borough")), F.lit("unknown")
        )
        overwrite_partitions(
            updates_df.withColumn("borough_key", key),
            f"{output_path}/summary",
            ["borough_key"],
        )

    with changed_setting(
        spark, "spark.sql.shuffle.partitions", str(NUM_STATE_PARTITIONS)
    ):
        return pace.start(
            summary_df.writeStream.outputMode("update").foreachBatch(upsert),
            output_path,
        )


def read_streamed_summary(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the borough summary as of the last micro-batch."""
    return read_if_present(spark, f"{output_path}/summary", SUMMARY_SCHEMA)

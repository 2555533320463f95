"""Hourly pickup counts per zone from the trip stream.

A record is timely if it arrives within a day after pickup. This is determined from the record's own
timestamps rather than a watermark, which would silently drop timely records when files arrive out
of order. Each micro-batch logs its deduplicated timely pickups and recomputes the counts for the
affected dates, so redelivered records count once and the latest hours are written immediately.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareline.functions.barriers import pushdown_barrier
from fareline.functions.labels import time_bin
from fareline.functions.parsing import readable_time
from fareline.operators.trips import filter_valid_trips
from fareline.sources.schemas import (
    BIGINT,
    DATE,
    INT,
    STRING,
    TRIPS_SCHEMA,
    WALL_CLOCK,
    schema,
)
from fareline.sources.sinks import read_output, overwrite_partitions, write_table
from fareline.sources.tables import read_if_present
from fareline.sources.workspace import broadcast_if_small, cached
from fareline.streaming.arrivals import ArrivalLog, collect_distinct_dates
from fareline.streaming.runner import AVAILABLE_NOW, TriggerConfig

ALLOWED_DELAY_HOURS = 24
TIMELY = "timely"
LATE = "late"
FUTURE_DATED = "future_dated"

DEMAND_KEYS = ["join_date", "hour", "pulocationid"]
PICKUPS_SCHEMA = schema(trip_id=BIGINT, join_date=DATE, hour=INT, pulocationid=BIGINT)
REJECTED_PICKUPS_SCHEMA = schema(
    trip_id=BIGINT,
    pulocationid=BIGINT,
    parsed_datetime=WALL_CLOCK,
    received_at=WALL_CLOCK,
)
HOURLY_DEMAND_SCHEMA = schema(
    window_start=WALL_CLOCK, pulocationid=BIGINT, time_bin=STRING, trips=BIGINT
)


def start_hourly_demand(
    spark: SparkSession,
    trips_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that maintains hourly pickup counts and quarantines late and future-dated records."""
    pickups_df = classify_pickups(pace.watch(spark, trips_path, TRIPS_SCHEMA))
    log = ArrivalLog(spark, f"{output_path}/pickups", PICKUPS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            rejected_df = batch_df.filter(F.col("kind") != TIMELY).select(
                *REJECTED_PICKUPS_SCHEMA.names, "kind"
            )
            overwrite_partitions(
                rejected_df.withColumn("batch", F.lit(batch_id)),
                f"{output_path}/set_aside",
                ["batch"],
            )
            timely_df = batch_df.filter(F.col("kind") == TIMELY).select(
                *PICKUPS_SCHEMA.names
            )
            existing_df = log.before(batch_id, collect_distinct_dates(timely_df))
            with cached(
                deduplicate_pickups(
                    timely_df, existing_df, f"{output_path}/suspected_repeats"
                )
            ) as deduped_df:
                changed_dates = collect_distinct_dates(deduped_df)
                log.append(deduped_df, batch_id, changed_dates)
        overwrite_partitions(
            count_hourly_pickups(log.before(batch_id + 1, changed_dates)),
            f"{output_path}/hourly_demand",
            ["join_date"],
        )

    return pace.start(pickups_df.writeStream.foreachBatch(process_batch), output_path)


def classify_pickups(raw_df: DataFrame) -> DataFrame:
    """Return valid trips with a pickup time and location, labeled timely, late or future-dated in ``kind``."""
    pickup_time = F.col("parsed_datetime")
    received_at = F.col("received_at")
    kind = (
        F.when(received_at < pickup_time, FUTURE_DATED)
        .when(
            received_at
            <= pickup_time + F.make_dt_interval(hours=F.lit(ALLOWED_DELAY_HOURS)),
            TIMELY,
        )
        .otherwise(LATE)
    )
    derived_cols = {
        "join_date": pickup_time.cast("date"),
        "hour": F.hour(pickup_time),
        "kind": kind,
    }
    return (
        filter_valid_trips(raw_df)
        .withColumn(
            "parsed_datetime", pushdown_barrier(readable_time("lpep_pickup_datetime"))
        )
        .filter(F.col("pulocationid").isNotNull() & pickup_time.isNotNull())
        .select(*REJECTED_PICKUPS_SCHEMA.names)
        .withColumns(derived_cols)
    )


def deduplicate_pickups(
    new_df: DataFrame, existing_df: DataFrame, candidates_path: str
) -> DataFrame:
    """Return the distinct pickups in ``new_df`` that are not in ``existing_df``.

    Trip IDs are mostly increasing, so few IDs in a batch are low enough to be duplicate candidates.
    The candidates are materialized to get size statistics, and only existing rows that match them are shuffled.
    """
    low_ids_df = new_df.filter(
        F.col("trip_id") <= existing_df.agg(F.max("trip_id")).first()[0]
    ).select("trip_id")
    write_table(low_ids_df.distinct(), candidates_path)
    candidates_df = read_output(new_df.sparkSession, candidates_path, low_ids_df.schema)
    seen_df = existing_df.join(
        broadcast_if_small(candidates_df), "trip_id", "left_semi"
    ).withColumn("seen", F.lit(True))
    combined_df = new_df.unionByName(seen_df, allowMissingColumns=True)
    seen_counts_df = combined_df.groupBy(*PICKUPS_SCHEMA.names).agg(
        F.count("seen").alias("seen")
    )
    return seen_counts_df.filter(F.col("seen") == 0).drop("seen")


def count_hourly_pickups(pickups_df: DataFrame) -> DataFrame:
    """Count already deduplicated pickups by hour and location, rebalanced to write one file per date."""
    window_start = F.col("join_date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.col("hour")
    )
    return (
        pickups_df.groupBy(*DEMAND_KEYS)
        .agg(F.count("*").alias("trips"))
        .withColumns(
            {"window_start": window_start, "time_bin": time_bin(F.col("hour"))}
        )
        .select(*HOURLY_DEMAND_SCHEMA.names, "join_date")
        .hint("rebalance", "join_date")
    )


def read_hourly_demand(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the hourly pickup counts as of the last micro-batch."""
    return read_if_present(spark, f"{output_path}/hourly_demand", HOURLY_DEMAND_SCHEMA)


def read_rejected_pickups(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the late and future-dated records, with the rejection reason in ``kind``."""
    return read_if_present(
        spark, f"{output_path}/set_aside", schema(REJECTED_PICKUPS_SCHEMA, kind=STRING)
    )

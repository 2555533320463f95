"""Queries on the raw CSV trip exports."""

from pyspark.sql import DataFrame, SparkSession

from fareline.jobs.intake import ingest_lines
from fareline.operators import csv_lines
from fareline.operators.trips import borough_summary, filter_valid_trips, with_zone
from fareline.plans.sql_views import (
    CSV_COLUMNS,
    integer_sql,
    number_sql,
    build_statement,
)
from fareline.sources.exports import read_export_lines, unpack_exports
from fareline.sources.schemas import METER_RECORD_SCHEMA
from fareline.sources.tables import DataFolder
from fareline.sources.workspace import new_work_dir


def ingest_trip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV lines into a typed table, quarantine malformed records and return one row per data line."""
    ingested_df = ingest_lines(
        DataFolder(spark, data_dir).csv_lines, new_work_dir(spark, "trip-intake")
    )
    return ingested_df.select("line_id", "status", *METER_RECORD_SCHEMA.names)


INGEST_TRIP_CSV_SQL = build_statement(f"""
    SELECT line_id, status, {", ".join(f"if(status = 'ok', {name}, NULL) AS {name}" for name in CSV_COLUMNS)}
    FROM checked_lines WHERE status NOT IN ('header', 'blank')
""")


def trip_csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loaded, rejected, skipped and duplicate line counts and the total amount loaded per file."""
    return csv_lines.build_load_report(DataFolder(spark, data_dir).csv_lines)


TRIP_CSV_LOAD_REPORT_SQL = build_statement("""
    SELECT file_name, count(*) AS total_lines, count(*) FILTER (status = 'header') AS header_lines,
        count(*) FILTER (status = 'blank') AS blank_lines, count(*) FILTER (status = 'ok') AS loaded_lines,
        total_lines - header_lines - blank_lines - loaded_lines AS rejected_lines,
        loaded_lines - count(DISTINCT line_text) FILTER (status = 'ok') AS repeated_lines,
        coalesce(sum(total_amount) FILTER (status = 'ok'), 0) AS loaded_amount
    FROM checked_lines GROUP BY file_name
""")


def trip_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all its values, with per-type counts that explain any widening."""
    return csv_lines.infer_column_types(DataFolder(spark, data_dir).csv_lines)


TRIP_CSV_COLUMN_TYPES_SQL = build_statement(f"""
    SELECT position::INTEGER AS position, column_name, count(line_id) - count(value) AS empty_values,
        count({integer_sql("value")}) AS integer_values,
        count({number_sql("value")}) - integer_values AS decimal_values,
        count(value) - integer_values - decimal_values AS text_values,
        CASE WHEN text_values > 0 OR count(value) = 0 THEN 'string' WHEN decimal_values > 0 THEN 'double'
            ELSE 'integer' END AS inferred_type
    FROM (SELECT unnest(range(1, 16)) AS position, unnest({list(CSV_COLUMNS)}) AS column_name)
    LEFT JOIN (
        SELECT line_id, unnest(range(1, 16)) AS position, unnest(fields) AS value
        FROM split_lines WHERE fields IS NOT NULL
    ) USING (position)
    GROUP BY position, column_name
""")


def borough_fares_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and mean total amount per pickup borough from CSV files, skipping malformed lines."""
    data = DataFolder(spark, data_dir)
    export_dir = new_work_dir(spark, "exports")
    unpack_exports(data.csv_lines, export_dir)
    records_df = csv_lines.parse_valid_records(
        read_export_lines(spark.read, export_dir)
    )
    return borough_summary(with_zone(filter_valid_trips(records_df), data.zones))


BOROUGH_FARES_FROM_CSV_SQL = build_statement("""
    SELECT borough AS pu_borough, count(*) AS trips, avg(total_amount) AS avg_fare
    FROM checked_lines LEFT JOIN taxi_zones ON locationid = pulocationid
    WHERE status = 'ok' AND fare_amount > 0 AND trip_distance > 0
    GROUP BY borough
""")

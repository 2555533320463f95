"""Ingest raw exports and tool calls, quarantining invalid records.

The intake table is a single Parquet table partitioned by ``outcome``, with valid rows in
``outcome=accepted`` and the rest in ``outcome=quarantined``. One write populates both, so the input is
parsed once and the two partitions cannot come from different runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators.csv_lines import OK, parse_data_lines
from fareline.operators.requests import validate
from fareline.sources.exports import read_numbered_lines
from fareline.sources.sinks import read_output, write_table
from fareline.sources.storage import require_inputs_exist
from fareline.sources.tables import read_requests

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse export lines into intake rows: typed fields if valid, otherwise the raw text and rejection reason."""
    quarantined_text = F.when(F.col("status") != OK, F.col("line_text"))
    return parse_data_lines(lines).withColumns(
        {"line_text": quarantined_text, "outcome": _validation_outcome()}
    )


def ingest_lines(lines: DataFrame, output_path: str) -> DataFrame:
    """Write and return the intake table for a DataFrame of lines, preserving file names and line numbers."""
    return _write_intake(classify_lines(lines), output_path)


def ingest_exports(
    spark: SparkSession, exports_path: str, output_path: str
) -> DataFrame:
    """Ingest a directory of raw CSV trip exports, quarantining malformed lines; return the intake table."""
    require_inputs_exist(spark, exports_path)
    return ingest_lines(read_numbered_lines(spark, exports_path), output_path)


def screen_requests(
    spark: SparkSession, requests_path: str, output_path: str
) -> DataFrame:
    """Validate tool call arguments, quarantining invalid calls; return the intake table."""
    return _write_intake(
        validate(read_requests(spark, requests_path)).withColumn(
            "outcome", _validation_outcome()
        ),
        output_path,
    )


def _validation_outcome() -> Column:
    return F.when(F.col("status") == OK, ACCEPTED).otherwise(QUARANTINED)


def _write_intake(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path, partition_by=["outcome"])
    return read_output(df.sparkSession, path, df.schema)

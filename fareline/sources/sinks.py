"""Batch writers that overwrite existing output, and their matching readers."""

import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from fareline.functions.parsing import CSV_QUOTING
from fareline.sources import storage

# Preserve leading and trailing whitespace, which is part of the value.
CSV_DIALECT = {
    **CSV_QUOTING,
    "header": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The default write format truncates to milliseconds. Leave this unset on read: the default parser handles it faster.
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Multiline CSV is not splittable, so each file is read by a single task and its size must be capped.
ROWS_PER_CSV_FILE = 1_000_000


def write_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the Parquet table at ``path``."""
    _overwrite_writer(rows).partitionBy(*partition_by).parquet(path)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows``. The write is idempotent."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def read_output(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table written by ``write_table``, limited to ``schema`` if given. Raise if it is incomplete."""
    storage.require_complete(spark, path)
    return spark.read.load(path, "parquet", schema)


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the file or directory at ``path`` with a directory of CSV files with headers."""
    writer = _overwrite_writer(rows).options(
        **CSV_DIALECT, maxRecordsPerFile=ROWS_PER_CSV_FILE
    )
    writer.option("timestampNTZFormat", CSV_TIME_FORMAT).csv(path)


def read_csv_output(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the output of ``write_csv`` losslessly. Without a schema, all columns are strings."""
    storage.require_complete(spark, path)
    # With a null sentinel that never occurs, an unquoted empty field is null and a quoted one stays "".
    return spark.read.options(
        **CSV_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex
    ).csv(path, schema)


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the model and its feature encoding stages, overwriting ``path``."""
    model.write().overwrite().save(path)
    storage.mark_complete(spark, path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a model written by ``save_model``. Raise if it is incomplete."""
    storage.require_complete(spark, path)
    return PipelineModel.load(path)


def _overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    # Both options are Spark defaults, but clusters may override them and our readers depend on them.
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )

"""Shared file source, trigger and checkpoint helpers for the streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fareline.sources import storage

# Default micro-batch input limit per core, so that a backlog is committed incrementally.
BYTES_PER_CORE = 1024**3

# By default Spark skips files over a week older than the newest one, but late-arriving files must be processed.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    ``every`` sets a processing-time interval such as ``"1 minute"``. Without it, the query processes
    all available input and stops. ``files_per_batch`` overrides the default micro-batch size limit.
    """

    every: str | None = None
    files_per_batch: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader with a bounded micro-batch size."""
        reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.option(
            "maxBytesPerTrigger", BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )

    def watch(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a Parquet directory or a single Parquet file as a stream."""
        storage.require_inputs_exist(spark, path)
        if storage.is_file(spark, path):
            # The file source only accepts directories and glob patterns.
            parent, separator, name = path.rpartition("/")
            path = f"{parent}{separator}{{{name}}}"
        return self.reader(spark).schema(schema).parquet(path).select(*schema.names)

    def start(self, writer: DataStreamWriter, output_path: str) -> StreamingQuery:
        """Start a streaming query with its checkpoint under ``output_path``."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{output_path}/checkpoint")
            .trigger(**trigger)
            .start()
        )


AVAILABLE_NOW = TriggerConfig()


def create_append_writer(
    df: DataFrame, table_path: str, *partition_by: str
) -> DataStreamWriter:
    """Create a writer that appends each micro-batch to a Parquet table exactly once."""
    return (
        df.writeStream.format("parquet")
        .option("path", table_path)
        .partitionBy(*partition_by)
    )

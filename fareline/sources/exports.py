"""Unpack and read raw CSV trip exports as line-delimited text files."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fareline.sources.workspace import broadcast_if_small, materialize


def unpack_exports(lines_df: DataFrame, folder: str) -> None:
    """Restore archived lines to text files under ``folder/file_name=<name>/``, in line order.

    Large exports are range-partitioned into consecutive part files, so no task has to write an entire export.
    """
    (
        lines_df.repartitionByRange("file_name", "line_no")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line_text")
        .write.partitionBy("file_name")
        .text(folder)
    )


def read_export_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read every line of the exports in ``folder`` as ``file_name`` and ``line_text``.

    Pass ``spark.read`` for a batch read or ``spark.readStream`` to also pick up new files.
    Reading by line keeps the files splittable and prevents an unclosed quote from corrupting the next line.
    """
    parent_dir = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    # Decode twice: the path is URI-encoded, and the partition value was also escaped on write.
    partition_value = _url_decode(_url_decode(F.substring_index(parent_dir, "=", -1)))
    file_name = F.when(parent_dir.startswith("file_name="), partition_value).otherwise(
        _url_decode(F.col("_metadata.file_name"))
    )
    lines_df = reader.text(folder, recursiveFileLookup=True)
    return lines_df.select(
        file_name.alias("file_name"), F.col("value").alias("line_text")
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-read export lines and add a 1-based ``line_no`` within each export.

    Files are read in blocks. An initial scan counts the lines per block, which avoids shuffling the lines themselves.
    """
    block_keys = ["file_path", "file_block_start"]
    row_id = F.monotonically_increasing_id().alias("counter")
    lines_df = read_export_lines(spark.read, folder).select(
        "*", *(f"_metadata.{name}" for name in block_keys), row_id
    )
    blocks_df = lines_df.groupBy(*block_keys).agg(
        F.count("*").alias("lines"), F.max("counter").alias("last")
    )
    # Treat the consecutive part files of an unpacked export as a single file.
    export_path = F.regexp_replace("file_path", "(/file_name=[^/]*)/[^/]*$", "$1")
    offset = F.sum("lines").over(
        Window.partitionBy(export_path).orderBy(*block_keys)
    ) - F.col("last")
    offsets_df = materialize(
        blocks_df.select(*block_keys, offset.alias("shift")), "line-numbers"
    )
    line_no = (F.col("counter") + F.col("shift")).alias("line_no")
    return lines_df.join(broadcast_if_small(offsets_df), block_keys).select(
        "file_name", line_no, "line_text"
    )


def _url_decode(name: Column) -> Column:
    # Escape "+" to preserve it: it only represents a space in query strings, not in paths.
    return F.when(
        name.contains("%"), F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    ).otherwise(name)

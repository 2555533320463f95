"""Detect new and modified trip files without rereading those already ingested."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.labels import month_of
from fareline.sources.tables import read_received_trips

log = logging.getLogger(__name__)

BATCH_COLUMN = "batch_month"


class FileFingerprint(NamedTuple):
    """A file's source, size, modification time and minimum record hash (``witness``, used to detect copies)."""

    source: str
    size: int
    modified: int
    witness: int | None


@dataclass(frozen=True)
class Delivery:
    """Raw trips from a set of new or modified ``files``, each tagged with its ``source_file``.

    ``superseded`` lists the previously ingested files they replace. ``undated`` counts trips with no arrival time.
    """

    raw: DataFrame
    files: dict[str, FileFingerprint] = field(default_factory=dict)
    superseded: list[str] = field(default_factory=list)
    undated: int = 0

    @property
    def trips(self) -> DataFrame:
        """Trips with a non-null arrival time, with the arrival month added as ``batch_month``."""
        return self.raw.filter(F.col("received_at").isNotNull()).withColumn(
            BATCH_COLUMN, month_of("received_at")
        )


def find_delivery(
    spark: SparkSession, source: str, seen_files: Mapping[str, FileFingerprint]
) -> Delivery | None:
    """Return a delivery of the new or modified files in ``source``, or None if there are none.

    A modified file supersedes its previous version. A missing file is superseded if its record hash appears in the
    new files, e.g. after the source is rewritten. Otherwise it is treated as archived and its rows are retained.
    """
    raw_df = read_received_trips(spark, source).withColumn(
        "source_file", F.col("_metadata.file_path")
    )
    files_df = spark.read.load(source, "binaryFile", recursiveFileLookup=True)
    listing = files_df.select(
        "_metadata.file_path", "length", F.unix_micros("modificationTime")
    ).collect()
    current_files = {path: (size, modified) for path, size, modified in listing}
    previous_files = {
        path: (file.size, file.modified) for path, file in seen_files.items()
    }
    changed_paths = {
        path
        for path, metadata in current_files.items()
        if previous_files.get(path) != metadata
    }
    if not changed_paths:
        return None

    if len(changed_paths) < len(current_files):
        raw_df = raw_df.filter(F.col("source_file").isin(changed_paths))
    record_hash = F.xxhash64("trip_id", "received_at")
    missing_files = {
        path: file.witness
        for path, file in seen_files.items()
        if file.source == source and path not in current_files
    }
    file_stats_df = raw_df.groupBy("source_file").agg(
        F.min(record_hash).alias("witness"),
        F.collect_set(
            F.when(record_hash.isin(list(missing_files.values())), record_hash)
        ).alias("known"),
        F.count_if(F.col("received_at").isNull()).alias("undated"),
    )
    file_stats = file_stats_df.collect()
    min_hashes = {row.source_file: row.witness for row in file_stats}
    matched_hashes = {h for row in file_stats for h in row.known}
    if undated_count := sum(row.undated for row in file_stats):
        log.warning("%d trips have no arrival time and are quarantined", undated_count)
    return Delivery(
        raw_df,
        files={
            path: FileFingerprint(source, *current_files[path], min_hashes.get(path))
            for path in changed_paths
        },
        superseded=[
            path
            for path in seen_files
            if path in changed_paths
            or (path in missing_files and missing_files[path] in matched_hashes)
        ],
        undated=undated_count,
    )

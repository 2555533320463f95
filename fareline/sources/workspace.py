"""Helpers for materializing, caching and broadcasting intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.errors import MissingInputError
from fareline.session import changed_setting
from fareline.sources import storage
from fareline.sources.sinks import read_output, write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
WORKSPACE_SETTING = "spark.fareline.workspace"
BROADCAST_LIMIT_SETTING = "spark.fareline.broadcastLimitBytes"
SKETCH_GROUPS_SETTING = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"

# Covers every zone and time bin, or ten years of daily groups, while using little task memory.
SKETCH_GROUPS = 4096

# Compressed size on disk. Leaves ample headroom for the table to expand when it is decoded.
DEFAULT_BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, used for data that must survive executor loss.

    Only a local session may leave it unset, in which case a temporary directory is used and deleted at process exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise MissingInputError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or _get_temp_dir())
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def unique_name(label: str) -> str:
    """Return a file name that is unique across runs."""
    return f"{label}-{uuid.uuid4().hex}"


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique work directory path under the shared directory."""
    workspace = (
        spark.conf.get(WORKSPACE_SETTING, None) or f"{get_shared_dir(spark)}/fareline"
    )
    return f"{workspace}/{unique_name(label)}"


@contextmanager
def private_workspace(spark: SparkSession) -> Iterator[None]:
    """Redirect the session's work directories to a temporary directory that is deleted on exit.

    DataFrames are lazy and may still reference work directories, so run their actions inside the block.
    """
    with storage.temporary_folder(
        spark, get_shared_dir(spark)
    ) as temp_dir, changed_setting(spark, WORKSPACE_SETTING, temp_dir):
        yield


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, preserving partitioning and order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, truncating lineage and providing size statistics."""
    path = new_work_dir(rows.sparkSession, label)
    write_table(rows, path)
    return read_output(rows.sparkSession, path, rows.schema)


def materialize_sketches(aggregated_df: DataFrame, label: str) -> DataFrame:
    """Materialize per-group sketches, raising Spark's sort-based fallback threshold from its default of 128 groups."""
    with changed_setting(
        aggregated_df.sparkSession, SKETCH_GROUPS_SETTING, str(SKETCH_GROUPS)
    ):
        return materialize(aggregated_df, label)


@contextmanager
def stored_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a temporary directory that is deleted on exit."""
    spark = rows.sparkSession
    with storage.temporary_folder(spark, get_shared_dir(spark)) as temp_dir:
        write_table(rows, f"{temp_dir}/rows")
        yield read_output(spark, f"{temp_dir}/rows", rows.schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(
    lookup_df: DataFrame, bounded_by: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint to ``lookup_df`` if its size on disk is within the limit.

    Larger tables use a shuffle join, where adaptive query execution handles skewed keys.

    ``bounded_by`` is a stored table known to be at least as large, whose size is checked instead.
    For example, the zone lookup bounds a table of borough averages regardless of the trip count.
    """
    measured_df = lookup_df if bounded_by is None else bounded_by
    size_bytes = measured_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    limit_bytes = lookup_df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT_BYTES)
    )
    return F.broadcast(lookup_df) if int(size_bytes) <= int(limit_bytes) else lookup_df


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="fareline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir

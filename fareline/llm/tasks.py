"""Helpers for running NumPy kernels in Spark tasks on size-bounded slices of text."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import fareline
from fareline.llm.arrays import run_bounds
from fareline.sources import storage
from fareline.sources.workspace import get_shared_dir, unique_name

# Bytes of text per kernel call, sized so that the kernel's scratch arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19

# Spark's default limit is 64 MB, and the executor and its Python worker hold several copies of each batch.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 22

_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    package_dir = Path(fareline.__file__).parent
    if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{get_shared_dir(spark)}/{unique_name('fareline')}.zip"
    storage.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(storage.qualify_path(spark, path))
    _prepared_contexts.add(spark.sparkContext)


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of about ``SLICE_BYTES`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
    )
    for start, end in pairwise([0, *split_points.tolist(), len(texts)]):
        yield slice(start, end)


def map_texts(
    spark: SparkSession,
    kernel: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_cols: Column,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to slices of ``text`` and ``extra_cols``, giving a ``return_type`` column."""
    prepare_workers(spark)

    @F.arrow_udf(return_type)
    def apply_kernel(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(*(column[rows] for column in columns))
                for rows in iter_slices(columns[0])
            ]
        )

    return apply_kernel(text, *extra_cols)


def flat_map_texts(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each slice of ``df`` and return the output rows. ``df`` must have a ``text`` column."""
    prepare_workers(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield kernel(batch[row_slice])

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to batches of complete groups, passing the group boundaries with each batch.

    The key columns must be integers. Unlike ``applyInArrow``, this has low overhead for many small groups.
    """
    prepare_workers(df.sparkSession)

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_group = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*last_group, batch])
            bounds = run_bounds(*(batch[key].to_numpy() for key in keys))
            last_group = [batch[bounds[-2] :]]
            if len(bounds) > 2:
                yield kernel(batch[: bounds[-2]], bounds[:-1])
        for batch in last_group:
            yield kernel(batch, np.array([0, len(batch)]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_groups, schema)
    )

"""Helpers for file metadata and marker files on any file system Spark is configured for."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from fareline.errors import InvalidInputError, MissingInputError

FINISHED_MARKER = "_SUCCESS"
WITHDRAWN_MARKER = "_WITHDRAWN"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the values of a table's ``column=value`` partition directories as sorted strings."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in children(spark, path)
        if name.startswith(prefix)
    ]


def first_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the first data file under ``pattern``, if any, without listing the remaining files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    for match in fs.globStatus(hadoop_path) or []:
        files = fs.listFiles(match.getPath(), True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
    return None


def require_inputs_exist(spark: SparkSession, *patterns: str) -> None:
    """Raise ``MissingInputError`` listing any missing inputs. Inputs may be glob patterns such as ``*.csv``."""
    resolved = {
        pattern: _get_filesystem_and_path(spark, pattern) for pattern in patterns
    }
    missing = [
        pattern
        for pattern, (fs, hadoop_path) in resolved.items()
        if not fs.globStatus(hadoop_path)
    ]
    if missing:
        raise MissingInputError(f"Missing input: {', '.join(missing)}")


def require_no_overlap(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise ``InvalidInputError`` if overwriting ``output_path`` would delete an input."""
    output_prefix = f"{qualify_path(spark, output_path)}/"
    overlapping = [
        path
        for path in input_paths
        if f"{qualify_path(spark, path)}/".startswith(output_prefix)
    ]
    if overlapping:
        raise InvalidInputError(
            f"The output {output_path} would replace the input {', '.join(overlapping)}"
        )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the output at ``path`` was fully written and has not been invalidated since."""
    return exists(spark, f"{path}/{FINISHED_MARKER}") and not exists(
        spark, f"{path}/{WITHDRAWN_MARKER}"
    )


def mark_incomplete(spark: SparkSession, path: str) -> None:
    """Mark a stale output as incomplete until it is overwritten, without deleting its files."""
    if is_complete(spark, path):
        write_bytes(spark, f"{path}/{WITHDRAWN_MARKER}", b"")


def require_complete(spark: SparkSession, path: str) -> None:
    """Raise ``MissingInputError`` if an upstream job's output is missing or incomplete."""
    require_inputs_exist(spark, path)
    if not is_complete(spark, path):
        raise MissingInputError(
            f"Unfinished input: {path}; run the job that writes it again"
        )


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write the success marker for an output that consists of several writes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{path}/{FINISHED_MARKER}")
    fs.create(hadoop_path, True).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file written by this run to its final path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_metadata(spark: SparkSession, path: str, metadata: dict[str, Any]) -> None:
    """Write metadata, such as settings or job progress, to a JSON file."""
    write_bytes(spark, path, json.dumps(metadata).encode())


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a file written by ``write_metadata``. Return an empty dict if it is missing or truncated."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique temporary directory under ``parent``. Only that directory is deleted on exit."""
    temp_dir = f"{parent}/fareline-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every cluster node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

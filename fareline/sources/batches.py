"""Incremental table updates in monthly batches, with support for late-arriving files."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.errors import InvalidInputError
from fareline.sources import storage
from fareline.sources.deliveries import BATCH_COLUMN, Delivery, FileFingerprint
from fareline.sources.schemas import DATE, TRIPS_SCHEMA, schema
from fareline.sources.sinks import write_table
from fareline.sources.tables import literal_table, read_partitions


class Batch(NamedTuple):
    """One arrival-month partition of a delivery."""

    month: date
    delivery: int

    @property
    def folder(self) -> str:
        """The staging directory, relative to the table root."""
        return f"deliveries/{self.delivery}/{BATCH_COLUMN}={self.month}"


class MonthlyBatches:
    """Manage a table's staged deliveries and commit log.

    Each delivery is staged in a single scan and partitioned into one batch per arrival month. A late-arriving file
    creates an additional batch for an already applied month. Deliveries and commits are numbered, write only to their
    own directory, and become visible once their manifest is written, so a failure leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root
        self._deliveries, self.commits = self._read_notes(
            "deliveries"
        ), self._read_notes("commits")

    @property
    def seen_files(self) -> dict[str, FileFingerprint]:
        """Fingerprints of ingested source files that have not been superseded, keyed by path."""
        fingerprints = {}
        for manifest in self._deliveries:
            for path in manifest["superseded"]:
                del fingerprints[path]
            fingerprints |= {
                path: FileFingerprint(*values)
                for path, values in manifest["files"].items()
            }
        return fingerprints

    @property
    def staged(self) -> list[Batch]:
        """All staged batches, oldest month first."""
        keys = (
            (month, index)
            for index, manifest in enumerate(self._deliveries)
            for month in manifest["months"]
        )
        return sorted(
            Batch(date.fromisoformat(month), delivery_id) for month, delivery_id in keys
        )

    @property
    def state(self) -> dict[str, Any]:
        """The table state recorded by the latest commit."""
        return self.commits[-1] if self.commits else {}

    def stage(self, delivery: Delivery, df: DataFrame) -> None:
        """Stage the rows derived from a delivery and quarantine its trips that have no arrival time."""
        folder = f"{self._root}/deliveries/{len(self._deliveries)}"
        write_table(df, folder, [BATCH_COLUMN])
        if delivery.undated:
            write_table(
                delivery.raw.filter(F.col("received_at").isNull()),
                f"{folder}/quarantined",
            )
        months = storage.list_partition_values(self._spark, folder, BATCH_COLUMN)
        manifest = {
            "months": months,
            "files": delivery.files,
            "superseded": delivery.superseded,
            "undated": delivery.undated,
        }
        storage.write_metadata(self._spark, f"{folder}.json", manifest)
        self._deliveries.append(manifest)

    def quarantined(self) -> DataFrame:
        """Read the quarantined trips, which have no arrival time and so belong to no batch."""
        delivery_ids = [
            index
            for index, manifest in enumerate(self._deliveries)
            if manifest["undated"]
        ]
        return self.read(
            [f"deliveries/{delivery_id}/quarantined" for delivery_id in delivery_ids],
            TRIPS_SCHEMA,
        )

    def due(self, before: date | None = None) -> list[Batch]:
        """Return pending batches in order. If ``before`` is given, exclude its month and all later months."""
        applied = {commit["batch"] for commit in self.commits}
        cutoff = before.replace(day=1) if before else date.max
        return [
            batch
            for batch in self.staged
            if batch.month < cutoff and batch.folder not in applied
        ]

    def is_next(self, batch: Batch) -> bool:
        """Return whether ``batch`` is pending; raise ``InvalidInputError`` if an older one must be applied first."""
        pending = self.due()
        if batch in pending[1:]:
            raise InvalidInputError(
                f"The batch of {batch.month} is not the next one due"
            )
        return batch in pending

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` for the next commit and return its directory relative to the table root."""
        folder = f"commits/{len(self.commits)}/{name}"
        write_table(df, f"{self._root}/{folder}", partition_by)
        return folder

    def commit(self, batch: Batch | None, **changes: Any) -> None:
        """Atomically update the table state and mark ``batch`` as applied."""
        manifest = self.state | changes | {"batch": batch and batch.folder}
        storage.write_metadata(
            self._spark, f"{self._root}/commits/{len(self.commits)}.json", manifest
        )
        self.commits.append(manifest)

    def files_in(self, folder: str) -> list[str]:
        """List the Parquet files in ``folder`` as paths relative to the table root."""
        names = storage.children(self._spark, f"{self._root}/{folder}")
        return [f"{folder}/{name}" for name in names if name.endswith(".parquet")]

    def read(self, paths: Iterable[str], columns: StructType) -> DataFrame:
        """Read files or directories relative to the table root, adding each row's source path as ``file``."""
        full_paths = [f"{self._root}/{path}" for path in paths]
        if not full_paths:
            return literal_table(self._spark, [], columns).withColumn("file", F.lit(""))
        return (
            self._spark.read.schema(columns)
            .parquet(*full_paths, recursiveFileLookup=True)
            .withColumn("file", _relative_file_path())
        )

    def read_staged(self, batches: Sequence[Batch], columns: StructType) -> DataFrame:
        """Read one or more staged batches, adding ``file``, ``month`` and ``delivery`` columns."""

        def read_delivery(delivery_id: int) -> DataFrame:
            base_path = f"{self._root}/deliveries/{delivery_id}"
            staged_schema = schema(columns, **{BATCH_COLUMN: DATE})
            partition_paths = [
                f"{self._root}/{batch.folder}"
                for batch in batches
                if batch.delivery == delivery_id
            ]
            df = read_partitions(self._spark, base_path, partition_paths, staged_schema)
            return df.select(
                *columns.names,
                _relative_file_path(),
                F.col(BATCH_COLUMN),
                F.lit(delivery_id),
            )

        delivery_dfs = map(read_delivery, sorted({batch.delivery for batch in batches}))
        return reduce(DataFrame.union, delivery_dfs).toDF(
            *columns.names, "file", *Batch._fields
        )

    def _read_notes(self, folder: str) -> list[dict[str, Any]]:
        manifests = []
        while manifest := storage.read_metadata(
            self._spark, f"{self._root}/{folder}/{len(manifests)}.json"
        ):
            manifests.append(manifest)
        return manifests


def _relative_file_path() -> Column:
    return F.substring_index("_metadata.file_path", "/", -4)

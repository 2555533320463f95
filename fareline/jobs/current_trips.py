"""Incremental upserts into the current trips table, handling duplicates, late-arriving rows, corrections and voids."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fareline.operators.trips import pickup_time, filter_valid_trips
from fareline.sources.batches import Batch, MonthlyBatches
from fareline.sources.deliveries import BATCH_COLUMN, Delivery, find_delivery
from fareline.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    STRING,
    WALL_CLOCK,
    schema,
)
from fareline.sources.tables import literal_table
from fareline.sources.workspace import broadcast_if_small, materialize

# Column order matters: the columns after trip_id are the sort keys used to pick the latest version of a trip.
VERSIONS = schema(
    trip_id=BIGINT,
    received_at=WALL_CLOCK,
    total_amount=DOUBLE,
    fare_amount=DOUBLE,
    trip_distance=DOUBLE,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    parsed_datetime=WALL_CLOCK,
)
DELETIONS = schema(trip_id=BIGINT, deleted_from=STRING)
TURNS = schema(month=DATE, delivery=INT, turn=INT, highest_before=BIGINT)

# When ids arrive out of order, nearly every row in a batch can be a duplicate candidate. Above this threshold, ids are
# first checked against the existing ones on the executors, so that only actual duplicates are broadcast.
FEW_SUSPECTS = 50_000


class CurrentTrips:
    """Merge-on-read table that exposes the latest version of each trip, if that version is valid.

    The table is a manifest of data files. Each batch adds its own, plus delete files that mark superseded versions
    and are applied at read time. ``compact`` applies the deletes to the affected data files. Voided trips are retained
    as tombstones, so that a late-arriving older version cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.batches = MonthlyBatches(spark, path)

    def stage(self, delivery: Delivery) -> None:
        """Stage one batch per month of a delivery, deduplicated to the latest version of each trip.

        Spark also applies the limit of one row per id before the shuffle, so heavily duplicated ids do not cause skew.
        """
        versions = delivery.trips.withColumn(
            "parsed_datetime", pickup_time(delivery.raw)
        )
        ranked = versions.select(
            BATCH_COLUMN, *VERSIONS.names, _version_rank([BATCH_COLUMN, "trip_id"])
        )
        self.batches.stage(delivery, ranked.filter(F.col("age") == 1).drop("age"))

    def merge(self, *batches: Batch) -> None:
        """Insert, update or delete trips by id from staged batches. This operation is idempotent.

        Each batch is committed separately, oldest first. Superseded versions are looked up for all batches together,
        so the table is searched once regardless of how many months are pending.
        """
        pending = [batch for batch in self.batches.due() if batch in batches]
        if not pending:
            return
        incoming = self.batches.read_staged(pending, VERSIONS)
        max_ids = self._highest_ids(pending, incoming)
        deletion_paths = self._write_deletions(pending, incoming, max_ids[:-1])
        for batch, max_id in zip(pending, max_ids[1:], strict=True):
            if self.batches.is_next(batch):
                files = self.batches.state.get("files", []) + self.batches.files_in(
                    batch.folder
                )
                deletions = self.batches.state.get(
                    "deletions", []
                ) + deletion_paths.get(batch, [])
                self.batches.commit(
                    batch, files=files, deletions=deletions, highest_id=max_id
                )

    def compact(self) -> None:
        """Rewrite the files that contain deleted versions, so that reading the table is a plain scan again."""
        if not self.batches.state.get("deletions"):
            return
        affected_files = {
            row.file for row in self._deleted().select("file").distinct().collect()
        }
        rewritten_files = self.batches.files_in(
            self.batches.write(self._versions_in(sorted(affected_files)), "trips")
        )
        unchanged_files = [
            file for file in self.batches.state["files"] if file not in affected_files
        ]
        self.batches.commit(None, files=unchanged_files + rewritten_files, deletions=[])

    def read(self) -> DataFrame:
        """Return the valid trips as of the last committed batch."""
        return filter_valid_trips(
            self._versions_in(self.batches.state.get("files", []))
        )

    def _highest_ids(
        self, pending: list[Batch], incoming: DataFrame
    ) -> list[int | None]:
        """Return the table's current maximum trip id, followed by the running maximum after each batch."""
        max_id_rows = incoming.groupBy(*Batch._fields).agg(F.max("trip_id")).collect()
        max_id_by_batch = {
            Batch(month, delivery): trip_id for month, delivery, trip_id in max_id_rows
        }
        max_ids = [self.batches.state.get("highest_id")]
        for batch in pending:
            max_ids.append(
                max({max_ids[-1], max_id_by_batch.get(batch)} - {None}, default=None)
            )
        return max_ids

    def _write_deletions(
        self,
        pending: list[Batch],
        incoming: DataFrame,
        highest_before: list[int | None],
    ) -> dict[Batch, list[str]]:
        """Write delete files for the versions superseded as batches are applied in order; return the paths by batch."""
        if highest_before[-1] is None:
            return {}
        batch_order = [
            (str(batch.month), batch.delivery, i, highest_before[i])
            for i, batch in enumerate(pending)
        ]
        incoming = incoming.join(
            F.broadcast(literal_table(incoming.sparkSession, batch_order, TURNS)),
            list(Batch._fields),
        )
        existing = self.batches.read(
            self.batches.state.get("files", []), VERSIONS
        ).withColumn("turn", F.lit(-1))
        versions = existing.unionByName(incoming.select(*existing.columns))

        # Ids are mostly assigned in increasing order, so few in a batch are low enough to exist already.
        # The literal upper bound across all batches lets Parquet skip pages.
        is_candidate = (F.col("trip_id") <= F.col("highest_before")) & (
            F.col("trip_id") <= highest_before[-1]
        )
        candidate_ids = materialize(
            incoming.filter(is_candidate).select("trip_id", "turn"), "suspects"
        )
        candidate_counts = [
            count for _, count in candidate_ids.groupBy("turn").count().collect()
        ]
        if not candidate_counts:
            return {}
        if max(candidate_counts) > FEW_SUSPECTS:
            duplicate_ids = (
                versions.groupBy("trip_id").count().filter(F.col("count") > 1)
            )
            candidate_ids = materialize(duplicate_ids.select("trip_id"), "resent-ids")
        candidates = versions.join(
            broadcast_if_small(candidate_ids), "trip_id", "left_semi"
        )
        # Ranking sorts by id and writing sorts by batch index (turn); materialize between them so no task holds both.
        deletions_dir = self.batches.write(
            materialize(_find_superseded_versions(candidates), "losers"),
            "deletions",
            ["turn"],
        )
        partition_paths = {
            batch: f"{deletions_dir}/turn={i}" for i, batch in enumerate(pending)
        }
        return {
            batch: [path]
            for batch, path in partition_paths.items()
            if self.batches.files_in(path)
        }

    def _versions_in(self, files: list[str]) -> DataFrame:
        versions = self.batches.read(files, VERSIONS)
        if self.batches.state.get("deletions"):
            versions = versions.join(
                broadcast_if_small(self._deleted()), ["trip_id", "file"], "left_anti"
            )
        return versions.select(*VERSIONS.names)

    def _deleted(self) -> DataFrame:
        deletions = self.batches.read(self.batches.state["deletions"], DELETIONS)
        return deletions.select("trip_id", F.col("deleted_from").alias("file"))


def upsert_trips(
    spark: SparkSession, trips_path: str, output_path: str, before: date | None = None
) -> DataFrame:
    """Upsert new source files into the current trips table in monthly batches and return the table."""
    table = CurrentTrips(spark, output_path)
    if delivery := find_delivery(spark, trips_path, table.batches.seen_files):
        table.stage(delivery)
    table.merge(*table.batches.due(before))
    table.compact()
    return table.read()


def _find_superseded_versions(candidates: DataFrame) -> DataFrame:
    """Return each superseded version with the first batch index (``turn``) at which it and a newer version both exist.

    Committed versions have a negative index. Those superseded by another committed version are excluded, since an
    earlier delete file already covers them.
    """
    newer_versions_window = _latest_first_window(["trip_id"], "file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    superseded_in_batch = F.greatest(
        "turn", F.min("turn").over(newer_versions_window)
    ).alias("loses_in")
    ranked = candidates.select(
        "trip_id", "file", superseded_in_batch, _version_rank(["trip_id"], "file")
    )
    return (
        ranked.filter((F.col("age") > 1) & (F.col("loses_in") >= 0))
        .drop("age")
        .toDF(*DELETIONS.names, "turn")
    )


def _version_rank(partition_cols: list[str], *tiebreaker_cols: str) -> Column:
    """Rank versions from 1, most recently received first. Break ties by descending column values, nulls last."""
    return (
        F.row_number()
        .over(_latest_first_window(partition_cols, *tiebreaker_cols))
        .alias("age")
    )


def _latest_first_window(
    partition_cols: list[str], *tiebreaker_cols: str
) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(
        *map(F.desc, VERSIONS.names[1:]), *tiebreaker_cols
    )

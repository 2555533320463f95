"""A persistent log of streamed rows, for jobs that need to read earlier micro-batches."""

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareline.errors import MissingInputError
from fareline.sources import storage
from fareline.sources.schemas import INT, STRING, schema
from fareline.sources.sinks import overwrite_partitions
from fareline.sources.tables import literal_table, read_partitions

_ALL_DATES = "all"


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect the distinct ``join_date`` values. The result size is bounded by the date range, not the row count."""
    return df.agg(F.collect_set("join_date")).first()[0]


@dataclass(frozen=True)
class ArrivalLog:
    """A log of rows with a ``join_date``, partitioned as ``day=<date>/level=<k>`` and compacted on append.

    A date's levels correspond to the bits of its append count: each append writes to the lowest free level and
    merges in all lower levels. Reading a date after a thousand appends therefore opens at most ten directories,
    and none for other dates. Only free levels are written, and an append is committed by writing the counts to a
    metadata file, so a replayed batch sees the same log state as its first attempt.

    Small logs can disable ``by_date`` to store all dates together. ``combine`` reduces the rows written to a level.
    """

    spark: SparkSession
    root: str
    columns: StructType
    by_date: bool = True
    combine: Callable[[DataFrame], DataFrame] | None = None

    def append(self, df: DataFrame, batch_id: int, dates: Collection[date]) -> None:
        """Append a batch containing exactly the given dates. Must be called for every batch, even an empty one."""
        append_counts, days = self._appends_before(batch_id), self._days(dates)
        free_levels = {
            day: _lowest_free_level(append_counts.get(day, 0)) for day in days
        }
        if days:
            existing_df = self._read(
                (day, level)
                for day, free in free_levels.items()
                for level in range(free)
            )
            merged_df = df.select(*self.columns.names).union(existing_df)
            merged_df = self.combine(merged_df) if self.combine else merged_df
            day = (
                F.col("join_date").cast("string") if self.by_date else F.lit(_ALL_DATES)
            )
            levels_df = F.broadcast(
                literal_table(
                    df.sparkSession, free_levels.items(), schema(day=STRING, level=INT)
                )
            )
            partitioned_df = (
                merged_df.withColumn("day", day)
                .join(levels_df, "day")
                .hint("rebalance", "day")
            )
            overwrite_partitions(partitioned_df, self.root, ["day", "level"])
        append_counts |= {day: append_counts.get(day, 0) + 1 for day in days}
        storage.write_metadata(
            self.spark,
            self._note_path(batch_id),
            {"batch": batch_id, "appends": append_counts},
        )

    def before(self, batch_id: int, dates: Collection[date]) -> DataFrame:
        """Return the rows logged for ``dates`` before ``batch_id``. Includes other dates if ``by_date`` is false."""
        return self._live_rows(self._appends_before(batch_id), self._days(dates))

    def everything(self) -> DataFrame:
        """Return all rows as of the last committed append."""
        commits = [
            storage.read_metadata(self.spark, self._note_path(batch_id))
            for batch_id in (0, 1)
        ]
        append_counts = max(commits, key=lambda commit: commit.get("batch", -1)).get(
            "appends", {}
        )
        return self._live_rows(append_counts, append_counts)

    def _days(self, dates: Collection[date]) -> set[str]:
        return {day.isoformat() if self.by_date else _ALL_DATES for day in dates}

    def _note_path(self, batch_id: int) -> str:
        return f"{self.root}/_appends-{batch_id % 2}.json"

    def _appends_before(self, batch_id: int) -> dict[str, int]:
        if batch_id == 0:
            return {}
        commit = storage.read_metadata(self.spark, self._note_path(batch_id - 1))
        if commit.get("batch") != batch_id - 1:
            raise MissingInputError(
                f"The log {self.root} lacks batch {batch_id - 1}; start the stream on a new output"
            )
        return commit["appends"]

    def _live_rows(
        self, append_counts: dict[str, int], days: Iterable[str]
    ) -> DataFrame:
        counts = {day: append_counts.get(day, 0) for day in days}
        return self._read(
            (day, level)
            for day, count in counts.items()
            for level in _occupied_levels(count)
        )

    def _read(self, partitions: Iterable[tuple[str, int]]) -> DataFrame:
        paths = [f"{self.root}/day={day}/level={level}" for day, level in partitions]
        return read_partitions(self.spark, self.root, paths, self.columns)


def _lowest_free_level(append_count: int) -> int:
    return (~append_count & append_count + 1).bit_length() - 1


def _occupied_levels(append_count: int) -> list[int]:
    return [
        level for level in range(append_count.bit_length()) if append_count >> level & 1
    ]

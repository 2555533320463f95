"""Deterministic partitioning of training rows, based only on their values.

Random forest sampling is seeded by partition and row position. Partitioning and sorting by value ensures that
the same rows produce the same forest, regardless of file layout or cluster size.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Tree training makes one pass per level. Tiny tasks are dominated by overhead, and huge ones do not fit in
# memory, because MLlib stores every example densely, including the zeros of one-hot encoded zones.
MIN_EXAMPLES_PER_TASK = 5_000
MAX_BYTES_PER_TASK = 128 * 1024 * 1024
BYTES_PER_EXAMPLE, BYTES_PER_FEATURE = 200, 4
TASK_MULTIPLE = 8

NUM_HASH_BUCKETS = 1024

# The sort key uses 23 bits for the first column, in thousandths, and 10 bits for each of the next four.
_KEY_STEPS = 1000
_KEY_CEILING = 8000
_KEY_DIGITS = 4
_KEY_BASE = 1024


@dataclass(frozen=True)
class Census:
    """Row counts per hash bucket, and the total weight of all rows."""

    rows_by_slot: dict[int, int]
    weight: int

    @classmethod
    def of(cls, df: DataFrame) -> "Census":
        """Compute bucket statistics for a DataFrame with a ``weight`` column."""
        bucket_stats = (
            df.groupBy(_hash_bucket(df)).agg(F.count("*"), F.sum("weight")).collect()
        )
        return cls(
            {bucket: count for bucket, count, _ in bucket_stats},
            sum(weight for _, _, weight in bucket_stats),
        )

    @classmethod
    def before_each(
        cls, df: DataFrame, cutoffs: Sequence[date]
    ) -> dict[date, "Census"]:
        """Compute bucket statistics for the rows before each cutoff in one pass, excluding ``date`` from the hash."""
        daily_stats_df = df.groupBy("date", _hash_bucket(df.drop("date"))).agg(
            F.count("*"), F.sum("weight")
        )
        remaining = sorted(daily_stats_df.dropna(subset="date").collect(), reverse=True)
        counts = Counter()
        total_weight = 0
        stats_by_cutoff = {}
        for cutoff in sorted(cutoffs):
            while remaining and remaining[-1].date < cutoff:
                _, bucket, count, weight = remaining.pop()
                counts[bucket] += count
                total_weight += weight
            stats_by_cutoff[cutoff] = cls(dict(counts), total_weight)
        return stats_by_cutoff

    @property
    def rows(self) -> int:
        """The total row count."""
        return sum(self.rows_by_slot.values())

    def floods(self, num_features: int) -> list[int]:
        """Return the hash buckets that are skewed by duplicate rows."""
        skew_threshold = 2 * self.rows / NUM_HASH_BUCKETS + max(
            self.rows / task_count(self.rows, num_features) / 2, MIN_EXAMPLES_PER_TASK
        )
        return [
            bucket
            for bucket, count in self.rows_by_slot.items()
            if count > skew_threshold
        ]

    def place(self, df: DataFrame, num_features: int) -> DataFrame:
        """Hash-partition the counted rows in one shuffle and sort within partitions, preserving duplicates.

        Heavily duplicated rows would all go to one partition, and show up as a skewed bucket. Rows in such buckets
        are aggregated to counts, salted into equal shares, and exploded back into rows after the shuffle.
        """
        tasks = task_count(self.rows, num_features)
        skewed_buckets = self.floods(num_features)
        if not skewed_buckets:
            return _sort_within_partitions(df.repartition(tasks, *df.columns), df)

        skewed_counts_df = (
            df.filter(_hash_bucket(df).isin(skewed_buckets))
            .groupBy(*df.columns)
            .count()
        )
        salted_df = skewed_counts_df.withColumn(
            "share",
            F.explode(F.sequence(F.lit(0), F.least("count", F.lit(8 * tasks)) - 1)),
        )
        salted_df = salted_df.withColumn(
            "count", F.ceil((F.col("count") - F.col("share")) / (8 * tasks))
        )
        unskewed_df = df.filter(~_hash_bucket(df).isin(skewed_buckets)).withColumns(
            {"count": F.lit(1), "share": F.lit(0)}
        )
        partitioned_df = unskewed_df.unionByName(salted_df).repartition(
            tasks, *df.columns, "share"
        )
        sorted_df = _sort_within_partitions(partitioned_df, df)
        return sorted_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "count"))
        ).select(*df.columns)


def sort_globally(df: DataFrame, tasks: int) -> DataFrame:
    """Sort across partitions by every column except ``date``, and add the ``hash`` that ``Census.place`` partitions by.

    Counting the hashes then gives the partition and position that a row would have within any subset of the rows.
    """
    values_df = df.drop("date")
    partitioned_df = df.repartitionByRange(tasks, *values_df.columns)
    return _sort_within_partitions(partitioned_df, values_df).withColumn(
        "hash", F.hash(*values_df.columns)
    )


def task_count(num_examples: int, num_features: int) -> int:
    """Return the number of tasks, rounded up to a multiple of ``TASK_MULTIPLE`` unless there are too few examples."""
    min_tasks = (
        num_examples
        * (BYTES_PER_EXAMPLE + BYTES_PER_FEATURE * num_features)
        / MAX_BYTES_PER_TASK
    )
    rounded_tasks = TASK_MULTIPLE * math.ceil(min_tasks / TASK_MULTIPLE)
    return max(
        1,
        math.ceil(min_tasks),
        min(rounded_tasks, num_examples // MIN_EXAMPLES_PER_TASK),
    )


def sort_key(df: DataFrame) -> Column:
    """Build an integer key that is non-decreasing over rows sorted by all columns. The first column must be numeric.

    Spark's sort prefix covers only the first column, so it fetches both rows on every tie, and distances tie often.
    This key also encodes the small integer columns that follow. Values that do not fit the key only cause ties.
    """
    first_field, *other_fields = df.schema
    integral_fields = list(
        takewhile(
            lambda field: isinstance(field.dataType, IntegralType),
            other_fields[:_KEY_DIGITS],
        )
    )
    key, span = F.lit(0), 1
    for value in (
        F.col(field.name).cast("bigint") for field in reversed(integral_fields)
    ):
        clamped_key = F.when(value > 0, _KEY_BASE * span - 1).otherwise(0)
        key = F.when(value.between(0, _KEY_BASE - 1), value * span + key).otherwise(
            clamped_key
        )
        span = _KEY_BASE * span
    value = F.col(first_field.name).cast("double")
    quantized = F.rint(
        F.least(F.greatest(value, F.lit(0)), F.lit(_KEY_CEILING)) * _KEY_STEPS
    )
    tiebreaker = (
        F.when(value == quantized / _KEY_STEPS, key)
        .when(value > quantized / _KEY_STEPS, span - 1)
        .otherwise(0)
    )
    return quantized.cast("bigint") * span + tiebreaker


def _sort_within_partitions(
    partitioned_df: DataFrame, sort_columns_df: DataFrame
) -> DataFrame:
    return (
        partitioned_df.withColumn("sort_key", sort_key(sort_columns_df))
        .sortWithinPartitions("sort_key", *sort_columns_df.columns)
        .drop("sort_key")
    )


def _hash_bucket(df: DataFrame) -> Column:
    return F.pmod(F.xxhash64(*df.columns), F.lit(NUM_HASH_BUCKETS))

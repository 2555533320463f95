"""Sampling and train/test splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.errors import InvalidInputError
from fareline.sources.workspace import materialize

SEED = 42
TRAIN, TEST = "train", "test"
TRAIN_PERCENT = 80
FOLDS = 2

# A power of two, so that slice boundaries are exact in floating point.
SLICES_PER_PASS = 4096
LARGEST_SORTED_SLICE = 50_000


def trip_bucket() -> Column:
    """Hash the trip id to a deterministic bucket from 0 to 99: the first 32 bits of its MD5 mod 100."""
    hash_prefix = F.conv(
        F.substring(F.md5(F.col("trip_id").cast("string")), 1, 8), 16, 10
    )
    return (hash_prefix.cast("bigint") % 100).cast("int")


def with_stable_split(rows: DataFrame) -> DataFrame:
    """Add ``bucket``, ``split`` and, for training rows, the validation ``fold``.

    Rows with the same trip id get the same split, regardless of the cluster or the other rows.
    """
    is_train = F.col("bucket") < TRAIN_PERCENT
    return rows.withColumn("bucket", trip_bucket()).withColumns(
        {
            "split": F.when(is_train, TRAIN).otherwise(TEST),
            "fold": F.when(is_train, F.col("bucket") % FOLDS),
        }
    )


def with_random_split(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Randomly assign ``split`` and ``fold`` per row; reproducible for a given seed and file layout."""
    is_train = F.col("draw") < TRAIN_PERCENT
    randomized = rows.withColumn("draw", (F.rand(seed) * 100).cast("int"))
    return randomized.withColumns(
        {
            "split": F.when(is_train, TRAIN).otherwise(TEST),
            "fold": F.when(is_train, F.col("draw") % FOLDS),
        }
    ).drop("draw")


def training_side(rows: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return rows.filter(F.col("split") == TRAIN)


def held_out_side(rows: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return rows.filter(F.col("split") == TEST)


def exact_sample(rows: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Sample exactly ``floor(fraction * n)`` of the n rows, uniformly and without replacement.

    Each row gets a random key and the lowest keys are selected. To avoid a global sort, histograms
    of the keys narrow the cutoff range by a factor of 4096 per pass, and only the slice containing
    the cutoff is sorted. The keys are materialized first, so task retries cannot change them.
    """
    if not 0 <= fraction <= 1:
        raise InvalidInputError(
            f"The fraction must lie between 0 and 1, not {fraction}"
        )
    randomized = materialize(rows.withColumn("draw", F.rand(seed)), "sample-draws")
    random_key = F.col("draw")
    start = 0.0
    width = 1.0
    slice_rows = randomized.count()
    remaining = int(slice_rows * fraction)
    candidates = randomized
    while slice_rows > LARGEST_SORTED_SLICE:
        width /= SLICES_PER_PASS
        histogram = candidates.groupBy(F.floor(random_key / width)).count().collect()
        for slice_index, slice_rows in sorted(histogram):
            start = slice_index * width
            if slice_rows >= remaining:
                break
            remaining -= slice_rows
        candidates = randomized.filter(
            (random_key >= start) & (random_key < start + width)
        )
    return (
        randomized.filter(random_key < start)
        .unionByName(candidates.orderBy("draw").limit(remaining))
        .drop("draw")
    )

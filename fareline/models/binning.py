"""Find candidate split thresholds for trees and store the training examples as compact binned blocks."""

import math
from collections.abc import Callable
from functools import partial
from operator import itemgetter

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from fareline.errors import InvalidInputError
from fareline.models import histograms
from fareline.models.histograms import Bins

# As in MLlib, thresholds are quantiles of a sample of about this many rows. The trees still train on all rows.
THRESHOLD_SAMPLE_ROWS = 10_000

# A binned example takes about 25 bytes.
MAX_EXAMPLES_PER_TASK = 2_000_000
TASK_MULTIPLE = 12

# A pass for one boosted tree is so short that smaller tasks would be mostly overhead.
FEWEST_CELLS_PER_TASK = 500_000


def bin_examples(
    spark: SparkSession,
    partitions: RDD,
    zones: int,
    most: int,
    seed: int,
    as_cells: bool = False,
    pruned_partitions: RDD | None = None,
) -> tuple[Bins, RDD]:
    """Return the bins MLlib would find, up to ``most`` per numeric feature, and all examples as binned blocks.

    ``partitions`` comes from ``histograms.read_part``. The assignment of blocks to tasks depends only on the examples.
    With ``as_cells``, examples with identical bins are aggregated into one cell. Pass ``pruned_partitions``, the same
    partitions without their columns, if they are cheaper to count.
    """

    def fetch_rows(positions: np.ndarray, longest: int) -> RDD:
        return partitions.map(
            partial(histograms.pick, positions=positions, longest=longest)
        )

    partition_stats = (
        (pruned_partitions or partitions)
        .map(lambda part: (part[0], len(part[1]), int(part[1].sum())))
        .collect()
    )
    bins = _find_bins(spark, partition_stats, fetch_rows, zones, most, seed)
    row_counts = [count for _, count, _ in partition_stats]
    if as_cells:
        return bins, _aggregate_cells(partitions, bins, sum(row_counts))
    blocks = partitions.flatMap(
        partial(histograms.cut_into_blocks, bins=bins, longest=max(row_counts))
    )
    return bins, _repartition_blocks(
        blocks, _task_count(sum(row_counts), histograms.BLOCK_ROWS)
    )


def bin_with_virtual_partitions(
    spark: SparkSession,
    partitions: RDD,
    hash_partitions: RDD,
    tasks: int,
    most: int,
    seed: int,
) -> tuple[Bins, RDD]:
    """Return the bins and cells that ``bin_examples`` would produce for rows without zones in ``tasks`` partitions.

    ``partitions`` comes from ``placement.sort_globally``, whose hash is the last column. ``hash_partitions`` has
    only that column.
    """
    task_segments = hash_partitions.flatMap(
        partial(histograms.task_shares, tasks=tasks)
    )
    task_segments = task_segments.groupByKey(
        math.ceil(tasks / TASK_MULTIPLE), int
    ).mapValues(list)

    def fetch_rows(positions: np.ndarray, longest: int) -> RDD:
        row_locations = np.hstack(
            task_segments.map(
                partial(histograms.trace, positions=positions, longest=longest)
            ).collect()
        )
        return partitions.map(
            partial(histograms.pick_traced, traced=row_locations, tasks=tasks)
        )

    partition_stats = task_segments.map(
        lambda kv: (kv[0], *np.sum(kv[1], axis=0)[2:].tolist())
    ).collect()
    bins = _find_bins(spark, partition_stats, fetch_rows, 0, most, seed)
    return bins, _aggregate_cells(
        partitions.map(lambda part: (*part[:2], part[2][:-1])),
        bins,
        sum(count for _, count, _ in partition_stats),
    )


def _find_bins(
    spark: SparkSession,
    partition_stats: list[tuple],
    fetch_rows: Callable,
    zones: int,
    most: int,
    seed: int,
) -> Bins:
    """Compute the bins from a sample of rows.

    ``partition_stats`` holds each partition's index, row count and weight. ``fetch_rows`` fetches rows by position.
    """
    if not partition_stats:
        raise InvalidInputError("There are no rows to train on")
    (last_partition, longest, _), (_, num_rows, total_weight) = (
        np.max(partition_stats, axis=0).tolist(),
        np.sum(partition_stats, axis=0).tolist(),
    )
    fraction = min(1.0, max(most**2, THRESHOLD_SAMPLE_ROWS) / num_rows)
    positions = _mllib_sample_indices(
        spark, last_partition + 1, longest, fraction, seed
    )
    weights, _, *inputs = np.hstack(fetch_rows(positions, longest).collect())
    sampled_zones = set(inputs.pop()) - {zones - 1} if zones else set()
    thresholds = [
        _find_split_thresholds(
            values, weights, fraction * total_weight, min(most, num_rows) - 1
        )
        for values in inputs
    ]
    return Bins.of(thresholds, zones, sampled_zones)


def _aggregate_cells(partitions: RDD, bins: Bins, num_rows: int) -> RDD:
    tasks = _task_count(num_rows, FEWEST_CELLS_PER_TASK)
    partial_cells = (
        partitions.flatMap(partial(histograms.deal_cells, bins=bins, tasks=tasks))
        .partitionBy(tasks, int)
        .values()
    )
    blocks = partial_cells.mapPartitionsWithIndex(
        partial(histograms.merge_cells, tasks=tasks)
    )
    if tasks == 1:
        return blocks
    required_tasks = _task_count(
        blocks.map(lambda block: len(block[2])).sum(), FEWEST_CELLS_PER_TASK
    )
    return (
        blocks
        if required_tasks == tasks
        else _repartition_blocks(blocks, required_tasks)
    )


def _task_count(num_examples: int, min_per_task: int) -> int:
    tasks = TASK_MULTIPLE * math.ceil(
        num_examples / MAX_EXAMPLES_PER_TASK / TASK_MULTIPLE
    )
    return min(tasks, math.ceil(num_examples / min_per_task))


def _repartition_blocks(blocks: RDD, tasks: int) -> RDD:
    repartitioned = blocks.keyBy(itemgetter(0)).partitionBy(tasks, int)
    return repartitioned.values().mapPartitions(partial(sorted, key=itemgetter(0)))


def _mllib_sample_indices(
    spark: SparkSession, num_partitions: int, longest: int, fraction: float, seed: int
) -> np.ndarray:
    """Return the row positions that MLlib samples with this seed from equal-sized partitions.

    ``DataFrame.sample`` would select different rows.
    """
    if fraction == 1:
        return np.arange(num_partitions * longest)
    positions = spark.range(
        num_partitions * longest, numPartitions=num_partitions
    )._jdf.toDF()
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled = positions.javaRDD().sample(False, fraction, sample_seed)
    return (
        DataFrame(
            spark._jsparkSession.createDataFrame(sampled, positions.schema()), spark
        )
        .toArrow()["id"]
        .to_numpy()
    )


def _find_split_thresholds(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, num_splits: int
) -> np.ndarray:
    """Return the midpoints that split a sample into bins of roughly equal weight.

    Any shortfall from ``expected_weight`` is assigned to the value zero.
    """
    values, weights = values[values != 0], weights[values != 0]
    if expected_weight - weights.sum() > 100 * np.finfo(float).eps * len(values):
        values = np.append(values, 0.0)
        weights = np.append(weights, expected_weight - weights.sum())
    distinct, positions = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) <= num_splits:
        return midpoints
    cumulative_weights = np.bincount(positions, weights).cumsum()
    thresholds = []
    target = bin_weight = expected_weight / (num_splits + 1)
    for midpoint, current_weight, next_weight in zip(
        midpoints, cumulative_weights, cumulative_weights[1:], strict=False
    ):
        if abs(current_weight - target) < abs(next_weight - target):
            thresholds.append(midpoint)
            target += bin_weight
    return np.array(thresholds)

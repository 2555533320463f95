"""Histogram kernels for level-wise regression tree training: aggregate labels by node and bin, then select splits.

A *block* is a tuple of a block ID, a matrix with one row of bin indices per input column, the labels and the weights.
The zone is a single column, so the cost per example is independent of its one-hot width. Each histogram entry is a
complex number (real part: weight, imaginary part: weighted label), so one addition updates both sums.

Rows with identical bins are indistinguishable to a tree, so boosted trees, which do not sample rows, train on one
aggregated *cell* with their total weight and mean label. A block of cells has two extra elements: the row counts and
the labels' sums of squared deviations.
"""

import math
from collections.abc import Callable, Container, Iterable, Iterator
from datetime import date
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

# Small enough for a block to fit in the CPU cache.
BLOCK_ROWS = 65_536

# Columns share a joint histogram, indexed by node and bin combination, as long as it also fits in the cache.
MOST_JOINT_SUMS = 8_192

# Relative tolerance below which differences between means or gains are treated as rounding error.
ROUNDING = 1e-11

# Lookup table from 16 random bits to a row's bootstrap count, which is Poisson distributed with mean 1.
_AT_MOST = np.cumsum([2**16 / math.e / math.factorial(k) for k in range(10)])
_TIMES = np.searchsorted(_AT_MOST, np.arange(2**16) + 0.5).astype(np.uint8)


class Bins(NamedTuple):
    """A flat bin index for all input columns: the bins between each numeric column's ``thresholds``, then one per zone.

    ``features`` maps each bin to the feature index that a split at that bin tests, or -1 if no split is allowed.
    """

    thresholds: list[np.ndarray]
    starts: np.ndarray
    features: np.ndarray
    width: int

    @classmethod
    def of(
        cls, thresholds: list[np.ndarray], zones: int, splittable_zones: Container
    ) -> "Bins":
        """Build the bins from numeric thresholds and a zone count. Only ``splittable_zones`` may be split on."""
        features = [
            feature
            for column, edges in enumerate(thresholds)
            for feature in [column] * len(edges) + [-1]
        ]
        features += [
            len(thresholds) + zone if zone in splittable_zones else -1
            for zone in range(zones)
        ]
        starts = np.cumsum([0, *(len(edges) + 1 for edges in thresholds)])
        return cls(
            thresholds, starts, np.array(features), len(thresholds) + max(zones - 1, 0)
        )

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold every bin index."""
        return np.min_scalar_type(len(self.features))


class BaggingConfig(NamedTuple):
    """Random forest settings for row sampling and per-node feature subsampling."""

    seed: int
    features_per_node: int


class Route(NamedTuple):
    """The splits that route rows from a tree's root to ``count`` target nodes.

    Each of the ``levels`` has twice as many slots as the previous one, and each slot holds its split bin, or -1. A left
    child reuses its parent's slot, and the right children follow. ``numbers`` maps each slot below them to its node.
    The targets are either all the leaves, or one child of each split in ``last``: the left one where ``is_left``.
    """

    levels: list[np.ndarray]
    numbers: np.ndarray
    count: int
    last: np.ndarray | None = None
    is_left: np.ndarray | None = None


def read_part(
    file: bytes,
    columns: list[str],
    zones: list[str],
    without_fold: int | None,
    as_single_rows: bool,
    before: date | None = None,
) -> Iterator[tuple]:
    """Read a partition's Parquet file and yield its task ID, weights and ``columns``, then indices into ``zones``."""
    zone_columns = ["pu_zone"] if zones else []
    required_columns = [
        "task",
        "weight",
        *columns,
        *zone_columns,
        *([] if without_fold is None else ["fold"]),
    ]
    required_columns += ["date"] if before else []
    table = pq.ParquetFile(pa.BufferReader(file), read_dictionary=zone_columns).read(
        required_columns, use_threads=False
    )
    if without_fold is not None:
        table = table.filter(pc.not_equal(table["fold"], without_fold))
    if before:
        table = table.filter(pc.less(table["date"], before))
    if not len(table):
        return
    zone_indices = (
        [_category_indices(table["pu_zone"], pa.array(zones))] if zones else []
    )
    weights, *values = (
        np.asarray(column, float)
        for column in (*table.select(["weight", *columns]).columns, *zone_indices)
    )
    if not all(np.isfinite(column).all() for column in (weights, *values)):
        raise ValueError(
            "Labels, weights and features must not be null, NaN or infinite"
        )
    weights = weights.astype(np.min_scalar_type(int(weights.max())))
    if as_single_rows and (weights != 1).any():
        values, weights = [column.repeat(weights) for column in values], np.ones(
            weights.sum(), np.uint8
        )
    yield table["task"][0].as_py(), weights, values


def pick(part: tuple, positions: np.ndarray, longest: int) -> np.ndarray:
    """Return a partition's weights and columns at the global ``positions``, of which each partition has ``longest``."""
    task, weights, values = part
    local_positions = positions - task * longest
    local_positions = local_positions[
        (local_positions >= 0) & (local_positions < len(weights))
    ]
    return np.array([column[local_positions] for column in (weights, *values)])


def task_shares(part: tuple, tasks: int) -> Iterator[tuple]:
    """Yield each target task's share of a partition: the partition ID, start offset, row count and total weight.

    The partition's last column must be a hash. Offsets refer to its rows ordered by target task.
    """
    part_id, weights, (*_, hashes) = part
    target_tasks = _partition_ids(hashes, tasks)
    counts = np.bincount(target_tasks)
    total_weights = np.bincount(target_tasks, weights).astype(np.int64)
    for task, share in enumerate(
        np.column_stack([counts.cumsum() - counts, counts, total_weights]).tolist()
    ):
        if counts[task]:
            yield task, (part_id, *share)


def trace(task_and_shares: tuple, positions: np.ndarray, longest: int) -> np.ndarray:
    """Return the source partition and ``task_shares`` offset of each row that ``pick`` would select from a task."""
    task, shares = task_and_shares
    part_ids, offsets, counts, _ = np.transpose(sorted(shares))
    local_positions = positions - task * longest
    ends = counts.cumsum()
    local_positions = local_positions[
        (local_positions >= 0) & (local_positions < ends[-1])
    ]
    share_indices = ends.searchsorted(local_positions, "right")
    return np.array(
        [
            part_ids[share_indices],
            local_positions + (offsets + counts - ends)[share_indices],
        ]
    )


def pick_traced(part: tuple, traced: np.ndarray, tasks: int) -> np.ndarray:
    """Return the weights and columns, excluding the hash, of the rows that ``trace`` located in this partition."""
    part_id, weights, (*values, hashes) = part
    row_indices = _partition_ids(hashes, tasks).argsort(kind="stable")[
        traced[1, traced[0] == part_id]
    ]
    return np.array([column[row_indices] for column in (weights, *values)])


def cut_into_blocks(part: tuple, bins: Bins, longest: int) -> Iterator[tuple]:
    """Split a partition, whose first column is the label, into blocks. No partition may exceed ``longest`` rows."""
    task, weights, (labels, *inputs) = part
    return _blocks(
        task * math.ceil(longest / BLOCK_ROWS),
        1,
        build_bin_matrix(inputs, bins),
        labels,
        weights,
    )


def build_bin_matrix(inputs: list[np.ndarray], bins: Bins) -> np.ndarray:
    """Build a block's bin matrix from the numeric columns and the zone indices."""
    local_bins = [
        *map(np.searchsorted, bins.thresholds, inputs),
        *inputs[len(bins.thresholds) :],
    ]
    return np.array(
        [
            (column + start).astype(bins.dtype)
            for column, start in zip(local_bins, bins.starts, strict=False)
        ]
    )


def deal_cells(part: tuple, bins: Bins, tasks: int) -> Iterator[tuple]:
    """Aggregate a partition into cells and hash-partition them, so matching cells from all partitions share a task."""
    part_id, weights, (labels, *inputs) = part
    counts = np.ones(len(labels), np.uint8)
    sq_deviations = np.zeros(len(labels))
    matrix, *columns = _merge_duplicate_cells(
        build_bin_matrix(inputs, bins), labels, weights, counts, sq_deviations
    )
    cell_keys = np.zeros(matrix.shape[1], np.int64)
    for column in matrix:
        cell_keys = cell_keys * len(bins.features) + column
    target_tasks = (_random_bits(_initial_rng_states(cell_keys), [0]) % tasks).astype(
        np.uint16
    )
    indices_by_task = np.split(
        target_tasks.argsort(kind="stable"), np.bincount(target_tasks).cumsum()[:-1]
    )
    for task, indices in enumerate(indices_by_task):
        if len(indices):
            yield task, (
                part_id,
                matrix.take(indices, axis=1),
                *(column.take(indices) for column in columns),
            )


def merge_cells(task: int, shares: Iterable[tuple], tasks: int) -> Iterator[tuple]:
    """Merge the cells that ``deal_cells`` assigned to a task and yield them as blocks."""
    if sorted_shares := sorted(shares, key=itemgetter(0)):
        _, *columns = zip(*sorted_shares, strict=True)
        yield from _blocks(
            task, tasks, *_merge_duplicate_cells(*map(np.hstack, columns))
        )


def level_sums(
    blocks: Iterable[tuple],
    routes: dict[int, Route],
    bins: Bins,
    bagging: BaggingConfig | None,
) -> dict:
    """Compute each tree's sparse node-by-bin histogram, as non-zero indices and their values.

    After its first block, a task accumulates one joint histogram per column group and marginalizes them at the end.
    """
    num_nodes = max(route.count for route in routes.values())
    bin_counts = np.diff([*bins.starts, len(bins.features)]).tolist()
    histograms = {tree: {} for tree in routes}
    for i, (block_id, matrix, labels, weights, *_) in enumerate(blocks):
        groups = group_columns(
            bin_counts[: len(matrix)], MOST_JOINT_SUMS // num_nodes if i else 0
        )
        offsets_by_group = {
            group: _joint_bin_offsets(matrix, group, bins, bin_counts, num_nodes)
            for group in groups
        }
        rng_states = _initial_rng_states(np.arange(len(labels))) if bagging else None
        for tree, slots, rows in traverse_trees(matrix, routes, bins):
            sample_weights = (
                _bootstrap_counts(
                    _take_or_all(rng_states, rows), bagging, tree, block_id
                )
                if bagging
                else _take_or_all(weights, rows)
            )
            if bagging and rows is not None:
                in_bag = np.flatnonzero(sample_weights != 0)
                rows = _take_or_all(rows, in_bag)
                sample_weights = _take_or_all(sample_weights, in_bag)
            node_ids = (
                _take_or_all(routes[tree].numbers, _take_or_all(slots, rows))
                if num_nodes > 1
                else 0
            )
            updates = sample_weights.astype(complex)
            np.multiply(updates.real, _take_or_all(labels, rows), out=updates.imag)
            for group, offsets in offsets_by_group.items():
                if group not in histograms[tree]:
                    histograms[tree][group] = np.zeros(
                        [*(bin_counts[column] for column in group), num_nodes], complex
                    )
                np.add.at(
                    histograms[tree][group].ravel(),
                    (_take_or_all(offsets, rows) + node_ids).astype(np.intp),
                    updates,
                )
    return {
        tree: _to_sparse(_sum_by_bin(histograms.pop(tree), route.count, bins).ravel())
        for tree, route in routes.items()
    }


def group_columns(bin_counts: list[int], most: int) -> list[tuple[int, ...]]:
    """Group columns by first-fit decreasing. A multi-column group has no more than ``most`` bin combinations."""
    groups = []
    for column in sorted(
        range(len(bin_counts)), key=lambda column: -bin_counts[column]
    ):
        if candidates := [
            group
            for group in groups
            if math.prod(bin_counts[member] for member in [*group, column]) <= most
        ]:
            candidates[0].append(column)
        else:
            groups.append([column])
    return list(map(tuple, groups))


def merged_sums(parts: Iterable[tuple], route: Route, bins: Bins) -> tuple:
    """Merge several tasks' ``level_sums`` results for one tree into a single sparse histogram."""
    return _to_sparse(merge_histograms(parts, route.count, len(bins.features)).ravel())


def merge_histograms(parts: Iterable[tuple], num_nodes: int, bins: int) -> np.ndarray:
    """Sum sparse ``level_sums`` results into a dense node-by-bin matrix."""
    histogram = np.zeros(num_nodes * bins, complex)
    for indices, values in parts:
        histogram[indices] += values
    return histogram.reshape(num_nodes, bins)


def find_best_splits(
    histogram: np.ndarray,
    bins: Bins,
    bagging: BaggingConfig | None,
    tree: int,
    level: int,
) -> list[tuple]:
    """Return each node's best split bin, its variance reduction (0 if none), and the left and right sums."""
    *numeric_hists, zone_hist = np.split(histogram, bins.starts[1:], axis=1)
    totals = numeric_hists[0].sum(axis=1, keepdims=True)
    left = np.hstack(
        [*(hist.cumsum(axis=1) for hist in numeric_hists), totals - zone_hist]
    )
    right = np.hstack([totals - left[:, : bins.starts[-1]], zone_hist])
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diff = left.imag / left.real - right.imag / right.real
        gains = left.real * right.real * (mean_diff / totals.real) ** 2
        is_valid = (
            (left.real > 0)
            & (right.real > 0)
            & (abs(mean_diff) > ROUNDING * abs(left.imag / left.real))
        )
    if bagging:
        feature_mask = np.tile(
            np.arange(bins.width) < bagging.features_per_node, (len(histogram), 1)
        )
        is_valid &= np.random.default_rng([bagging.seed, 1, tree, level]).permuted(
            feature_mask, axis=1
        )[:, bins.features]
    gains = np.where(is_valid & (bins.features >= 0), gains, 0.0)
    best_bins = (gains >= gains.max(axis=1, keepdims=True) * (1 - ROUNDING)).argmax(
        axis=1
    )
    best_stats = [
        stat[range(len(histogram)), best_bins].tolist() for stat in (gains, left, right)
    ]
    return list(zip(best_bins.tolist(), *best_stats, strict=True))


def leaf_moments(
    blocks: Iterable[tuple],
    routes: dict[int, Route],
    bins: Bins,
    bagging: BaggingConfig | None,
    steps: list[tuple],
) -> dict:
    """Compute the total weight, weighted sums of labels and squared labels, and row count per tree and leaf.

    For boosted trees, ``steps`` holds each tree's leaf predictions and the scale of the residuals the next tree fits.
    """
    moments = {tree: np.zeros((4, route.count)) for tree, route in routes.items()}
    for block_id, matrix, labels, weights, *cell_stats in blocks:
        counts, sq_deviations = cell_stats or (None, 0.0)
        rng_states = _initial_rng_states(np.arange(len(labels))) if bagging else None
        for tree, slots, _ in traverse_trees(matrix, routes, bins):
            route, slots = routes[tree], slots.astype(np.intp)
            leaf_sum = partial(_sum_by_leaf, slots, route)
            sample_weights = (
                _bootstrap_counts(rng_states, bagging, tree, block_id)
                if bagging
                else weights
            ).astype(float)
            weighted_labels = sample_weights * labels
            leaf_weights = leaf_sum(sample_weights)
            if bagging:
                moments[tree] += [
                    leaf_weights,
                    leaf_sum(weighted_labels),
                    leaf_sum(weighted_labels * labels),
                    leaf_weights,
                ]
            else:
                moments[tree] += [
                    leaf_weights,
                    leaf_sum(weighted_labels),
                    leaf_sum(weighted_labels * labels + sq_deviations),
                    leaf_sum(counts),
                ]
                predictions, scale = steps[tree]
                labels = scale * (
                    labels - _take_or_all(predictions[route.numbers], slots)
                )
                sq_deviations = scale**2 * sq_deviations
    return {tree: tree_moments.T for tree, tree_moments in moments.items()}


def residuals(block: tuple, leaves: Route, bins: Bins, step: tuple) -> tuple:
    """Return the block with each label replaced by its scaled residual from the leaf prediction."""
    (block_id, matrix, labels, weights, *_), (predictions, scale) = block, step
    ((_, slots, _),) = traverse_trees(matrix, {0: leaves}, bins)
    return (
        block_id,
        matrix,
        scale * (labels - _take_or_all(predictions[leaves.numbers], slots)),
        weights,
    )


def traverse_trees(
    matrix: np.ndarray, routes: dict[int, Route], bins: Bins
) -> Iterator[tuple]:
    """Yield each tree, every row's slot below the route's levels, and the rows that reach a target node (None for all).

    Traversal uses bitmaps to process 64 rows per operation, and a split shared by several trees is evaluated only once.
    """
    num_rows = matrix.shape[1]
    all_rows = _pack_bitmap(np.ones(num_rows, bool))
    last_splits = [route.last for route in routes.values() if route.last is not None]
    split_bins = np.unique(
        np.concatenate(
            [
                [-1],
                *last_splits,
                *(splits for route in routes.values() for splits in route.levels),
            ]
        )
    )
    # Bitmaps of the rows in each split's right branch, followed by those for the left branches.
    branch_bitmaps = np.zeros(
        (len(split_bins) * (2 if last_splits else 1), len(all_rows)), np.uint64
    )
    for bitmap, split_bin, column in zip(
        branch_bitmaps,
        split_bins.tolist(),
        bins.starts.searchsorted(split_bins, "right") - 1,
        strict=False,
    ):
        if split_bin >= 0:
            bits = np.packbits(
                matrix[column] > split_bin
                if column < len(bins.thresholds)
                else matrix[column] == split_bin
            )
            bitmap.view(np.uint8)[: len(bits)] = bits
    if last_splits:
        np.invert(
            branch_bitmaps[: len(split_bins)], out=branch_bitmaps[len(split_bins) :]
        )
    slot_bitmaps = np.empty(
        (max(len(route.numbers) for route in routes.values()) * 2, len(all_rows)),
        np.uint64,
    )

    def apply_splits(branches: np.ndarray) -> np.ndarray:
        selected = branch_bitmaps.take(
            branches,
            axis=0,
            out=slot_bitmaps[len(branches) : 2 * len(branches)],
            mode="wrap",
        )
        return np.bitwise_and(selected, slot_bitmaps[: len(branches)], out=selected)

    for tree, route in routes.items():
        slot_bitmaps[0], slots = all_rows, np.zeros(
            num_rows, np.min_scalar_type(len(route.numbers) - 1)
        )
        for splits in route.levels:
            right = apply_splits(split_bins.searchsorted(splits))
            slots += _union_mask(right, num_rows) * slots.dtype.type(len(splits))
            if route.last is not None or splits is not route.levels[-1]:
                slot_bitmaps[: len(splits)] ^= right
        if route.last is None:
            yield tree, slots, None
        else:
            target_bitmaps = apply_splits(
                split_bins.searchsorted(route.last) + len(split_bins) * route.is_left
            )
            yield tree, slots, np.flatnonzero(
                _union_mask(target_bitmaps, num_rows).view(bool)
            )


def per_tree(
    task: int, blocks: Iterable[tuple], routes: dict[int, Route], add_up: Callable
) -> Iterator[tuple]:
    """Yield a task's partial sums keyed by tree, holding only one block in memory at a time."""
    for tree, sums in add_up(blocks, routes).items():
        yield tree, (task, sums)


def in_task_order(
    records: Iterable[tuple], routes: dict[int, Route], merge: Callable
) -> Iterator[tuple]:
    """Merge each tree's partial sums in task order, so that floating-point rounding is deterministic."""
    for tree, tree_records in groupby(
        sorted(records, key=lambda record: (record[0], record[1][0])), itemgetter(0)
    ):
        yield tree, merge((sums for _, (_, sums) in tree_records), routes[tree])


def _category_indices(names: pa.ChunkedArray, categories: pa.Array) -> pa.ChunkedArray:
    return pa.chunked_array(
        [
            pc.index_in(chunk.dictionary, categories).take(chunk.indices)
            for chunk in names.chunks
        ]
    )


def _partition_ids(hashes: np.ndarray, tasks: int) -> np.ndarray:
    return (hashes.astype(np.int32) % tasks).astype(np.min_scalar_type(tasks))


def _blocks(
    first_block_id: int, stride: int, matrix: np.ndarray, *columns: np.ndarray
) -> Iterator[tuple]:
    for i, start in enumerate(range(0, matrix.shape[1], BLOCK_ROWS)):
        rows = slice(start, start + BLOCK_ROWS)
        yield first_block_id + i * stride, matrix[:, rows].copy(), *(
            column[rows] for column in columns
        )


def _merge_duplicate_cells(matrix: np.ndarray, *columns: np.ndarray) -> tuple:
    """Merge cells that have identical bins."""
    order = np.lexsort(matrix[::-1])
    matrix, (labels, weights, counts, sq_deviations) = matrix.take(order, axis=1), (
        column.take(order) for column in columns
    )
    is_first = np.append(True, (matrix[:, 1:] != matrix[:, :-1]).any(axis=0))
    cell_starts = np.flatnonzero(is_first)
    cell_ids = is_first.cumsum() - 1
    cell_weights, cell_counts = np.bincount(cell_ids, weights), np.bincount(
        cell_ids, counts
    )
    # Center on each cell's first label so that the mean of identical labels is exact.
    means = labels.take(cell_starts)
    means += np.bincount(
        cell_ids, weights * (labels - means.take(cell_ids))
    ) / np.maximum(cell_weights, 1)
    sq_deviations = np.bincount(
        cell_ids, sq_deviations + weights * (labels - means.take(cell_ids)) ** 2
    )
    cell_weights, cell_counts = (
        totals.astype(np.min_scalar_type(int(totals.max())))
        for totals in (cell_weights, cell_counts)
    )
    return (
        matrix.take(cell_starts, axis=1),
        means,
        cell_weights,
        cell_counts,
        sq_deviations,
    )


def _take_or_all(values: np.ndarray, positions: np.ndarray | None) -> np.ndarray:
    return values if positions is None else values.take(positions, mode="wrap")


def _joint_bin_offsets(
    matrix: np.ndarray,
    group: tuple[int, ...],
    bins: Bins,
    bin_counts: list[int],
    num_nodes: int,
) -> np.ndarray:
    """Return each row's offset into the flattened joint histogram of a column group."""
    joint_bins = np.zeros(
        matrix.shape[1],
        np.min_scalar_type(
            num_nodes * math.prod(bin_counts[column] for column in group)
        ),
    )
    for column in group:
        joint_bins *= bin_counts[column]
        joint_bins += matrix[column] - int(bins.starts[column])
    return joint_bins * num_nodes


def _sum_by_bin(
    tables: dict[tuple, np.ndarray], num_nodes: int, bins: Bins
) -> np.ndarray:
    histogram = np.zeros((len(bins.features), num_nodes), complex)
    for group, table in tables.items():
        for start in bins.starts[list(group)]:
            histogram[start : start + len(table)] += table.reshape(
                len(table), -1, table.shape[-1]
            ).sum(axis=1)[:, :num_nodes]
            table = table.sum(axis=0)
    return histogram.T


def _sum_by_leaf(
    places: np.ndarray, route: Route, amounts: np.ndarray | None
) -> np.ndarray:
    return np.bincount(
        route.numbers, np.bincount(places, amounts, len(route.numbers)), route.count
    )


def _to_sparse(histogram: np.ndarray) -> tuple:
    indices = np.flatnonzero(histogram.real != 0)
    return indices.astype(np.uint32), histogram[indices]


def _pack_bitmap(mask: np.ndarray) -> np.ndarray:
    bits = np.packbits(mask)
    return np.concatenate([bits, np.zeros(-len(bits) % 8, np.uint8)]).view(np.uint64)


def _union_mask(bitmaps: np.ndarray, num_rows: int) -> np.ndarray:
    return np.unpackbits(np.bitwise_or.reduce(bitmaps).view(np.uint8), count=num_rows)


def _bootstrap_counts(
    rng_states: np.ndarray, bagging: BaggingConfig, tree: int, block: int
) -> np.ndarray:
    """Return a tree's bootstrap counts for the rows of a block, given their ``_initial_rng_states``."""
    return _TIMES.take(
        _random_bits(rng_states, [bagging.seed, 0, tree, block]), mode="wrap"
    )


def _initial_rng_states(positions: np.ndarray) -> np.ndarray:
    return positions.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _random_bits(rng_states: np.ndarray, seed: list[int]) -> np.ndarray:
    """Return 16 bits at each given position of a SplitMix64 sequence, so a row gets the same value on every pass."""
    state = rng_states + np.random.SeedSequence(seed).generate_state(1, np.uint64)
    shifted = np.empty_like(rng_states)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= np.right_shift(state, np.uint64(shift), out=shifted)
        state *= np.uint64(multiplier)
    state >>= np.uint64(48)
    return state.view(np.int64)

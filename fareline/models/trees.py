"""Train random forests and gradient-boosted trees on the full dataset, with one Spark job per tree level.

Tasks aggregate their examples by tree, node and bin, and a shuffle keyed by tree merges the histograms. The data
collected to the driver scales with model size, not row count. Binning, splits and boosting steps match MLlib's.
MLlib's own implementation keeps an object per example, with a bin for every one-hot feature, and also iterates over
the zeros, which takes too much time and memory beyond a few million rows.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import date
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import SparkSession

from fareline.models import batch_scoring, histograms
from fareline.models.binning import bin_examples, bin_with_virtual_partitions
from fareline.models.features import LABEL
from fareline.models.histograms import BaggingConfig, Bins, Route
from fareline.models.tree_models import Node, as_mllib_model, read_trees

# Pickle these modules by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(histograms)
cloudpickle.register_pickle_by_value(batch_scoring)

# Maximum supported depth: each level is aggregated in one pass, and the node count doubles per level.
DEEPEST = 10

_DRAWING_SETTINGS = {"maxBins", "seed", "featureSubsetStrategy"}
_FREE_SETTINGS = {"numTrees", "maxIter", "stepSize", "maxDepth", *_DRAWING_SETTINGS}


def can_grow(learner: Estimator) -> bool:
    """Return whether ``grow`` supports the learner and all of its params."""
    if type(learner) not in (RandomForestRegressor, GBTRegressor):
        return False
    overrides = {
        param.name: value
        for param, value in learner.extractParamMap().items()
        if param.name not in _FREE_SETTINGS
        and value != learner._defaultParamMap.get(param)
    }
    has_supported_strategy = learner.getFeatureSubsetStrategy() == "all" or (
        isinstance(learner, RandomForestRegressor)
        and learner.getFeatureSubsetStrategy() == "auto"
    )
    has_expected_overrides = overrides == {"labelCol": LABEL, "weightCol": "weight"}
    return (
        has_expected_overrides
        and has_supported_strategy
        and 0 < learner.getMaxDepth() <= DEEPEST
    )


def is_subforest_of(learner: Estimator, other: Estimator) -> bool:
    """Return whether the learner's forest can be derived by pruning the first trees ``grow`` trains for ``other``."""
    if not all(
        isinstance(forest, RandomForestRegressor) and can_grow(forest)
        for forest in (learner, other)
    ):
        return False
    params_match = all(
        learner.getOrDefault(name) == other.getOrDefault(name)
        for name in _DRAWING_SETTINGS
    )
    # Exclude single-tree forests, which use all features instead of a random subset.
    return (
        params_match
        and 1 < learner.getNumTrees() <= other.getNumTrees()
        and learner.getMaxDepth() <= other.getMaxDepth()
    )


def grow(
    spark: SparkSession,
    learner: Estimator,
    files: RDD,
    numbers: Sequence[str],
    zones: list[str],
    without: int | None,
) -> tuple[list[Node], Bins]:
    """Train the learner's trees on the contents of pre-partitioned Parquet ``files``, holding out fold ``without``.

    The feature vector is the numeric columns in ``numbers``, then the one-hot encoded ``zones`` with the last dropped.
    """
    is_forest = isinstance(learner, RandomForestRegressor)
    read = partial(histograms.read_part, without_fold=without, as_single_rows=is_forest)
    parts = files.flatMap(partial(read, columns=[LABEL, *numbers], zones=zones))
    featureless = files.flatMap(partial(read, columns=[], zones=[]))
    bins, blocks = bin_examples(
        spark,
        parts,
        len(zones),
        learner.getMaxBins(),
        learner.getSeed(),
        not is_forest,
        featureless,
    )
    return _fit_ensemble(learner, blocks, bins), bins


def fit_boosted_trees_before(
    spark: SparkSession,
    learner: GBTRegressor,
    files: RDD,
    numbers: Sequence[str],
    end: date,
    tasks: int,
) -> tuple[list[Node], Bins]:
    """Train boosted trees on the rows before ``end``, read from globally sorted ``files``.

    The result matches running ``grow`` on those rows split into ``tasks`` partitions.
    """
    read = partial(
        histograms.read_part,
        zones=[],
        without_fold=None,
        as_single_rows=False,
        before=end,
    )
    parts, featureless = (
        files.flatMap(partial(read, columns=[*cols, "hash"]))
        for cols in ([LABEL, *numbers], [])
    )
    bins, blocks = bin_with_virtual_partitions(
        spark, parts, featureless, tasks, learner.getMaxBins(), learner.getSeed()
    )
    return _fit_ensemble(learner, blocks, bins), bins


def finish(
    spark: SparkSession, learner: Estimator, roots: list[Node], bins: Bins
) -> tuple[Model, Callable]:
    """Build the MLlib model and its batch scoring function, pruning forests to the learner's tree count and depth."""
    if isinstance(learner, RandomForestRegressor):
        roots = [
            root.cut(learner.getMaxDepth()) for root in roots[: learner.getNumTrees()]
        ]
    return as_mllib_model(spark, learner, roots, bins.width), _formula(
        learner, roots, bins
    )


def load_forest_scorer(
    spark: SparkSession, folder: str, numbers: int, zones: int
) -> Callable | None:
    """Return a saved forest's batch scoring function, or None if it has trees that ``grow`` cannot produce."""
    roots, bins = read_trees(spark, folder, numbers, zones) or ([], None)
    if not roots or max(root.depth() for root in roots) > DEEPEST:
        return None
    routes = {tree_id: root.route() for tree_id, root in enumerate(roots)}
    values = [np.array([leaf.mean for leaf in root.leaves()]) for root in roots]
    return partial(
        batch_scoring.of_trees, bins=bins, routes=routes, values=values, averaged=True
    )


def _formula(learner: Estimator, roots: list[Node], bins: Bins) -> Callable:
    is_forest = isinstance(learner, RandomForestRegressor)
    values = []
    for tree_id, root in enumerate(roots):
        weights, totals, *_ = np.transpose([leaf.moments for leaf in root.leaves()])
        values.append(
            totals
            / np.maximum(weights, 1)
            * (learner.getStepSize() if tree_id and not is_forest else 1.0)
        )
    routes = {tree_id: root.route() for tree_id, root in enumerate(roots)}
    return partial(
        batch_scoring.of_trees,
        bins=bins,
        routes=routes,
        values=values,
        averaged=is_forest,
    )


def _fit_ensemble(learner: Estimator, blocks: RDD, bins: Bins) -> list[Node]:
    with ExitStack() as stack:

        def persist(rdd: RDD) -> RDD:
            stack.callback(rdd.unpersist)
            return rdd.persist(StorageLevel.MEMORY_AND_DISK)

        if isinstance(learner, RandomForestRegressor):
            return _fit_bagged_trees(learner, persist(blocks), bins)
        return _fit_boosted_trees(learner, persist(blocks), bins, persist)


def _fit_bagged_trees(
    learner: RandomForestRegressor, blocks: RDD, bins: Bins
) -> list[Node]:
    uses_all_features = (
        learner.getFeatureSubsetStrategy() == "all" or learner.getNumTrees() == 1
    )
    bagging = BaggingConfig(
        learner.getSeed() % 2**64,
        bins.width if uses_all_features else math.ceil(bins.width / 3),
    )
    roots = _grow_level_wise(
        blocks, bins, learner.getNumTrees(), learner.getMaxDepth(), bagging
    )
    _compute_leaf_stats(blocks, bins, roots, bagging)
    return roots


def _fit_boosted_trees(
    learner: GBTRegressor, blocks: RDD, bins: Bins, persist: Callable[[RDD], RDD]
) -> list[Node]:
    """Fit the first tree to the labels and later trees to the negative squared-loss gradient (twice the residuals)."""
    roots, steps, current = [], [], blocks
    for iteration in range(learner.getMaxIter()):
        previous = current
        if iteration:
            compute_residuals = partial(
                histograms.residuals,
                leaves=roots[-1].route(),
                bins=bins,
                step=steps[-1],
            )
            current = persist(current.map(compute_residuals))
        roots += _grow_level_wise(current, bins, 1, learner.getMaxDepth(), None)
        if previous is not blocks:
            previous.unpersist()
        leaves, (rate, scale) = roots[-1].leaves(), (
            (2 * learner.getStepSize(), 1.0) if iteration else (1.0, 2.0)
        )
        steps.append((rate * np.array([leaf.mean for leaf in leaves]), scale))
    _compute_leaf_stats(blocks, bins, roots, None, steps)
    return roots


def _grow_level_wise(
    blocks: RDD, bins: Bins, trees: int, depth: int, bagging: BaggingConfig | None
) -> list[Node]:
    """Grow trees level by level using histogram subtraction.

    Only the child with the smaller weight is aggregated; its sibling's histogram is the parent's minus its own.
    """
    roots = [Node() for _ in range(trees)]
    smaller_nodes = {tree_id: [root] for tree_id, root in enumerate(roots)}
    larger_nodes = {}
    aggregate = partial(histograms.level_sums, bins=bins, bagging=bagging)
    for level in range(depth):
        routes = {
            tree_id: roots[tree_id].route(nodes)
            for tree_id, nodes in smaller_nodes.items()
        }
        for tree_id, merged in _sum_by_tree(
            blocks, routes, aggregate, partial(histograms.merged_sums, bins=bins)
        ):
            nodes = smaller_nodes.pop(tree_id)
            sums = histograms.merge_histograms([merged], len(nodes), len(bins.features))
            if level:
                siblings, parent_sums = larger_nodes.pop(tree_id)
                sibling_sums = np.where(
                    parent_sums.real > sums.real, parent_sums - sums, 0
                )
                nodes, sums = nodes + siblings, np.vstack([sums, sibling_sums])
            splits = histograms.find_best_splits(sums, bins, bagging, tree_id, level)
            children = [
                node.split(bins, *split)
                for node, split in zip(nodes, splits, strict=True)
            ]
            if level + 1 < depth and (
                split_indices := [index for index, pair in enumerate(children) if pair]
            ):
                smaller_nodes[tree_id] = [children[index][0] for index in split_indices]
                larger_nodes[tree_id] = [
                    children[index][1] for index in split_indices
                ], sums[split_indices]
        if not smaller_nodes:
            break
    return roots


def _compute_leaf_stats(
    blocks: RDD,
    bins: Bins,
    roots: list[Node],
    bagging: BaggingConfig | None,
    steps: Sequence[tuple] = (),
) -> None:
    routes = {tree_id: root.route() for tree_id, root in enumerate(roots)}
    aggregate = partial(
        histograms.leaf_moments, bins=bins, bagging=bagging, steps=list(steps)
    )
    for tree_id, leaf_moments in _sum_by_tree(
        blocks, routes, aggregate, lambda parts, _: sum(parts)
    ):
        for leaf, moments in zip(roots[tree_id].leaves(), leaf_moments, strict=True):
            leaf.moments = moments


def _sum_by_tree(
    blocks: RDD, routes: dict[int, Route], add_up: Callable, merge: Callable
) -> list[tuple]:
    """Aggregate the examples in a single pass and return (tree ID, merged sums) pairs."""
    num_partitions = blocks.getNumPartitions()
    sums = blocks.mapPartitionsWithIndex(
        partial(histograms.per_tree, routes=routes, add_up=add_up)
    )
    if num_partitions > 1:
        sums = sums.partitionBy(min(num_partitions, len(routes)), int)
    return sums.mapPartitions(
        partial(histograms.in_task_order, routes=routes, merge=merge)
    ).collect()

"""Tests comparing trees trained on binned blocks with MLlib's implementation."""

import weakref
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from fareline.models import estimators, histograms, trees
from fareline.models.binning import bin_examples
from fareline.models.features import LABEL, TRIP_FEATURES
from fareline.models.training import TrainingSet, score
from fareline.models.tree_models import Node

ROWS, ZONE_COUNT = 70_000, 40


@pytest.fixture(scope="module")
def rides(spark):
    """Generate synthetic trips with a per-mile rate, an evening surcharge, two expensive zones and noise."""
    zone = F.floor(F.rand(1) * ZONE_COUNT)
    features_df = spark.range(ROWS, numPartitions=2).select(
        F.round(F.rand(2) * 20, 2).alias("trip_distance"),
        F.floor(F.rand(3) * 5).alias("passenger_count"),
        F.floor(F.rand(4) * 24).alias("hour"),
        F.ceil(F.rand(5) * 7).alias("day_of_week"),
        zone.cast("string").alias("pu_zone"),
    )
    fare_expr = "3 + 2.5 * trip_distance + if(hour > 16, 4, 0) + if(pu_zone IN ('3', '17'), 30, 0) + randn(6)"
    return features_df.withColumn(LABEL, F.expr(fare_expr))


@pytest.fixture(scope="module")
def examples(rides):
    return TrainingSet(rides, TRIP_FEATURES)


@pytest.fixture(scope="module")
def encoded(examples, rides):
    return examples.encoding.transform(rides).withColumn("weight", F.lit(1))


@pytest.fixture
def grown(examples, monkeypatch):
    def fit(estimator):
        with monkeypatch.context() as patch:
            for estimator_cls in (GBTRegressor, RandomForestRegressor):
                patch.setattr(
                    estimator_cls,
                    "_fit",
                    lambda *_: pytest.fail(
                        "Every one-hot slot of every row would be held"
                    ),
                )
            return examples.fit(estimator).stages[-1]

    return fit


@pytest.fixture
def by_mllib(examples, monkeypatch):
    def fit(estimator):
        with monkeypatch.context() as patch:
            patch.setattr(trees, "can_grow", lambda _: False)
            return examples.fit(estimator).stages[-1]

    return fit


def errors(model, encoded_df):
    return (
        model.transform(encoded_df)
        .select(F.col("prediction") - F.col(LABEL))
        .toArrow()
        .column(0)
        .to_numpy()
    )


def test_boosted_trees_match_mllib(grown, by_mllib, encoded):
    actual = grown(estimators.boosted(3, 4))
    expected = by_mllib(estimators.boosted(3, 4))
    assert np.allclose(
        errors(actual, encoded), errors(expected, encoded), rtol=0, atol=1e-9
    )
    assert np.allclose(
        actual.featureImportances.toArray(), expected.featureImportances.toArray()
    )
    assert (actual.treeWeights, actual.totalNumNodes) == (
        expected.treeWeights,
        expected.totalNumNodes,
    )
    loss_curves = [
        model.evaluateEachIteration(encoded, "squared") for model in (actual, expected)
    ]
    assert loss_curves[0] == pytest.approx(loss_curves[1])


def test_deep_forest_matches_mllib_accuracy(grown, by_mllib, encoded):
    estimator = estimators.weather_quote_forest()
    actual = grown(estimator)
    expected = by_mllib(estimator)
    assert errors(actual, encoded).std() == pytest.approx(
        errors(expected, encoded).std(), rel=0.03
    )
    assert np.allclose(
        actual.featureImportances.toArray(),
        expected.featureImportances.toArray(),
        atol=0.01,
    )
    assert [tree.depth for tree in actual.trees] == [8] * 10


def test_forest_samples_one_third_of_features_per_node(grown):
    stumps = grown(estimators.forest(150, 1)).trees
    assert sum(tree.featureImportances[0] for tree in stumps) == pytest.approx(
        50, abs=18
    )


def test_binned_example_size_does_not_grow_with_zone_count(spark):
    columns = [*np.random.default_rng(1).random((5, ROWS)), np.arange(ROWS) % 5_000]
    parts_rdd = spark.sparkContext.parallelize(
        [(0, np.ones(ROWS, np.uint8), columns)], 1
    )
    blocks = bin_examples(spark, parts_rdd, zones=5_000, most=64, seed=42)[1].collect()
    assert sum(len(labels) for _, _, labels, _ in blocks) == ROWS
    assert sum(array.nbytes for block in blocks for array in block[1:]) < 20 * ROWS


def test_unsupported_params_fall_back_to_mllib(spark):
    supported = [
        estimators.build_weather_forest(),
        estimators.weather_quote_forest(),
        estimators.basic_quote_trees(),
    ]
    unsupported = [
        estimators.forest().setSubsamplingRate(0.5),
        estimators.boosted().setLossType("absolute"),
    ]
    assert all(map(trees.can_grow, supported)) and not any(
        map(trees.can_grow, unsupported)
    )


def test_fit_raises_on_nan_label(rides):
    invalid_examples = TrainingSet(
        rides.limit(5).withColumn(LABEL, F.lit(float("nan"))), TRIP_FEATURES
    )
    with pytest.raises(Exception, match="NaN"):
        invalid_examples.fit(estimators.forest(2, 2))


def test_histogram_pass_keeps_one_block_in_memory_and_covers_all_leaves():
    bins = histograms.Bins(
        [np.array([0.5, 1.5])], np.array([0, 3]), np.array([0, 0, -1, 1, -1]), 2
    )
    root, matrix_refs = Node(), []
    root.split(bins, 0, 1.0, 1, 1)[1].split(bins, 3, 1.0, 1, 1)

    def generate_blocks():
        for block_id in range(6):
            assert sum(ref() is not None for ref in matrix_refs) <= 1
            matrix = np.array([[0, 0, 1, 2, 2], [3, 4, 4, 4, 3]], np.uint8)
            matrix_refs.append(weakref.ref(matrix))
            yield block_id, matrix, np.array([1.0, 2.0, 4.0, 8.0, 16.0]), np.ones(
                5, np.uint8
            )

    aggregate = partial(histograms.level_sums, bins=bins, bagging=None)
    ((_, (_, sums)),) = histograms.per_tree(
        0, generate_blocks(), {0: root.route()}, aggregate
    )
    assert histograms.merge_histograms([sums], 3, 5)[:, :3].sum(axis=1).tolist() == [
        12 + 18j,
        12 + 72j,
        6 + 96j,
    ]


def test_boosting_merges_identically_binned_rows_and_preserves_totals(
    spark, monkeypatch
):
    monkeypatch.setattr("fareline.models.binning.FEWEST_CELLS_PER_TASK", 1_000)
    labels = np.random.default_rng(1).random((3, 3_000))
    row_indices = np.arange(3_000)
    parts = [
        (
            task_id,
            np.full(3_000, 2, np.uint8),
            [labels[task_id], row_indices % 7.0, row_indices % 5],
        )
        for task_id in range(3)
    ]
    blocks = bin_examples(
        spark, spark.sparkContext.parallelize(parts, 3), 5, 64, 42, as_cells=True
    )[1].collect()
    _, matrix, means, weights, counts, squared_deviations = map(
        np.hstack, zip(*blocks, strict=True)
    )
    assert (matrix.shape, counts.sum(), weights.sum()) == ((2, 35), 9_000, 18_000)
    assert weights @ means == pytest.approx(2 * labels.sum())
    assert weights @ means**2 + squared_deviations.sum() == pytest.approx(
        2 * (labels**2).sum()
    )


@pytest.mark.parametrize(
    "learner",
    [
        estimators.linear,
        partial(estimators.forest, 3, 9),
        partial(estimators.boosted, 3, 3),
    ],
    ids=estimators.FARE_MODELS,
)
def test_score_matches_mllib_without_assembling_feature_vectors(
    examples, rides, learner, monkeypatch
):
    model = examples.fit(learner())
    test_df = rides.replace({"5": "never learned", "6": None}, subset="pu_zone")
    expected = score(PipelineModel(model.stages), test_df)
    monkeypatch.setattr(
        VectorAssembler,
        "_transform",
        lambda *_: pytest.fail("Every row would get a vector"),
    )
    assert (
        score(model, test_df) == pytest.approx(expected, rel=1e-12)
        and expected.rows < ROWS
    )


def test_counting_examples_does_not_decode_feature_columns(tmp_path):
    path = tmp_path / "part.parquet"
    pq.write_table(
        pa.table({"trip_distance": [1.0, 2.0], "weight": [2, 3], "task": [7, 7]}), path
    )
    # Deliberately corrupt the first column so that any attempt to decode it fails.
    corrupted_bytes = path.read_bytes()[:4] + b"\xff" * 16 + path.read_bytes()[20:]
    ((task_id, weights, values),) = histograms.read_part(
        corrupted_bytes, [], [], None, as_single_rows=True
    )
    assert (task_id, weights.tolist(), values) == (7, [1] * 5, [])


def test_nested_forests_are_trained_once_and_match_standalone_fit(
    examples, encoded, monkeypatch
):
    small = estimators.forest(2, 3)
    large = estimators.forest(4, 5)
    standalone_forest = examples.fit(small).stages[-1]
    original_grow = trees.grow
    calls = []
    monkeypatch.setattr(
        trees, "grow", lambda *args: calls.append(1) or original_grow(*args)
    )
    subforest, full_forest = (
        model.stages[-1] for model in examples.fit_nested([small, large])
    )
    assert (len(calls), subforest.totalNumNodes, full_forest.getNumTrees) == (
        1,
        standalone_forest.totalNumNodes,
        4,
    )
    assert np.allclose(
        errors(subforest, encoded),
        errors(standalone_forest, encoded),
        rtol=0,
        atol=1e-9,
    )
    assert not any(
        trees.is_subforest_of(other, large)
        for other in (estimators.forest(1, 3), small.copy().setSeed(1))
    )


@pytest.mark.parametrize("bagging", [None, histograms.BaggingConfig(42, 3)])
def test_joint_histogram_sums_match_per_column_sums(bagging):
    bin_counts = [64, 7, 24, 1, 300]
    rng = np.random.default_rng(1)
    offsets = np.cumsum([0, *bin_counts[:-1]])
    bins = histograms.Bins(
        [np.arange(num_bins - 1.0) for num_bins in bin_counts[:-1]],
        offsets,
        np.repeat(range(5), bin_counts),
        5,
    )
    root = Node()
    left, right = root.split(bins, 30, 1.0, 1, 1)
    routes = {
        0: root.route(
            [right.split(bins, 66, 1.0, 1, 1)[0], left.split(bins, 80, 1.0, 1, 1)[1]]
        )
    }
    matrices = (
        (rng.integers(0, bin_counts, (3, 999, 5)) + offsets)
        .transpose(0, 2, 1)
        .astype(bins.dtype)
    )
    blocks = [
        (block_id, matrix, rng.random(999), np.ones(999, np.uint8))
        for block_id, matrix in enumerate(matrices)
    ]
    joint_sums = histograms.merge_histograms(
        [histograms.level_sums(blocks, routes, bins, bagging)[0]], 2, sum(bin_counts)
    )
    per_block_sums = [
        histograms.level_sums([block], routes, bins, bagging)[0] for block in blocks
    ]
    assert (
        len(histograms.group_columns(bin_counts, histograms.MOST_JOINT_SUMS // 2)) == 2
    )
    assert joint_sums.real.sum() > 5_000 and np.allclose(
        joint_sums, histograms.merge_histograms(per_block_sums, 2, sum(bin_counts))
    )

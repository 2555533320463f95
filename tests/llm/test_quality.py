"""Tests for the quality classifier, using synthetic high- and low-quality text."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from fareline.llm import quality
from fareline.llm.boosting import BoostingConfig, fit_trees, sigmoid
from fareline.llm.text_statistics import STATISTICS, text_statistics
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import generate_text, create_df, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, quality int"


def text(doc_id):
    """Generate a document's text. Every fifth ID gets one of three low-quality variants."""
    words = generate_text(doc_id, 20 + doc_id % 200).split()
    low_quality_variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:3] * 30),
    ]
    return " ".join(words) if doc_id % 5 else low_quality_variants[doc_id % 3]


def documents(spark, doc_ids):
    return create_df(spark, [(doc_id, text(doc_id)) for doc_id in doc_ids])


def labels(doc_ids):
    return [(doc_id, int(doc_id % 5 > 0)) for doc_id in doc_ids]


@pytest.fixture(scope="module")
def model(spark):
    return quality.fit_quality_model(
        documents(spark, range(500)),
        create_df(spark, labels(range(500)), LABELS_SCHEMA),
    )


def test_computes_statistics_for_short_text():
    empty_stats, sample_stats, null_stats = text_statistics(
        pa.array(["", "Go go go.\n\nGo go go.\n#1 é", None])
    )
    expected = {
        "bytes": 26,
        "words": 8,
        "words_per_line": 8 / 3,
        "upper_case_share": 2 / 18,
        "non_letter_share": 4 / 18,
        "symbol_start_share": 1 / 8,
        "distinct_word_share": 5 / 8,
        "top_word_share": 2 / 8,
        "distinct_pair_share": 5 / 7,
        "distinct_line_share": 2 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {
        name: sample_stats[STATISTICS.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not empty_stats.any() and not null_stats.any()


def test_trees_learn_interaction_despite_label_noise_and_match_naive_traversal():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 4))
    true_labels = (features[:, 0] > 0.3) & (features[:, 1] < 0.6) | (
        features[:, 2] > 0.9
    )
    trees = fit_trees(
        features[:5000],
        (true_labels ^ (rng.random(6000) < 0.05))[:5000].astype(float),
        BoostingConfig(feature_share=1),
    )
    assert (
        (trees.probabilities(features[5000:]) > 0.5) == true_labels[5000:]
    ).mean() > 0.98

    def get_leaf_value(tree, row, node=0):
        while node < trees.features.shape[1]:
            node = 2 * node + (
                2
                if row[trees.features[tree, node]] > trees.thresholds[tree, node]
                else 1
            )
        return trees.leaves[tree, node - trees.features.shape[1]]

    expected_logits = [
        trees.base + sum(get_leaf_value(tree, row) for tree in range(len(trees.leaves)))
        for row in features[:20]
    ]
    assert trees.probabilities(features[:20]) == pytest.approx(
        sigmoid(np.array(expected_logits))
    )


def test_drops_only_low_quality_held_out_documents(spark, model):
    held_out_df = with_conflicting_columns(documents(spark, range(500, 800)))
    filtered_df = quality.drop_low_quality(held_out_df, model)
    assert filtered_df.columns == held_out_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(500, 800) if doc_id % 5
    ]


def test_sampling_and_training_ignore_row_order_duplicates_and_invalid_labels(
    spark, tmp_path
):
    baseline_model = quality.fit_quality_model(
        documents(spark, range(200)),
        create_df(spark, labels(range(200)), LABELS_SCHEMA),
        max_examples=120,
    )
    noisy_labels_df = create_df(
        spark,
        labels(range(400))[::-1] * 2 + [(None, 0), (1, None), (2, 7), (5, 1)],
        LABELS_SCHEMA,
    )
    noisy_model = quality.fit_quality_model(
        documents(spark, [*range(199, -1, -1)] * 2), noisy_labels_df, max_examples=120
    )
    quality.save_quality_model(spark, noisy_model, str(tmp_path / "model.json"))
    loaded_model = quality.load_quality_model(spark, str(tmp_path / "model.json"))
    assert np.array_equal(
        baseline_model.leaves, loaded_model.leaves
    ) and np.array_equal(baseline_model.thresholds, loaded_model.thresholds)


def test_scores_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text(1, 60)),
        *[(3, generate_text(1, 60))] * 2,
        (4, generate_text(1, 200) + " | ad" * 200_000),
    ]
    scored_rows = quality.with_quality(
        create_df(spark, rows).selectExpr("*", "'own' AS score"), model
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    assert scores[1] == scores[2] and scores[None] == scores[3] > 0.7 > scores[4]


def test_keeps_all_documents_when_labels_are_empty(spark, model):
    assert (
        quality.fit_quality_model(
            documents(spark, range(5)), create_df(spark, [], LABELS_SCHEMA)
        )
        is None
    )
    assert quality.drop_low_quality(documents(spark, range(5)), None).count() == 5
    assert quality.with_quality(create_df(spark, []), model).collect() == []


def test_holds_out_one_quarter_of_ids(spark):
    expected = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in range(-5, 50)
    ] + [(None, False)]
    ids_df = create_df(spark, [(doc_id, "") for doc_id, _ in expected])
    assert collect_sorted_rows(
        ids_df.select("doc_id", quality.is_held_out())
    ) == sort_rows(expected)

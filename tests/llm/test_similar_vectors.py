"""Tests for embedding grouping against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from fareline.llm.similar_vectors import similar_vector_groups
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    find_connected_components,
    create_df,
    with_conflicting_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_similar_vectors(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    groups = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return sort_rows(
        (vec_id, int(adjacency[vec_id].sum()) - 1, group_id, group_id == vec_id)
        for vec_id, group_id in groups.items()
    )


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(0)

    def make_cluster(size, noise):
        return rng.standard_normal(32) + noise * rng.standard_normal((size, 32))

    angles = np.arange(12) * 0.3
    chain = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((12, 30))])
    variable_noise_cluster = make_cluster(200, np.linspace(0, 0.45, 200)[:, None])
    vector_sets = [
        rng.standard_normal((300, 32)),
        make_cluster(40, 0),
        variable_noise_cluster,
        chain,
        *(make_cluster(3, 0.22) for _ in range(60)),
    ]
    return rng.permutation(np.vstack(vector_sets)) * rng.uniform(0.1, 10, (732, 1))


@pytest.mark.parametrize("block_vectors", [1024, 16])
def test_groups_and_neighbor_counts_match_brute_force(spark, vectors, block_vectors):
    embeddings_df = create_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    groups_df = similar_vector_groups(
        embeddings_df, recall=1 - 1e-7, block_vectors=block_vectors
    )
    assert collect_sorted_rows(groups_df) == brute_force_similar_vectors(vectors)


def test_default_settings_have_high_recall_and_no_false_positives(spark, vectors):
    result_rows = collect_sorted_rows(
        similar_vector_groups(
            create_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
        )
    )
    neighbor_counts = np.array(
        [
            (actual[1], expected[1])
            for actual, expected in zip(
                result_rows, brute_force_similar_vectors(vectors), strict=True
            )
        ]
    )
    assert (neighbor_counts[:, 0] <= neighbor_counts[:, 1]).all()
    assert neighbor_counts[:, 0].sum() >= 0.99 * neighbor_counts[:, 1].sum()


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 2e300]),
        *[(21, [1e-300, 2e-300])] * 2,
        (22, [1.0, 2.0, 0.0]),
        (None, [1.0, 2.0]),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, None)]
    groups_df = similar_vector_groups(
        with_conflicting_columns(create_df(spark, rows, EMBEDDINGS_SCHEMA))
    )
    assert collect_sorted_rows(groups_df) == sort_rows(
        [*singletons, (20, 1, 20, True), *[(21, 1, 20, False)] * 2]
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        similar_vector_groups(create_df(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
    )

"""Tests comparing the NumPy kernels with plain Python reference implementations on generated inputs."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareline.llm import alignment, components
from fareline.llm.arrays import mix64
from fareline.llm.fm_index import FMIndex, build_suffix_array
from fareline.llm.sketches import EMPTY_BIN, shingle_sets, similarity_sketches
from fareline.llm.stable_hashing import HashFamily
from fareline.llm.succinct import MinimumTree, WaveletTree
from fareline.llm.words import split_words
from tests.llm.corpus import find_connected_components, words_of

hypothesis_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=150
)
texts = st.lists(
    st.none() | st.text("aAb é\0\t\n\x0b\x1c\xa0", max_size=40), max_size=6
)
passages = st.lists(st.lists(st.integers(1, 3), max_size=25), min_size=1, max_size=8)


@hypothesis_settings
@given(texts)
def test_words_are_split_and_hashed_by_bytes(documents):
    words = split_words(pa.array(["skipped", *documents], pa.string())[1:])
    tokens = words.cut(words.starts, words.ends).to_pylist()
    assert [tokens[start:end] for start, end in pairwise(words.bounds)] == [
        words_of(text) for text in documents
    ]
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes, strict=True)))
    )


def test_long_words_differing_in_suffix_or_order_have_distinct_hashes():
    words = [
        "x" * 5000 + "a",
        "x" * 5000 + "b",
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        "a",
        "a\0",
    ]
    assert len(set(split_words(pa.array(words)).hashes)) == len(words)


@hypothesis_settings
@given(texts, st.integers(1, 5))
def test_hashed_shingle_sets_preserve_sizes_and_overlaps(documents, size):
    lowercase_words = [
        tuple(words_of((text or "").replace("A", "a"))) for text in documents
    ]
    expected_sets = [
        {
            words[start : start + size]
            for start in range(max(len(words) - size + 1, bool(words)))
        }
        for words in lowercase_words
    ]
    hashes, bounds = shingle_sets(pa.array(documents, pa.string()), size)
    hashed_sets = [set(hashes[start:end]) for start, end in pairwise(bounds)]
    assert np.diff(bounds).tolist() == [len(shingles) for shingles in expected_sets]
    assert [len(left & right) for left in hashed_sets for right in hashed_sets] == [
        len(left & right) for left in expected_sets for right in expected_sets
    ]


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    starts = np.arange(300)[:, None] * 10 * size + [0, size // 4]
    elements = mix64(
        (starts.reshape(-1, 1) + np.arange(size)).ravel().astype(np.uint64)
    )
    sketches = similarity_sketches(elements, np.arange(601) * size, 128)
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert (sketches != EMPTY_BIN).all()
    assert estimates.mean() == pytest.approx(0.6, abs=0.01)
    assert estimates.std() < 1.1 * np.sqrt(0.6 * 0.4 / 128)


def test_sketch_is_independent_of_other_sets_in_batch():
    elements = mix64(np.arange(1000, dtype=np.uint64))
    sketches = similarity_sketches(elements, np.array([0, 1, 1, 1000]), 128)
    assert (
        sketches[2] == similarity_sketches(elements[1:], np.array([0, 999]), 128)[0]
    ).all()
    assert (sketches[0] != EMPTY_BIN).all() and (sketches[1] == EMPTY_BIN).all()


@hypothesis_settings
@given(st.lists(st.integers(0, 20), min_size=1, max_size=200))
def test_wavelet_rank_counts_occurrences_before_position(symbols):
    query_symbols, positions = np.divmod(
        np.arange(21 * (len(symbols) + 1)), len(symbols) + 1
    )
    expected = [
        symbols[:position].count(symbol)
        for symbol, position in zip(query_symbols, positions, strict=True)
    ]
    assert (
        WaveletTree(np.array(symbols), 21).rank(query_symbols, positions).tolist()
        == expected
    )


def test_minimum_tree_finds_next_smaller_value_across_levels():
    rng = np.random.default_rng(0)
    values = np.append(30 - rng.geometric(0.4, 40_000).clip(max=30), -1)
    starts = rng.integers(0, len(values), 300)
    limits = rng.integers(0, 31, 300)
    expected = [
        start + np.argmax(values[start:] < limit)
        for start, limit in zip(starts, limits, strict=True)
    ]
    assert MinimumTree(values).first_below(starts, limits).tolist() == expected


@hypothesis_settings
@given(passages, passages, st.integers(1, 3), st.integers(1, 12))
def test_matching_statistics_equal_longest_match_lengths(
    indexed_passages, query_passages, min_occurrences, depth
):
    text, query = (
        [symbol for passage in corpus for symbol in (*passage, 0)]
        for corpus in ([[1, 2, 3], *indexed_passages], query_passages)
    )

    def find_longest_match_length(start):
        length = 0
        while length < depth and query[start + length]:
            pattern = query[start : start + length + 1]
            if (
                sum(
                    text[offset : offset + length + 1] == pattern
                    for offset in range(len(text))
                )
                < min_occurrences
            ):
                break
            length += 1
        return length

    index = FMIndex(np.array(text), build_suffix_array(np.array(text), depth))
    match_lengths = index.matching_statistics(
        np.array(query), np.full(len(query_passages), min_occurrences)
    )
    assert np.minimum(match_lengths, depth).tolist() == [
        find_longest_match_length(start) for start in range(len(query))
    ]


@hypothesis_settings
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=20)
)
def test_alignment_scores_match_smith_waterman(item, passage):
    def compute_reference_score(words):
        scores = np.zeros((len(item) + 1, len(words) + 1), int)
        for row, column in np.ndindex(len(item), len(words)):
            diagonal_score = scores[row, column] + (
                alignment.MATCH if item[row] == words[column] else alignment.MISMATCH
            )
            scores[row + 1, column + 1] = max(
                0,
                diagonal_score,
                max(scores[row, column + 1], scores[row + 1, column]) + alignment.GAP,
            )
        return scores.max()

    result = alignment.align(np.array(item), np.array(passage))
    assert (
        result.score
        == compute_reference_score(passage)
        == compute_reference_score(passage[result.start : result.end])
    )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_connected_components_match_reference(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(
        enumerate(components.local_connected_components(30, left, right))
    ) == find_connected_components(range(30), edges)


@pytest.mark.parametrize("vectors", [100, 10**6])
def test_hash_family_meets_recall_at_threshold_and_separates_orthogonal_vectors(
    vectors,
):
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(1).standard_normal((2000, 64, 2))
    )[0].transpose(2, 0, 1)
    family = HashFamily.for_corpus(64 * vectors, cosine=0.95, recall=0.99)
    similar = 0.95 * base + np.sqrt(1 - 0.95**2) * orthogonal
    keys = [
        family.buckets(unit_vectors).flatten().to_numpy().reshape(2000, -1)
        for unit_vectors in (base, similar, orthogonal)
    ]
    assert (keys[0] == keys[1]).any(axis=1).mean() > 0.975
    assert (keys[0] == keys[2]).mean() < max(0.05 / vectors, 1e-5)

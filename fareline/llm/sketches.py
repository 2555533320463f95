"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, FOCS 2017)."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from fareline.llm.arrays import (
    counts_to_bounds,
    mix64,
    group_indices,
    concat_ranges,
    run_bounds,
    generate_salts,
    sums,
)
from fareline.llm.words import ASCII_LOWER, split_words

EMPTY_BIN = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``size``-word shingles as sorted 64-bit hashes, and the offsets between texts.

    Only ASCII letters are lowercased. A text with fewer than ``size`` words yields a single shingle of all its
    words, and a text with no words yields none.
    """
    words = split_words(texts, ASCII_LOWER)
    hashes = words.ngrams(size)
    short_indices = np.flatnonzero((words.counts > 0) & (words.counts < size))
    starts = words.bounds[short_indices]
    lengths = words.counts[short_indices]
    salted = (
        words.hashes[concat_ranges(starts, lengths)]
        + generate_salts(size)[concat_ranges(np.zeros_like(starts), lengths)]
    )
    hashes[starts] = sums(mix64(salted), counts_to_bounds(lengths))

    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    shingles = hashes[concat_ranges(words.bounds[:-1], counts)]
    bounds = counts_to_bounds(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    distinct_indices = run_bounds(shingles, group_indices(counts))[:-1]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, bounds)


def similarity_sketches(
    elements: np.ndarray, bounds: np.ndarray, bins: int
) -> np.ndarray:
    """Compute a sketch of ``bins`` values for each set.

    Two sketches agree in a bin with probability equal to the Jaccard similarity of their sets.

    In each of the first ``bins`` rounds, every element is hashed to a bin and a value. Each of the next ``bins``
    rounds sends all elements to one bin, so no bin stays empty. A bin keeps the minimum value from the earliest
    round that reaches it. A set is finished once all its bins are filled, which takes one round for a large set.
    """
    sizes = np.diff(bounds)
    sketches = np.full((len(sizes), bins), EMPTY_BIN)
    set_ids = group_indices(sizes)
    round_salts = generate_salts(2 * bins)
    round_bits = np.uint64((2 * bins).bit_length())
    next_round = 0
    while len(elements):
        # Later rounds never overwrite earlier ones, so rounds can be batched for the remaining small sets.
        rounds = np.arange(next_round, min(2 * next_round + 1, 2 * bins))
        hashed = mix64(elements[:, None] ^ round_salts[rounds])
        bin_indices = (hashed & np.uint64(0xFFFFFFFF)) * np.uint64(bins) >> np.uint64(
            32
        )
        flat_indices = set_ids[:, None] * bins + np.where(
            rounds < bins, bin_indices.view(np.int64), rounds - bins
        )
        values = (
            rounds.view(np.uint64) << (np.uint64(64) - round_bits)
            | hashed >> round_bits
        )
        np.minimum.at(sketches.reshape(-1), flat_indices.ravel(), values.ravel())
        unfinished = (sketches == EMPTY_BIN).any(axis=1)[set_ids]
        elements = elements[unfinished]
        set_ids = set_ids[unfinished]
        next_round = next_round + len(rounds)
    return sketches


def band_keys(values: np.ndarray, n_bands: int) -> pa.ListArray:
    """Split each row of 64-bit values into ``n_bands`` equal LSH bands and return a bucket key per band."""
    n_rows, width = values.shape
    keys = (
        mix64(values.view(np.uint64) + generate_salts(width))
        .reshape(n_rows, n_bands, width // n_bands)
        .sum(axis=2)
    )
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1) * n_bands, keys.ravel().view(np.int64)
    )

"""NumPy helpers for hashing and ragged arrays."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def generate_salts(count: int) -> np.ndarray:
    """Return deterministic pseudorandom 64-bit salts for deriving ``count`` hash functions from ``mix64``."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the group sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + count - 1``."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between consecutive bounds. Empty segments sum to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[bounds]
    )


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)

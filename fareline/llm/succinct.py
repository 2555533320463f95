"""Succinct data structures with vectorized queries, thousands per call."""

import numpy as np

_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(64)], np.uint64)


class RankBitVector:
    """Packed bit vector with a precomputed rank at the start of each 64-bit word."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int32) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        return self._before.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & _LOW_BIT_MASKS.take(positions & 63)
        )


class WaveletTree:
    """Pointerless, level-wise wavelet tree that uses about 1.5 log2(alphabet_size) bits per symbol.

    Each level stores one bit of every symbol and stably partitions the symbols by that bit, zeros first.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for shift in range((alphabet_size - 1).bit_length()):
            bits = (symbols >> shift & 1).astype(bool)
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. ``positions`` may have multiple rows."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for shift, level in enumerate(self._levels):
            ones = level.ones_before(positions)
            positions = positions - ones
            positions += (symbols >> shift & 1) * (ones + level.zeros - positions)
        return positions


class MinimumTree:
    """Tree of block minima for finding the next value below a limit. The last value must be below every limit."""

    FAN_OUT = 32

    def __init__(self, values: np.ndarray) -> None:
        self._blocks = np.pad(values, (0, -len(values) % self.FAN_OUT), "edge").reshape(
            -1, self.FAN_OUT
        )
        self._above = (
            MinimumTree(self._blocks.min(axis=1)) if len(self._blocks) > 1 else None
        )

    def values(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        return self._blocks.reshape(-1)[positions]

    def first_below(self, starts: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return the first position at or after each start whose value is less than the corresponding limit."""
        block_idx, offsets = np.divmod(starts, self.FAN_OUT)
        matches = (self._blocks[block_idx] < limits[:, None]) & (
            np.arange(self.FAN_OUT) >= offsets[:, None]
        )
        unmatched = np.flatnonzero(~matches.any(axis=1))
        if len(unmatched):
            block_idx[unmatched] = self._above.first_below(
                block_idx[unmatched] + 1, limits[unmatched]
            )
            matches[unmatched] = (
                self._blocks[block_idx[unmatched]] < limits[unmatched, None]
            )
        return block_idx * self.FAN_OUT + matches.argmax(axis=1)

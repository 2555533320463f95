"""Word-level FM-index with matching statistics via backward search (Ohlebusch, Gog and Kügel, SPIRE 2010).

A text is an array of positive symbols, split into passages that are each terminated by 0. Matches never span passages.
"""

from dataclasses import dataclass

import numpy as np

from fareline.llm.arrays import counts_to_bounds
from fareline.llm.succinct import MinimumTree, WaveletTree


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array (``starts``) and its longest common prefix (LCP) array (``shared``)."""

    starts: np.ndarray
    shared: np.ndarray

    def first_occurrences(self, length: int) -> np.ndarray:
        """Return the first position of each distinct sequence of ``length`` symbols."""
        return np.minimum.reduceat(self.starts, np.flatnonzero(self.shared < length))


def build_suffix_array(text: np.ndarray, max_lcp: int) -> SuffixArray:
    """Build a suffix array by sorting on successively longer prefixes. LCP values are capped at ``max_lcp``."""
    is_terminator = text == 0
    symbols = np.where(
        is_terminator, np.cumsum(is_terminator) - 1, text + is_terminator.sum() - 1
    )
    ranks, prefix_len = symbols, 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        keys = ranks.copy()
        for offset in range(prefix_len, 63 // rank_bits * prefix_len, prefix_len):
            keys <<= rank_bits
            keys[:-offset] |= ranks[offset:]
        starts = np.argsort(keys)
        prefix_len = 63 // rank_bits * prefix_len
        is_new_key = np.diff(keys[starts]) != 0
        if is_new_key.all():
            break
        ranks = np.empty_like(keys)
        ranks[starts] = counts_to_bounds(is_new_key)

    symbols = symbols.astype(np.int32)
    lcp = np.zeros(len(text), np.int16)
    prefix_matches = np.ones(len(text) - 1, bool)
    for offset in range(min(max_lcp, len(text))):
        column = symbols[offset:].take(starts, mode="clip")
        prefix_matches &= column[1:] == column[:-1]
        lcp[1:] += prefix_matches
    return SuffixArray(starts, lcp)


class FMIndex:
    """A text's Burrows-Wheeler transform stored in a wavelet tree. The text and its suffix array are not retained."""

    def __init__(self, text: np.ndarray, suffix_array: SuffixArray) -> None:
        self._rows = len(text)
        self._smaller = counts_to_bounds(np.bincount(text))
        self._transform = WaveletTree(
            text[suffix_array.starts - 1], len(self._smaller) - 1
        )
        padded_lcp = np.concatenate(
            [[-1], suffix_array.shared[1:], [-1]], dtype=np.int16
        )
        self._downwards = MinimumTree(padded_lcp)
        self._upwards = MinimumTree(padded_lcp[::-1])

    def matching_statistics(
        self, text: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of a text over the index's alphabet.

        A match for passage ``i`` must occur at least ``min_counts[i]`` times; use 2 to exclude the self-match of an
        indexed passage. Lengths are exact up to the suffix array's LCP cap; longer matches report at least the cap.
        All passages are searched in one batch, each from right to left.
        """
        lengths = np.zeros(len(text), np.int32)
        pos = np.flatnonzero(text == 0) - 1
        intervals = np.repeat([[0], [self._rows]], len(pos), axis=1)
        match_len = np.zeros(len(pos), np.int32)
        while len(active := np.flatnonzero(text[pos])):
            pos = pos[active]
            intervals = intervals.take(active, axis=1)
            match_len = match_len[active]
            min_counts = min_counts[active]
            extended = self._smaller[text[pos]] + self._transform.rank(
                text[pos], intervals
            )
            can_extend = extended[1] - extended[0] >= min_counts
            intervals = np.where(can_extend, extended, intervals)
            match_len = match_len + can_extend
            lengths[pos] = match_len
            must_shorten = ~can_extend & (match_len > 0)
            pos = pos - ~must_shorten
            intervals[:, must_shorten], match_len[must_shorten] = self._shorten(
                *intervals[:, must_shorten]
            )
        return lengths

    def _shorten(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Truncate each match until its suffix array interval widens, and return the new interval and match length."""
        length = np.maximum(self._downwards.values(low), self._downwards.values(high))
        low = self._rows - self._upwards.first_below(self._rows - low, length)
        return np.array([low, self._downwards.first_below(high, length)]), length

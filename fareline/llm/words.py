"""Vectorized word tokenization and n-gram hashing over UTF-8 bytes.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Words are never materialized as Python strings.
"""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from fareline.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_bounds,
    mix64,
    group_indices,
    concat_ranges,
    sums,
)

ASCII_LOWER = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]`` and has the words ``bounds[i]:bounds[i + 1]``.
    Word ``j`` is ``data[starts[j]:ends[j]]``. ``data`` ends in eight bytes of padding.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte chunks."""
        lengths = self.ends - self.starts
        hashes = self._hash_piece(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, extra_chunks)
        chunk_offsets = concat_ranges(np.ones_like(long_words), extra_chunks) << 3
        hashes[long_words] += sums(
            self._hash_piece(
                self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
            ),
            counts_to_bounds(extra_chunks),
        )
        return hashes

    def ngrams(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words starting at each word. See ``ngram_starts`` for the valid positions."""
        hashes, covered = self.hashes.copy(), 1
        while covered < size:
            step = min(covered, size - covered)
            hashes[:-step] = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
            covered += step
        return hashes

    def ngram_starts(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram that lies within a single text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return group_indices(counts), concat_ranges(self.bounds[:-1], counts)

    def cut(
        self, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray | None = None
    ) -> pa.Array:
        """Extract byte ranges as strings: one per range, or one per group of ranges if ``bounds`` is given."""
        offsets = counts_to_bounds(ends - starts).astype(np.int32)
        offsets = offsets if bounds is None else offsets[bounds]
        source = memoryview(self.data)
        joined = b"".join(
            source[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        )
        return pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(joined)
        )

    def _hash_piece(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        chunks = uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(chunks + remaining.view(np.uint64) * GOLDEN_GAMMA)


def split_words(
    texts: pa.Array, translation_table: bytes | None = None
) -> TokenizedTexts:
    """Tokenize ``texts`` after mapping their bytes through ``translation_table``. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, byte_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    raw = byte_buffer[offsets[0] : offsets[-1]].to_pybytes() if byte_buffer else b""
    data = np.frombuffer(raw.translate(translation_table) + b" " * 8, np.uint8)
    offsets = offsets - offsets[0]

    in_word = (data != 32) & (data - np.uint8(9) > 4)
    continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1]])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1
    return TokenizedTexts(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def count_words(texts: pa.Array) -> pa.Array:
    """Return the number of words in each text."""
    return pa.array(split_words(texts).counts)

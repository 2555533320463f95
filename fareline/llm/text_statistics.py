"""Document-level statistics for quality filtering in any language that separates words with spaces."""

import string

import numpy as np
import pyarrow as pa

from fareline.llm.arrays import mix64, group_indices, run_bounds, sums
from fareline.llm.words import TokenizedTexts, split_words

STATISTICS = (
    "bytes",
    "words",
    "bytes_per_word",
    "words_per_line",
    "upper_case_share",
    "digit_share",
    "symbol_share",
    "non_letter_share",
    "short_word_share",
    "long_word_share",
    "capitalised_word_share",
    "symbol_start_share",
    "symbol_end_share",
    "stop_end_share",
    "stuttered_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "distinct_phrase_share",
    "distinct_line_share",
    "finished_line_share",
)

LETTER, UPPER, DIGIT, STOP, SYMBOL, SPACE = range(6)


def _build_byte_classes() -> np.ndarray:
    """Build the lookup table from byte value to character class. Non-ASCII bytes count as letters."""
    classes = np.full(256, LETTER, np.uint8)
    classes[:128] = SYMBOL
    class_chars = (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        ".,;:?'\"()-",
        string.whitespace,
    )
    for byte_class, characters in zip(
        (LETTER, UPPER, DIGIT, STOP, SPACE), class_chars, strict=True
    ):
        classes[list(characters.encode())] = byte_class
    return classes


_BYTE_CLASSES = _build_byte_classes()


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and the columns in ``STATISTICS``. Ratios over zero items are 0."""
    words = split_words(texts)
    classes = _BYTE_CLASSES.take(words.data)
    lengths = words.ends - words.starts
    first_class = classes[words.starts]
    last_class = classes[words.ends - 1]
    word_to_text = group_indices(words.counts)
    word_count = np.maximum(words.counts, 1)
    word_bytes = sums(lengths, words.bounds)

    def byte_ratio(byte_class: int) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(classes == byte_class), words.offsets)
        ) / np.maximum(word_bytes, 1)

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return sums(mask, words.bounds) / word_count

    def distinct_ngram_ratio(size: int) -> np.ndarray:
        text_idx, starts = words.ngram_starts(size)
        return _diversity_ratios(words.ngrams(size)[starts], text_idx, len(texts))[0]

    bigram_to_text, bigram_starts = words.ngram_starts(2)
    adjacent_repeats = np.bincount(
        bigram_to_text[words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]],
        minlength=len(texts),
    )
    distinct_word_ratio, top_word_ratio = _diversity_ratios(
        words.hashes, word_to_text, len(texts)
    )
    line_bounds = _line_bounds(words)
    line_to_text = word_to_text[line_bounds[:-1]]
    line_count = np.maximum(np.bincount(line_to_text, minlength=len(texts)), 1)
    punctuated_lines = np.bincount(
        line_to_text[last_class[line_bounds[1:] - 1] == STOP], minlength=len(texts)
    )
    digit_ratio = byte_ratio(DIGIT)
    symbol_ratio = byte_ratio(SYMBOL)
    columns = {
        "bytes": np.diff(words.offsets),
        "words": words.counts,
        "bytes_per_word": word_bytes / word_count,
        "words_per_line": words.counts / line_count,
        "upper_case_share": byte_ratio(UPPER),
        "digit_share": digit_ratio,
        "symbol_share": symbol_ratio,
        "non_letter_share": digit_ratio + symbol_ratio + byte_ratio(STOP),
        "short_word_share": word_ratio((lengths <= 3) & (first_class <= UPPER)),
        "long_word_share": word_ratio(lengths > 20),
        "capitalised_word_share": word_ratio(first_class == UPPER),
        "symbol_start_share": word_ratio(first_class == SYMBOL),
        "symbol_end_share": word_ratio(last_class == SYMBOL),
        "stop_end_share": word_ratio(last_class == STOP),
        "stuttered_word_share": adjacent_repeats / word_count,
        "distinct_word_share": distinct_word_ratio,
        "top_word_share": top_word_ratio,
        "distinct_pair_share": distinct_ngram_ratio(2),
        "distinct_phrase_share": distinct_ngram_ratio(4),
        "distinct_line_share": _diversity_ratios(
            mix64(sums(words.hashes, line_bounds)), line_to_text, len(texts)
        )[0],
        "finished_line_share": punctuated_lines / line_count,
    }
    return np.column_stack([columns[name] for name in STATISTICS])


def _line_bounds(words: TokenizedTexts) -> np.ndarray:
    """Return the boundaries of the non-blank lines as word indices."""
    return np.union1d(
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n"))),
        words.bounds,
    )


def _diversity_ratios(
    hashes: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct item count and highest item frequency, both divided by its total item count."""
    text_bits = np.uint64(max(num_texts.bit_length(), 1))
    runs = run_bounds(
        np.sort(
            text_idx.view(np.uint64) << (np.uint64(64) - text_bits)
            | hashes >> text_bits
        )
    )
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, text_idx[runs[:-1]], np.diff(runs))
    item_counts = np.maximum(np.bincount(text_idx, minlength=num_texts), 1)
    return (
        np.bincount(text_idx[runs[:-1]], minlength=num_texts) / item_counts,
        max_counts / item_counts,
    )

"""Per-task steps of repeated passage detection: anchor windows, split passages into pieces, and search a shard.

A window is identified by the index of its first word. A passage is a text together with ``first``, the offset
of its first word in the source document.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareline.llm.arrays import (
    counts_to_bounds,
    group_indices,
    concat_ranges,
    run_bounds,
)
from fareline.llm.fm_index import FMIndex, build_suffix_array
from fareline.llm.words import split_words

# The search is vectorized across pieces, one word per step, so many short pieces are faster than a few long ones.
PIECE_WINDOWS = 208

ANCHOR_SCHEMA = "anchor long, passage long, start int, windows int, recurs boolean"
PIECE_SCHEMA = "digest binary, first int, owner long, text string"
FINDING_SCHEMA = "digest binary, first int, words int, text string"


def anchor_windows(
    window: int, anchor_words: int, passages: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the runs of consecutive windows that share an anchor.

    A window's anchor is its minimizer: the smallest hash among its n-grams of ``anchor_words`` words. Identical
    windows have the same anchor. ``recurs`` indicates that the anchor occurs more than once within the run.
    """
    words = split_words(passages["text"])
    hashes = words.ngrams(anchor_words)
    index_mask = np.uint64(0xFFFFFFFF)
    minimizers = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    ngrams_per_window = window - anchor_words + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    passage_idx, window_starts = words.ngram_starts(window)
    anchor_idx = (minimizers[window_starts] & index_mask).view(np.int64)
    runs = run_bounds(hashes[anchor_idx], passage_idx)
    first_window = runs[:-1]
    last_window = runs[1:] - 1
    return pa.record_batch(
        {
            "anchor": hashes[anchor_idx[first_window]].view(np.int64),
            "passage": passages["passage"].take(passage_idx[first_window]),
            "start": (
                window_starts[first_window] - words.bounds[passage_idx[first_window]]
            ).astype(np.int32),
            "windows": np.diff(runs).astype(np.int32),
            "recurs": anchor_idx[first_window] != anchor_idx[last_window],
        }
    )


def cut_pieces(window: int, passages: pa.RecordBatch) -> pa.RecordBatch:
    """Split the passages' window ``spans`` into overlapping text pieces, so each window is in exactly one piece."""
    words = split_words(passages["text"])
    spans = passages["spans"].flatten()
    passage_idx = group_indices(passages["spans"].value_lengths().to_numpy())
    span_starts = spans.field("start").to_numpy()
    span_ends = np.minimum(
        spans.field("end").to_numpy(), words.counts[passage_idx] - window + 1
    )
    piece_counts = np.maximum(-((span_starts - span_ends) // PIECE_WINDOWS), 0)
    span_idx = group_indices(piece_counts)
    passage_idx = passage_idx[span_idx]
    first_word = span_starts[span_idx] + PIECE_WINDOWS * concat_ranges(
        np.zeros_like(piece_counts), piece_counts
    )
    last_word = np.minimum(first_word + PIECE_WINDOWS, span_ends[span_idx]) + window - 2
    passage_offsets = words.bounds[passage_idx]
    return pa.record_batch(
        {
            "digest": passages["digest"].take(passage_idx),
            "first": (passages["first"].to_numpy()[passage_idx] + first_word).astype(
                np.int32
            ),
            "owner": spans.field("owner").take(span_idx),
            "text": words.cut(
                words.starts[passage_offsets + first_word],
                words.ends[passage_offsets + last_word],
            ),
        }
    )


def search_shard(window: int, pieces: pa.Table) -> pa.Table:
    """Build an FM-index over a shard's pieces and query it with the same pieces to find repeats.

    Rows with null text are spans of repeated words. Rows with text are passages for the next round: they contain
    each distinct window of the ``split`` pieces once, since it may have duplicates in other shards.
    """
    word_lists = pc.ascii_split_whitespace(pieces["text"].combine_chunks())
    words = word_lists.flatten()
    word_counts = word_lists.value_lengths().to_numpy()
    token_ids = np.insert(
        words.dictionary_encode().indices.to_numpy() + 1, np.cumsum(word_counts), 0
    )
    piece_idx = group_indices(word_counts + 1)
    piece_starts = counts_to_bounds(word_counts + 1)

    suffix_array = build_suffix_array(token_ids, window)
    min_occurrences = np.where(pieces["copies"].to_numpy() > 1, 1, 2)
    is_repeated = (
        FMIndex(token_ids, suffix_array).matching_statistics(token_ids, min_occurrences)
        >= window
    )

    distinct_starts = np.sort(suffix_array.first_occurrences(window))
    needs_next_round = pieces["split"].to_numpy()[piece_idx[distinct_starts]] & (
        distinct_starts + window < piece_starts[piece_idx[distinct_starts] + 1]
    )

    def merge_windows(window_starts: np.ndarray, with_text: bool) -> pa.Table:
        runs = run_bounds(window_starts - np.arange(len(window_starts)))
        starts = window_starts[runs[:-1]]
        lengths = np.diff(runs) + window - 1
        texts = pa.nulls(len(starts), pa.string())
        if with_text:
            span_words = pa.ListArray.from_arrays(
                counts_to_bounds(lengths),
                words.take(concat_ranges(starts - piece_idx[starts], lengths)),
            )
            texts = pc.binary_join(span_words, " ")
        first_word = (
            pieces["first"].to_numpy()[piece_idx[starts]]
            + starts
            - piece_starts[piece_idx[starts]]
        )
        digests = pieces["digest"].take(piece_idx[starts])
        return pa.table(
            {
                "digest": digests,
                "first": first_word.astype(np.int32),
                "words": lengths.astype(np.int32),
                "text": texts,
            }
        )

    return pa.concat_tables(
        [
            merge_windows(np.flatnonzero(is_repeated), False),
            merge_windows(distinct_starts[needs_next_round], True),
        ]
    )


def cut_out(texts: pa.Array, stretches: pa.ListArray) -> pa.StructArray:
    """Remove the word spans in ``stretches`` (first, words) from each text, along with their trailing whitespace."""
    words = split_words(texts)
    spans = stretches.flatten()
    span_starts = (
        words.bounds[group_indices(stretches.value_lengths().fill_null(0).to_numpy())]
        + spans.field("first").to_numpy()
    )
    span_ends = span_starts + spans.field("words").to_numpy()
    start_counts, end_counts = (
        np.bincount(word_idx, minlength=len(words.starts) + 1)
        for word_idx in (span_starts, span_ends)
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    text_idx = group_indices(words.counts)

    runs = run_bounds(is_removed, text_idx)
    gap_starts = runs[:-1][is_removed[runs[:-1]]]
    gap_ends = runs[1:][is_removed[runs[:-1]]]
    gap_text_idx = text_idx[gap_starts]
    gap_end_offsets = np.minimum(
        np.append(words.starts, len(words.data))[gap_ends],
        words.offsets[gap_text_idx + 1],
    )
    retained_starts = np.sort(np.append(words.offsets[:-1], gap_end_offsets))
    retained_ends = np.sort(np.append(words.offsets[1:], words.starts[gap_starts]))
    gap_counts = np.bincount(gap_text_idx, minlength=len(texts))
    removed_spans = pa.StructArray.from_arrays(
        [
            gap_starts - words.bounds[gap_text_idx],
            gap_ends - words.bounds[gap_text_idx],
        ],
        ["start", "end"],
    )
    return pa.StructArray.from_arrays(
        [
            words.cut(retained_starts, retained_ends, counts_to_bounds(gap_counts + 1)),
            words.counts,
            np.bincount(text_idx[is_removed], minlength=len(texts)),
            pa.ListArray.from_arrays(counts_to_bounds(gap_counts), removed_spans),
        ],
        ["text", "n_words", "n_removed", "removed"],
    )

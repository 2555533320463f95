"""Smith-Waterman local alignment of word sequences."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each DP cell is packed as score * _SCORE_SCALE + alignment start index, so no traceback is needed.
_SCORE_SCALE = 1 << 32


class Alignment(NamedTuple):
    """An alignment score and the matching word span ``start:end`` in the passage."""

    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment of ``query`` and ``passage``, computing the DP matrix row by row."""
    zero_score_row = np.arange(len(passage) + 1)
    gap_penalties = zero_score_row * (GAP * _SCORE_SCALE)
    row, best = zero_score_row, Alignment(0, 0, 0)
    for word in query:
        cells = np.maximum(zero_score_row, row + GAP * _SCORE_SCALE)
        np.maximum(
            cells[1:],
            row[:-1]
            + np.where(passage == word, MATCH * _SCORE_SCALE, MISMATCH * _SCORE_SCALE),
            out=cells[1:],
        )
        # The gap penalty is linear, so skipping passage words reduces to a cumulative maximum.
        row = np.maximum.accumulate(cells - gap_penalties) + gap_penalties
        end = int(row.argmax())
        score, start = divmod(int(row[end]), _SCORE_SCALE)
        if score > best.score:
            best = Alignment(score, start, end)
    return best


def align_near_seeds(
    query: np.ndarray, document: np.ndarray, diagonals: np.ndarray
) -> Alignment:
    """Return the best alignment within one query length of the candidate spans starting at the seed ``diagonals``."""
    diagonals = np.sort(diagonals)
    best = Alignment(0, 0, 0)
    for cluster in np.split(
        diagonals, np.flatnonzero(np.diff(diagonals) > 3 * len(query)) + 1
    ):
        window_start = max(int(cluster[0]) - len(query), 0)
        candidate = align(
            query, document[window_start : int(cluster[-1]) + 2 * len(query)]
        )
        if candidate.score > best.score:
            best = Alignment(
                candidate.score,
                window_start + candidate.start,
                window_start + candidate.end,
            )
    return best

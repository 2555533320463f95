"""Detect and mask personal data (PII) with a weakly supervised classifier.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each one.
Expectation-maximization estimates each labeler's accuracy from the votes across the corpus. The weighted votes
then train a span classifier, which also uses a span's shape and the words in and around it as features.
"""

import re
import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm import weak_supervision
from fareline.llm.labelers import CUES, LABELERS, Candidate, Gazetteers
from fareline.llm.personal_spans import (
    KINDS,
    Span,
    find_candidate_spans,
    find_certain_spans,
    replace_spans,
)
from fareline.llm.tasks import flat_map_texts, map_texts, sanitize_text
from fareline.sources.workspace import materialize

FEATURE_SLOTS = 1 << 17

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "certain": pa.bool_(),
        }
    )
)
_LETTER_RUN = re.compile(r"[^\W\d_]+")
_DIGIT = re.compile(r"\d")


@dataclass(frozen=True)
class SpanModel:
    """A fitted span classifier, with estimated labeler accuracies keyed by labeler name."""

    gazetteers: Gazetteers
    reliabilities: dict[str, float]
    weights: np.ndarray

    def find(self, text: str) -> list[Span]:
        """Return the ``certain`` spans and the candidates the classifier accepts, sorted by kind and then start."""
        spans = find_candidate_spans(text, CUES["name"])
        accepted = [
            span
            for span in spans
            if span.certain or self._log_odds(Candidate.at(text, span)) > 0
        ]
        return sorted(accepted, key=lambda span: (KINDS.index(span.kind), span.start))

    def mask(self, text: str) -> str:
        """Mask the detected spans. Masking can separate adjacent numbers, so the result is scanned again."""
        spans = self.find(text)
        while spans:
            text = replace_spans(text, spans, lambda span: f"[{span.kind.upper()}]")
            spans = find_certain_spans(text)
        return text

    def _log_odds(self, candidate: Candidate) -> float:
        return self.weights[
            _features(candidate, _apply_labelers(candidate, self.gazetteers))
        ].sum()


def fit_span_model(
    documents: DataFrame,
    gazetteers: Gazetteers = Gazetteers(),
    examples_per_pattern: int = 200,
    text_col: str = "text",
) -> SpanModel:
    """Fit the span classifier in a single pass over the corpus.

    Labeler accuracies are estimated from the vote pattern counts of all candidates. The classifier is trained on at
    most ``examples_per_pattern`` distinct candidates per kind and pattern, sampled by hash. The number of patterns
    depends only on the labelers. If there are no candidates, the fitted model detects only ``certain`` spans.
    """
    texts = documents.select(sanitize_text(text_col).alias("text"))
    candidate_votes = flat_map_texts(
        texts,
        partial(_vote, gazetteers),
        "kind string, votes array<tinyint>, features array<int>",
    )
    candidate_votes = materialize(
        candidate_votes.groupBy(candidate_votes.columns).agg(
            F.count("*").alias("times")
        ),
        "span-votes",
    )

    pattern_counts = sorted(
        candidate_votes.groupBy("votes").agg(F.sum("times")).collect()
    )
    accuracies = weak_supervision.estimate_reliabilities(
        votes=_vote_matrix([votes for votes, _ in pattern_counts]),
        counts=np.array([count for _, count in pattern_counts]),
        assumed=np.array([*LABELERS.values()]),
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("kind", "votes").orderBy(F.xxhash64("features"))
    )
    examples = sorted(
        candidate_votes.withColumn("drawn", sample_rank)
        .filter(F.col("drawn") <= examples_per_pattern)
        .collect()
    )
    weights = weak_supervision.fit_logistic(
        np.array(
            [feature for example in examples for feature in example.features], np.int64
        ),
        np.array([len(example.features) for example in examples], np.int64),
        weak_supervision.soft_labels(
            _vote_matrix([example.votes for example in examples]), accuracies
        ),
        FEATURE_SLOTS,
    )
    labeler_names = [labeler.__name__ for labeler in LABELERS]
    return SpanModel(
        gazetteers, dict(zip(labeler_names, accuracies.tolist(), strict=True)), weights
    )


def with_personal_data(
    documents: DataFrame, model: SpanModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``spans`` column with each detection's kind, start and end in code points, and ``certain`` flag.

    Replaces any existing column of that name and requires no shuffle. All rows are preserved, including duplicates.
    Texts are scanned in full; null or empty texts have no spans. Spans of different kinds may overlap. Candidates
    with a probability of exactly 0.5 are rejected, and empty input produces no rows.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array([model.find(text) for text in texts.to_pylist()], _SPANS_TYPE)

    return_type = "array<struct<kind: string, start: int, end: int, certain: boolean>>"
    return documents.withColumn(
        "spans",
        map_texts(
            documents.sparkSession, find_spans, return_type, sanitize_text(text_col)
        ),
    )


def mask_personal_data(
    documents: DataFrame, model: SpanModel, text_col: str = "text"
) -> DataFrame:
    """Replace each detected span with its kind, e.g. ``[EMAIL]``. Null texts and all other data are unchanged."""

    def mask_texts(texts: pa.Array) -> pa.Array:
        return pa.array([model.mask(text) for text in texts.to_pylist()], pa.string())

    masked_text = map_texts(
        documents.sparkSession, mask_texts, "string", sanitize_text(text_col)
    )
    return documents.withColumn(
        text_col, F.when(F.col(text_col).isNotNull(), masked_text)
    )


def _vote(gazetteers: Gazetteers, texts: pa.RecordBatch) -> pa.RecordBatch:
    candidates = [
        Candidate.at(text, span)
        for text in texts["text"].to_pylist()
        for span in find_candidate_spans(text, CUES["name"])
    ]
    votes = [_apply_labelers(candidate, gazetteers) for candidate in candidates]
    return pa.record_batch(
        {
            "kind": pa.array(
                [candidate.span.kind for candidate in candidates], pa.string()
            ),
            "votes": pa.array(votes, pa.list_(pa.int8())),
            "features": pa.array(
                map(_features, candidates, votes), pa.list_(pa.int32())
            ),
        }
    )


def _apply_labelers(candidate: Candidate, gazetteers: Gazetteers) -> list[int]:
    return [labeler(candidate, gazetteers) for labeler in LABELERS]


def _vote_matrix(rows: list[list[int]]) -> np.ndarray:
    return np.array(rows, np.int64).reshape(-1, len(LABELERS))


def _features(candidate: Candidate, votes: list[int]) -> list[int]:
    feature_names = [
        f"kind {candidate.span.kind}",
        f"shape {_DIGIT.sub('9', _LETTER_RUN.sub('a', candidate.text))}",
        *(f"vote {labeler} {vote}" for labeler, vote in enumerate(votes) if vote),
        *(f"word {word}" for word in candidate.words[:1] + candidate.words[-1:]),
        *(f"before {word}" for word in candidate.before[-2:]),
        *(f"after {word}" for word in candidate.after),
    ]
    return [zlib.crc32(name.encode()) % FEATURE_SLOTS for name in feature_names]

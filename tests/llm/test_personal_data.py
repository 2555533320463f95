"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareline.llm.personal_data import (
    fit_span_model,
    mask_personal_data,
    with_personal_data,
)
from fareline.llm.personal_spans import find_candidate_spans, find_certain_spans
from fareline.llm.weak_supervision import estimate_reliabilities
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import generate_text, create_df, with_conflicting_columns

TEXT_FRAGMENTS = [
    "a",
    "é",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "0",
    "25",
    "256",
    "1.2",
    "b.c",
    "4111111111111111",
    "555 0100",
]

# Pairs of (sentence template, PII type of the value in braces). The type is None for non-PII values.
SENTENCES = [
    ("write to {ann.lee@example.org} soon", "email"),
    ("or {ann [at] example [dot] org} instead", "email"),
    ("from {192.0.2.#} today", "ip"),
    ("please call {(202) 555-01##} now", "phone"),
    ("phone {030 55501##} please", "number"),
    ("my card {4### #### #### ####} expired", "card"),
    ("the ssn {9##-##-####} was", "national_id"),
    ("pay into {DE89 3704 0044 0532 0130 00} by", "account"),
    ("was born {0#/1#/198#} in", "birth_date"),
    ("who lives at {1# Mill Street} now", "address"),
    ("said {Mary Johnson} then", "name"),
    ("Contact {Peter Quill} about it", "name"),
    ("ask Dr. {Okonkwo} first", "name"),
    ("order {202-555-01##} shipped", None),
    ("about {1#######} people came", None),
    ("released {2021-0#-1#} with", None),
    ("under the {General Public License} only", None),
    ("near {Thomas Park} again", None),
    ("in {Great Sandy Desert} it", None),
    ("like {0000 0000 0000 0001} for one", None),
]


def find_expected_matches(text):
    def extract_digits(match):
        return [int(char) for char in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(digits[::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span(), True)
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def example(seed):
    rng = random.Random(seed)
    template, pii_type = SENTENCES[seed % len(SENTENCES)]
    prefix, value, suffix = re.split(
        "[{}]", re.sub("#", lambda _: str(rng.randint(1, 9)), template)
    )
    prefix = f"🚕 {generate_text(seed, 20)} {prefix}"
    return f"{prefix}{value}{suffix} {generate_text(-seed, 20)}", (
        [(pii_type, len(prefix), len(prefix + value))] if pii_type else []
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(
        create_df(spark, [(seed, example(seed)[0]) for seed in range(600)])
    )


@settings(deadline=None, derandomize=True, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_certain_spans_match_reference_implementation(text):
    assert find_certain_spans(text) == find_expected_matches(text)


@pytest.mark.parametrize(
    "piece", ["a", "1", "1 ", "0.", "a@", "@a.", "+1 ", "Aa ", "a(at)", "AB12 "]
)
def test_scans_long_repetitive_text_in_linear_time(piece):
    text = piece * 60_000 + "\n; ann@example.org"
    assert ("email", len(text) - 15, len(text), True) in find_candidate_spans(
        text, frozenset()
    )


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    agreement = np.where(rng.random((50_000, 4)) < true_reliabilities, 1, -1)
    votes = (
        rng.choice([-1, 1], (50_000, 1)) * agreement * (rng.random((50_000, 4)) < 0.6)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts, np.full(4, 0.7)) == pytest.approx(
        true_reliabilities, abs=0.02
    )


def test_detected_spans_match_held_out_labels(spark, model):
    held_out = {seed: example(seed) for seed in range(1000, 1400)}
    predictions = with_personal_data(
        create_df(spark, [(seed, text) for seed, (text, _) in held_out.items()]), model
    ).collect()
    mismatches = [
        SENTENCES[row.doc_id % len(SENTENCES)]
        for row in predictions
        if [span[:3] for span in row.spans] != held_out[row.doc_id][1]
    ]
    assert len(mismatches) <= 0.02 * len(held_out), set(mismatches)


def test_masks_edge_case_rows(spark, model):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "é a@b.org, 10.0.0.1."),
        *[(3, "+4222222222222 x")] * 2,
        (4, f"{long_text} a@b.org"),
    ]
    documents_df = with_conflicting_columns(create_df(spark, rows))
    masked_df = mask_personal_data(documents_df, model)
    assert masked_df.columns == documents_df.columns
    expected = [
        (1, None),
        (2, ""),
        (None, "é [EMAIL], [IP]."),
        *[(3, "[PHONE] x")] * 2,
        (4, f"{long_text} [EMAIL]"),
    ]
    assert collect_sorted_rows(masked_df, "doc_id", "text") == sort_rows(expected)


def test_masks_number_exposed_by_previous_masking_pass(model):
    assert model.mask("+44 20 7946 095 4111111111111111") == "[PHONE] [CARD]"


def test_model_fit_on_empty_corpus_finds_certain_spans(spark):
    model = fit_span_model(create_df(spark, []))
    assert model.find("Mary Johnson, a@b.org") == [("email", 14, 21, True)]
    assert with_personal_data(create_df(spark, []), model).collect() == []

"""Tests for decontamination, using synthetic benchmark items embedded in synthetic documents."""

import re

import numpy as np
import pytest

from fareline.llm.alignment import MATCH, align
from fareline.llm.decontamination import (
    MatchingConfig,
    drop_contaminated,
    with_benchmark_matches,
)
from fareline.sources.workspace import BROADCAST_LIMIT_SETTING
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    replace_words,
    generate_text,
    create_df,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id string, text string"
INSTRUCTION = "Read the following question with great care and then choose the one best answer from those below:"
QUESTION = generate_text(1, 40)
SHORT = generate_text(2, 14)
BENCHMARK = [
    ("question", QUESTION),
    ("short", SHORT),
    *(
        (f"quiz{seed}", f"{INSTRUCTION} {generate_text(seed, 30)}")
        for seed in range(10, 40)
    ),
]


def embed_passage(passage, seed):
    return f"{generate_text(seed, 150)}\n{passage} {generate_text(seed + 1000, 150)}"


@pytest.fixture(scope="module")
def texts():
    words = QUESTION.split()
    contaminated = [
        QUESTION,
        "“" + QUESTION.upper().replace(" ", ",\n") + "”",
        replace_words(QUESTION, 8, seed=1),
        " ".join(
            [
                *words[:9],
                "quite",
                "so",
                *words[9:18],
                *words[20:29],
                "rather",
                *words[29:],
            ]
        ),
        f"{SHORT} and then {replace_words(QUESTION, 2, seed=2)}",
        *[replace_words(SHORT, 3, seed=3)] * 150,
    ]
    clean = [
        " ".join(words[:6]),
        " ".join(reversed(words)),
        *[INSTRUCTION] * 20,
        *[""] * 50,
    ]
    documents = [
        embed_passage(passage, seed)
        for seed, passage in enumerate(contaminated + clean, 100)
    ]
    return [*documents, f"{generate_text(5, 120_000)} {SHORT}"]


@pytest.fixture(scope="module")
def matches(spark, texts):
    result = with_benchmark_matches(
        create_df(spark, enumerate(texts)), create_df(spark, BENCHMARK, ITEMS_SCHEMA)
    )
    return dict(result.select("doc_id", "matches").collect())


def test_detects_exact_reformatted_edited_and_repeated_copies_without_false_positives(
    texts, matches
):
    item_ids_by_doc = {
        doc_id: [match.item_id for match in doc_matches]
        for doc_id, doc_matches in matches.items()
        if doc_matches
    }
    expected_short = dict.fromkeys([*range(5, 155), len(texts) - 1], ["short"])
    assert (
        item_ids_by_doc
        == dict.fromkeys(range(4), ["question"])
        | {4: ["short", "question"]}
        | expected_short
    )
    assert [tuple(matches[doc_id][0]) for doc_id in (0, 1)] == [
        ("question", 1.0, 150, 190)
    ] * 2


def test_scores_match_full_document_alignment(texts, matches):
    def tokenize(text):
        return np.array(re.findall(r"\w+", text.lower()))

    for doc_id in range(10):
        for match in matches[doc_id]:
            item_tokens = tokenize(dict(BENCHMARK)[match.item_id])
            assert match.score == align(item_tokens, tokenize(texts[doc_id])).score / (
                MATCH * len(item_tokens)
            )


@pytest.mark.parametrize(
    "matching",
    [MatchingConfig(), MatchingConfig(max_chance=0)],
    ids=["rare seeds", "rarest seeds only"],
)
def test_shared_passage_matches_all_its_items_and_shared_instruction_matches_none(
    spark, matching
):
    # Each spec is (passage word count, per-item question word count, number of items, prefix).
    specs = [
        (200, 10, 20, ""),
        (200, 10, 21, ""),
        (200, 10, 60, INSTRUCTION),
        (60, 150, 25, ""),
        (20, 10, 25, ""),
    ]
    passages = [
        generate_text(2000 + index, spec[0]) for index, spec in enumerate(specs)
    ]
    items = [
        (
            f"{index}-{item_index:02}",
            f"{prefix} {passages[index]} {generate_text(3000 + 100 * index + item_index, question_length)}",
        )
        for index, (_, question_length, num_items, prefix) in enumerate(specs)
        for item_index in range(num_items)
    ]
    embedded_passages = [
        *passages,
        replace_words(passages[1], 20, seed=4),
        INSTRUCTION,
        "",
    ]
    documents = create_df(
        spark,
        [
            (doc_id, embed_passage(passage, 500 + doc_id))
            for doc_id, passage in enumerate(embedded_passages)
        ],
    )
    benchmark = create_df(spark, BENCHMARK + items, ITEMS_SCHEMA)
    matches_by_doc = dict(
        with_benchmark_matches(documents, benchmark, matching)
        .select("doc_id", "matches")
        .collect()
    )

    assert [
        len(matches_by_doc[doc_id]) for doc_id in range(len(embedded_passages))
    ] == [20, 21, 60, 25, 25, 21, 0, 0]
    assert all(
        match.item_id.startswith(f"{doc_id}-")
        for doc_id in range(len(specs))
        for match in matches_by_doc[doc_id]
    )
    assert min(match.score for match in matches_by_doc[1]) == 200 / 210
    assert collect_sorted_rows(
        drop_contaminated(documents, benchmark, matching), "doc_id"
    ) == [(6,), (7,)]


@pytest.mark.parametrize(
    "settings", [{}, {BROADCAST_LIMIT_SETTING: "0"}], ids=["broadcast", "shuffled"]
)
def test_handles_edge_case_documents_and_items(spark, configure, settings):
    configure(settings)
    benchmark = create_df(
        spark,
        [
            ("b", SHORT),
            ("a", SHORT),
            (None, QUESTION),
            ("none", None),
            ("blank", " "),
            ("tiny", "the of"),
        ],
        ITEMS_SCHEMA,
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "the of"),
        *[(3, generate_text(9, 40))] * 2,
    ]
    documents = with_conflicting_columns(
        create_df(spark, [*clean_rows, (None, SHORT), (3, QUESTION), *[(4, SHORT)] * 2])
    )
    decontaminated = drop_contaminated(documents, benchmark)
    assert decontaminated.columns == documents.columns
    assert collect_sorted_rows(decontaminated, "doc_id", "text") == sort_rows(
        clean_rows
    )


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            create_df(spark, []), create_df(spark, BENCHMARK, ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        drop_contaminated(
            create_df(spark, [(1, SHORT)]), create_df(spark, [], ITEMS_SCHEMA)
        )
    ) == [(1, SHORT)]

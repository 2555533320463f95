"""Tests for repeated passage removal against a brute-force count of every sliding window."""

import random
from collections import Counter

import pytest

from fareline.llm.repeated_passages import RepeatConfig, remove_repeated_passages
from fareline.sources.workspace import BROADCAST_LIMIT_SETTING
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    replace_words,
    generate_text,
    create_df,
    with_conflicting_columns,
    words_of,
)


def brute_force_passage_removal(rows, window):
    tokenized_docs = [(doc_id, tuple(words_of(text))) for doc_id, text in rows]
    window_counts = Counter(
        words[start : start + window]
        for _, words in tokenized_docs
        for start in range(len(words) - window + 1)
    )
    expected = []
    for doc_id, words in tokenized_docs:
        repeat_starts = [
            start
            for start in range(len(words) - window + 1)
            if window_counts[words[start : start + window]] > 1
        ]
        removed_indices = {
            start + offset for start in repeat_starts for offset in range(window)
        }
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                [
                    word
                    for index, word in enumerate(words)
                    if index not in removed_indices
                ],
            )
        )
    return sort_rows(expected)


def collect_cleaned_rows(cleaned_df):
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
        for row in cleaned_df.collect()
    )


def test_removal_matches_brute_force(spark):
    min_length_passage = generate_text(1, 35)
    short_passage = generate_text(2, 34)
    boilerplate = generate_text(3, 60)
    texts = [
        *(
            f"a{seed} {passage} z{seed}"
            for seed in range(2)
            for passage in (min_length_passage, short_passage)
        ),
        *(
            f"{generate_text(seed, 40)}\n{boilerplate.replace(' ', separator)}"
            for seed, separator in zip((10, 11, 12), (" ", "\t", " \r\n"), strict=True)
        ),
        boilerplate.upper(),
        f"{generate_text(4, 50)} between {generate_text(4, 50)}",
        *("again " * 35, "over " * 36, "tick tock " * 18, "ding dong " * 19),
        *(replace_words(generate_text(5, 700), seed, seed) for seed in range(12)),
        *[generate_text(6, 80)] * 3,
        f"{generate_text(7, 150_000)} {boilerplate}",
        *(None, "", " \n ", "few words", "few words"),
    ]
    rows = list(enumerate(texts))
    assert collect_cleaned_rows(
        remove_repeated_passages(create_df(spark, rows))
    ) == brute_force_passage_removal(rows, 35)


@pytest.mark.parametrize("window", [1, 9])
def test_removal_across_shards_matches_brute_force(spark, configure, window):
    configure({BROADCAST_LIMIT_SETTING: "0"})
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("abc", k=rng.randrange(60))) + f" own{doc_id}"
        for doc_id in range(150)
    ]
    rows = list(
        enumerate(
            texts + [replace_words(generate_text(1, 80), 3, seed) for seed in range(60)]
        )
    )
    cleaned_df = remove_repeated_passages(
        create_df(spark, rows), RepeatConfig(window, shard_words=300)
    )
    assert collect_cleaned_rows(cleaned_df) == brute_force_passage_removal(rows, window)


def test_preserves_remaining_whitespace_and_other_columns(spark):
    rows = [
        (1, " Start\n\none two three\n\nthe\tend\n"),
        (1, "one two three"),
        (None, None),
        *[(None, "x y z")] * 2,
    ]
    cleaned_df = remove_repeated_passages(
        with_conflicting_columns(create_df(spark, rows)), RepeatConfig(window=3)
    )
    assert sort_rows(
        (row.doc_id, row.text, list(map(tuple, row.removed)))
        for row in cleaned_df.collect()
    ) == sort_rows(
        [
            (1, " Start\n\nthe\tend\n", [(1, 4)]),
            (1, "", [(0, 3)]),
            (None, None, []),
            *[(None, "", [(0, 3)])] * 2,
        ]
    )
    assert set(collect_sorted_rows(cleaned_df, *CONFLICTING_COLUMNS)) == {
        ("own",) * len(CONFLICTING_COLUMNS)
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_df(spark, [])).collect() == []


def test_rejects_shards_smaller_than_four_windows():
    with pytest.raises(ValueError, match="four windows"):
        RepeatConfig(window=35, shard_words=100)

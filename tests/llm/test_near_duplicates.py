"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from fareline.llm import near_duplicates
from fareline.llm.buckets import tile_seats
from fareline.llm.components import connected_components
from fareline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from fareline.llm.rare_shingles import rare_shingle_buckets
from fareline.sources.workspace import BROADCAST_LIMIT_SETTING
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    replace_words,
    generate_text,
    find_connected_components,
    create_df,
    with_conflicting_columns,
    words_of,
)

FORCE_SHUFFLE_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def brute_force_near_duplicates(rows):
    shingles = {}
    for doc_id, text in rows:
        words = tuple(word.encode().lower() for word in words_of(text))
        shingles[doc_id] = {
            words[start : start + 5]
            for start in range(max(len(words) - 4, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    ]
    return sort_rows(
        (doc_id, len(shingles[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in find_connected_components(shingles, edges).items()
    )


@pytest.fixture(scope="module")
def copies():
    unique_words = [f"w{position}" for position in range(600)]
    texts = [
        *(generate_text(seed, 60) for seed in range(40)),
        *[generate_text(100, 90)] * 30,
        *(
            replace_words(generate_text(101, 150), seed % 9, seed)
            for seed in range(120)
        ),
        # A transitive chain of near duplicates whose endpoints share no shingles.
        *(" ".join(unique_words[start : start + 100]) for start in range(0, 500, 10)),
        # One pair exactly at the Jaccard threshold and one just below it.
        *(
            "a b c d e f g",
            "a b c d e f g h",
            "p q r s t u v w x",
            "p q r s t u v w x y z",
        ),
        *(
            "Two Words",
            "two\t\nwords ",
            "words two",
            "ÉCOLE",
            "École",
            "école",
            None,
            None,
            "",
            " \n",
        ),
        *(
            generate_text(102, 60_000),
            replace_words(generate_text(102, 60_000), 500, 1),
            generate_text(102, 2000) + " " + generate_text(103, 2000),
        ),
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, start=-5))


def test_groups_match_brute_force(spark, copies):
    assert collect_sorted_rows(
        near_duplicate_groups(create_df(spark, copies))
    ) == brute_force_near_duplicates(copies)


def test_groups_match_brute_force_with_many_blocks_and_shuffle_joins(
    spark, copies, configure
):
    configure(FORCE_SHUFFLE_CONF)
    assert collect_sorted_rows(
        near_duplicate_groups(
            create_df(spark, copies), SimilarityConfig(block_shingles=1500)
        )
    ) == brute_force_near_duplicates(copies)


def test_groups_templated_documents_with_few_cross_block_comparisons(
    spark, monkeypatch
):
    tile_assignments = []

    def spy_tile_seats(*args, **kwargs):
        tile_assignments.append(tile_seats(*args, **kwargs))
        return tile_assignments[-1]

    monkeypatch.setattr(near_duplicates, "tile_seats", spy_tile_seats)
    below_threshold = [
        f"{generate_text(200, 200)} {generate_text(seed, 45 + seed % 40)}"
        for seed in range(300, 500)
    ]
    # These are too dissimilar to match each other and are connected only through the bare template.
    linked_via_template = [
        generate_text(201, 200),
        *(
            f"{generate_text(201, 200)} {generate_text(seed, 40 + seed % 40)}"
            for seed in range(200)
        ),
    ]
    texts = [
        *below_threshold,
        *(replace_words(text, 1, 0) for text in below_threshold[:5]),
        *linked_via_template,
    ]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    assert collect_sorted_rows(
        near_duplicate_groups(
            create_df(spark, rows), SimilarityConfig(block_shingles=3000)
        )
    ) == brute_force_near_duplicates(rows)
    assert tile_assignments[0].count() < len(rows) / 4


def test_similar_sets_always_share_rare_shingle_bucket(spark):
    rng = random.Random(0)
    hashes = [rng.getrandbits(64) for _ in range(14)]
    # Each id has two shingle sets.
    shingle_sets = [
        (index // 2, frozenset(rng.sample(hashes, rng.randint(1, 12))))
        for index in range(300)
    ]
    packed_rows = [
        (doc_id, np.array(sorted(shingles), np.uint64).tobytes())
        for doc_id, shingles in set(shingle_sets)
    ]
    members = rare_shingle_buckets(
        create_df(spark, packed_rows, "id long, shingles binary"), 75
    ).collect()
    buckets = {
        doc_id: {member.bucket for member in members if member.id == doc_id}
        for doc_id, _ in shingle_sets
    }
    similar_pairs = [
        (a, b)
        for (a, left), (b, right) in combinations(shingle_sets, 2)
        if 4 * len(left & right) >= 3 * len(left | right)
    ]
    assert len(similar_pairs) > 500
    assert all(buckets[a] & buckets[b] for a, b in similar_pairs)


def test_large_group_is_compared_only_with_block_containing_another_label(spark):
    block_rows = [(0, 0, 0), *((doc_id, doc_id % 10, 1) for doc_id in range(1, 50))]
    members = create_df(
        spark,
        [(7, doc_id, 50) for doc_id in range(50)],
        "bucket long, id long, members long",
    )
    tile_assignments = tile_seats(
        members,
        create_df(spark, block_rows, "id long, block long, label long"),
        within_blocks=False,
    )
    expected = [(0, 0, block) for block in range(1, 10)] + [
        (doc_id, 0, block) for doc_id, block, _ in block_rows if block
    ]
    assert collect_sorted_rows(
        tile_assignments, "id", "low_block", "high_block"
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "settings", [{}, {BROADCAST_LIMIT_SETTING: "0"}], ids=["broadcast", "shuffled"]
)
def test_keeps_one_document_per_group_and_removes_duplicate_rows(
    spark, configure, settings
):
    configure(settings)
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    rows = [
        (3, text_a),
        (2, text_a),
        (2, text_a),
        (None, text_a),
        (4, text_b),
        (4, text_b),
        (5, None),
        (6, None),
    ]
    documents = with_conflicting_columns(create_df(spark, rows)).select(
        "id", "text", "doc_id", "kept", "rows", "document"
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text", "kept") == sort_rows(
        (*row, "own")
        for row in [(2, text_a), (None, text_a), (4, text_b), (5, None), (6, None)]
    )


def test_empty_table_has_no_groups(spark):
    groups = near_duplicate_groups(create_df(spark, []))
    assert groups.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert groups.collect() == []


def test_connected_components_of_chain_and_star_spanning_partitions(spark, configure):
    configure(FORCE_SHUFFLE_CONF)
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(500, 999)),
        (7, 7),
        (2000, 2001),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(create_df(spark, edges, "id long, other long"))
    assert collect_sorted_rows(actual) == sort_rows(
        pair for pair in expected.items() if pair[0] != pair[1]
    )

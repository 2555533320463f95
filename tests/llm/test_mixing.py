"""Tests for training data mixing, using synthetic sources."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from fareline.llm.mixing import assign_cyclic_weights, measure_documents, mix_sources
from fareline.llm.running_totals import with_running_totals
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import create_df, with_conflicting_columns

DOCUMENTS = "doc_id long, source string, text string"
WEIGHTS = "source string, weight double"
SOURCE_COUNTS = {"B": 300, "a": 4, "b": 40, "～": 25, "🚕": 60, None: 50}
CYCLED_WEIGHTS = dict(zip(SOURCE_COUNTS, (5, 2, 1, 5, 2, 1), strict=True))


def compute_redistributed_targets(sizes, weights, budget):
    capped = {}
    while True:
        budget_per_weight = (budget - sum(capped.values())) / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in weights
            if source not in capped
            and budget_per_weight * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return {
                source: budget_per_weight * weight for source, weight in weights.items()
            } | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = [source for source, count in SOURCE_COUNTS.items() for _ in range(count)]
    return [
        (doc_id, source, "word " * rng.randint(1, 30))
        for doc_id, source in enumerate(sources)
    ]


def mix_with_cycled_weights(documents):
    sizes = measure_documents(documents)
    return mix_sources(sizes, assign_cyclic_weights(sizes, (5, 2, 1)))


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_with_cycled_weights(create_df(spark, rows, DOCUMENTS))


def test_targets_are_capped_redistributed_and_met_within_tolerance(rows, mix):
    sizes = Counter()
    sampled_sizes = Counter()
    documents = mix.documents.collect()
    for _, source, text in rows:
        sizes[source] += len(text.split())
    targets = compute_redistributed_targets(sizes, CYCLED_WEIGHTS, sizes.total())
    for document in documents:
        assert (document.source_size, document.target) == (
            sizes[document.source],
            pytest.approx(targets[document.source]),
        )
        assert document.taken in [epochs * document.size for epochs in range(4)]
        sampled_sizes[document.source] += document.taken
    assert (
        len(documents) == len(rows)
        and targets["a"] == 3 * sizes["a"]
        and targets["～"] == 3 * sizes["～"]
    )
    assert all(
        abs(sampled_sizes[source] - target) <= 30 for source, target in targets.items()
    )
    assert abs(sampled_sizes.total() - sizes.total()) <= 15


def test_documents_are_ordered_by_virtual_finish_time(mix):
    samples = mix.order.orderBy("position").collect()
    cumulative_sizes = Counter()
    targets = dict(collect_sorted_rows(mix.documents, "source", "target"))
    for sample in samples:
        assert sample.position == cumulative_sizes.total()
        cumulative_sizes[sample.source] += sample.size
        assert sample.finish_time == pytest.approx(
            cumulative_sizes[sample.source] / targets[sample.source]
        )
    assert [sample.finish_time for sample in samples] == sorted(
        sample.finish_time for sample in samples
    )
    largest_source_doc_ids = [
        sample.doc_id for sample in samples if sample.source == "B"
    ]
    assert largest_source_doc_ids != sorted(largest_source_doc_ids)


def test_mix_is_independent_of_row_order_and_partitioning(spark, rows, mix, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "5"}
    )
    assert collect_sorted_rows(
        mix_with_cycled_weights(
            create_df(spark, rows[::-1], DOCUMENTS).repartition(4)
        ).order
    ) == collect_sorted_rows(mix.order)


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        *[(1, "a", "x y")] * 2,
        (1, "a", "z"),
        (None, None, "x " * 100_000),
        (2, "a", None),
        (3, "mute", " "),
        (4, "unlisted", "x"),
    ]
    documents = with_conflicting_columns(create_df(spark, rows, DOCUMENTS))
    weights = create_df(
        spark,
        [
            ("a", 1.0),
            ("a", None),
            (None, 1.0),
            ("mute", 1.0),
            ("absent", 9.0),
            ("unlisted", -1.0),
        ],
        WEIGHTS,
    )
    mix = mix_sources(measure_documents(documents), weights, budget=10**6, max_epochs=2)
    assert collect_sorted_rows(
        mix.documents, "doc_id", "size", "target", "taken"
    ) == sort_rows(
        [
            *[(1, 2, 10.0, 4)] * 2,
            (1, 1, 10.0, 2),
            (None, 100_000, 200_000.0, 200_000),
            (2, 0, 10.0, 0),
            (3, 0, 0.0, 0),
            (4, 1, 0.0, 0),
        ]
    )
    sample_counts = Counter(
        collect_sorted_rows(
            mix.uses_of(documents), "doc_id", "source", "text", "content"
        )
    )
    assert sample_counts == Counter([(*row, "own") for row in rows[:4]] * 2)


def test_empty_table_produces_empty_mix(spark):
    mix = mix_with_cycled_weights(create_df(spark, [], DOCUMENTS))
    assert mix.order.collect() == mix.documents.collect() == []


def test_running_totals_accumulate_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    result = with_running_totals(
        spark.range(1000).withColumn("range", F.lit(0)),
        [F.desc("id")],
        {"total": F.col("id")},
    )
    assert [row.total for row in result.orderBy(F.desc("id")).collect()] == list(
        accumulate(range(999, -1, -1))
    )

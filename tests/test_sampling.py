"""Tests for train/test splits and sampling."""

import hashlib
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fareline.errors import InvalidInputError
from fareline.operators import sampling
from fareline.plans import features as queries
from tests.comparing import sort_rows, collect_sorted_rows, fetch_sql_rows
from tests.samples import create_df, make_trip


def test_stable_split_depends_only_on_trip_id(spark):
    trip_ids = [0, -1, 2**63 - 1, *range(100), 5]
    split_df = sampling.with_stable_split(
        create_df(spark, [make_trip(trip_id) for trip_id in trip_ids]).repartition(3)
    )
    buckets = [
        int(hashlib.md5(str(trip_id).encode()).hexdigest()[:8], 16) % 100
        for trip_id in trip_ids
    ]
    expected = [
        (trip_id, "train", bucket % 2) if bucket < 80 else (trip_id, "test", None)
        for trip_id, bucket in zip(trip_ids, buckets, strict=True)
    ]
    assert collect_sorted_rows(split_df, "trip_id", "split", "fold") == sort_rows(
        expected
    )


def test_random_split_preserves_rows_and_assigns_80_percent_to_train(spark, data_dir):
    split_rows = collect_sorted_rows(queries.random_train_test_split(spark, data_dir))
    model_rows = fetch_sql_rows(
        data_dir, "SELECT trip_id, total_amount FROM trip_model_rows"
    )
    assert sort_rows(row[:2] for row in split_rows) == sort_rows(model_rows)
    split_counts = Counter(row[2] for row in split_rows)
    assert set(split_counts) == {"train", "test"}
    assert (
        abs(split_counts["train"] - 0.8 * len(split_rows))
        <= 2 * math.sqrt(len(split_rows)) + 1
    )
    assert (
        collect_sorted_rows(queries.random_train_test_split(spark, data_dir))
        == split_rows
    )


def test_random_split_train_and_test_sets_are_disjoint(spark):
    split_df = sampling.with_random_split(spark.range(2000))
    train, test = (
        collect_sorted_rows(split_filter(split_df), "id")
        for split_filter in (sampling.training_side, sampling.held_out_side)
    )
    assert sorted(train + test) == [(row_id,) for row_id in range(2000)]


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir", "empty_dir"])
def test_half_sample_uniformly_selects_half_of_trip_pairs(spark, request, folder):
    folder = request.getfixturevalue(folder)
    result_df = queries.integrated_half_sample(spark, folder)
    sample = collect_sorted_rows(result_df)
    population = fetch_sql_rows(
        folder, f"SELECT {', '.join(result_df.columns)} FROM trip_pairs"
    )
    assert len(sample) == len(population) // 2
    assert Counter(sample) <= Counter(population)
    for key_fn in (
        lambda row: row[1],
        lambda row: row[2].replace(day=1),
        lambda row: row[3],
    ):
        sample_counts = Counter(map(key_fn, sample))
        for group, size in Counter(map(key_fn, population)).items():
            assert abs(sample_counts[group] - size / 2) <= 3 * math.sqrt(size)
    assert collect_sorted_rows(queries.integrated_half_sample(spark, folder)) == sample


@pytest.mark.parametrize("fraction", [0.0, 0.001, 0.5, 1.0])
def test_iterative_cutoff_search_matches_full_sort(spark, monkeypatch, fraction):
    monkeypatch.setattr(sampling, "SLICES_PER_PASS", 16)
    monkeypatch.setattr(sampling, "LARGEST_SORTED_SLICE", 50)
    df = spark.range(5001, numPartitions=4)
    expected_df = (
        df.withColumn("draw", F.rand(sampling.SEED))
        .orderBy("draw")
        .limit(int(5001 * fraction))
    )
    assert collect_sorted_rows(
        sampling.exact_sample(df, fraction)
    ) == collect_sorted_rows(expected_df, "id")


def test_rejects_fraction_above_one(spark):
    with pytest.raises(InvalidInputError, match="between 0 and 1"):
        sampling.exact_sample(spark.range(3), 50)

"""Tests for joins with lookup tables that are too large to broadcast."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.llm import bit_filter
from fareline.llm.bit_filter import BitFilter
from fareline.llm.lookups import join_lookup
from fareline.sources.workspace import BROADCAST_LIMIT_SETTING, materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import create_df

NO_BROADCASTS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    configure(NO_BROADCASTS)


@pytest.fixture(scope="module")
def documents(spark):
    rows = [
        *((doc_id, f"text {doc_id}") for doc_id in range(-200, 200)),
        (None, "no id"),
        *[(7, None)] * 2,
    ]
    return create_df(spark, rows, "doc_id int, hash string")


def stored(spark, ids):
    return materialize(
        create_df(
            spark, [(doc_id, "found") for doc_id in ids], "doc_id long, verdict string"
        ),
        "verdicts",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("ids", [[-5, 0, 7, 7, None, 2**40], []], ids=["odd", "empty"])
def test_join_lookup_matches_plain_join(spark, documents, ids, how):
    lookup = stored(spark, ids)
    joined = join_lookup(documents, lookup, "doc_id", how)
    expected = documents.join(lookup, "doc_id", how)
    assert joined.dtypes == expected.dtypes
    assert collect_sorted_rows(joined) == collect_sorted_rows(expected)


def test_skips_saturated_filter(spark, documents, monkeypatch, capsys):
    monkeypatch.setattr(bit_filter, "MAX_BITS", 64)
    lookup = stored(spark, range(150))
    joined = join_lookup(documents, lookup, "doc_id", "left")
    joined.explain()
    assert "Union" not in capsys.readouterr().out
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        documents.join(lookup, "doc_id", "left")
    )


def test_unmatched_rows_skip_shuffle_and_skewed_key_is_split(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_df = spark.range(30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id",
        "sha1(string(id)) AS text",
        "id DIV 5000 AS scanned_by",
    )
    joined = join_lookup(
        skewed_df, stored(spark, [0, 1, 2]), "doc_id", "left"
    ).withColumn("task", F.spark_partition_id())
    joined_pdf = joined.toArrow().to_pandas()
    assert joined_pdf[joined_pdf.doc_id == 0].task.value_counts().max() < 2000
    unmatched_pdf = joined_pdf[joined_pdf.verdict.isna()]
    assert (
        unmatched_pdf.groupby("scanned_by")
        .task.agg(lambda tasks: tasks.value_counts(normalize=True).max())
        .min()
        > 0.95
    )


def test_spark_and_numpy_agree_on_max_size_filter(spark):
    bits = np.random.default_rng(0).integers(-(2**63), 2**63, bit_filter.MAX_BITS // 64)
    key_filter = BitFilter(bits)
    hashes = spark.range(5000).select(F.xxhash64("id").alias("hash"))
    result = hashes.withColumn(
        "passes", key_filter.condition(spark, F.col("hash"))
    ).toArrow()
    assert (
        result["passes"].to_pylist()
        == key_filter.passes(result["hash"].to_numpy()).tolist()
    )
    assert key_filter.fill == pytest.approx(0.5, abs=0.001)

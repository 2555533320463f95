"""Split oversized buckets, such as those of templated documents, without losing any matching pair.

Uses prefix and positional filtering (Xiao, Wang, Lin and Yu, WWW 2008). All sets are sorted in one global order,
rare shingles first. Two sets have no overlap before their first common shingle, so its positions bound their
similarity, and each set only needs to be bucketed by the shingles in its prefix. Template text is frequent and
sorts last, so it only pairs up documents that contain little else.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.arrays import counts_to_bounds
from fareline.llm.tasks import prepare_workers
from fareline.sources.workspace import broadcast_if_small, materialize


def rare_shingle_buckets(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return buckets (bucket, id, anchor, members) such that any two sets meeting the Jaccard threshold share one.

    ``shingle_sets`` has an id and ``shingles``, distinct 64-bit hashes packed as bytes. A bucket's anchor is the
    member with the fewest rarer shingles, which is the most likely to match the others.
    """
    prepare_workers(shingle_sets.sparkSession)
    keyed = shingle_sets.select(
        "id", F.xxhash64("shingles").alias("version"), "shingles"
    )
    unpacked = keyed.mapInArrow(
        _unpack_shingles, "id long, version long, shingles array<long>"
    )
    exploded = unpacked.select(
        "id",
        "version",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )

    # The bucket key doubles as the sort key: its high byte increases with document frequency.
    rank = F.shiftleft(F.floor(F.log2("count")), 56) + F.shiftrightunsigned(
        "shingle", 8
    )
    shared = (
        exploded.groupBy("shingle")
        .count()
        .filter("count > 1")
        .select("shingle", rank.alias("bucket"))
    )
    ranked = exploded.join(
        broadcast_if_small(materialize(shared, "shared-shingles")), "shingle"
    )
    ordered = ranked.groupBy("id", "version", "size").agg(
        F.sort_array(F.collect_list("bucket")).alias("buckets")
    )

    size = F.col("size").cast("long")
    n_shared = F.size("buckets")
    prefix = F.slice(
        "buckets",
        1,
        F.greatest(n_shared - F.ceil(size * threshold_pct / 100) + 1, F.lit(0)).cast(
            "int"
        ),
    )
    postings = ordered.select(
        "id",
        "size",
        (size - n_shared).alias("own"),
        F.posexplode(prefix).alias("place", "bucket"),
    )
    postings = postings.select(
        "bucket", "id", "size", (F.col("own") + F.col("place")).alias("rarer")
    )
    postings = materialize(postings, "early-shingles")

    buckets = postings.groupBy("bucket").agg(
        F.min("rarer").alias("fewest"),
        F.min_by("id", "rarer").alias("anchor"),
        F.count("*").alias("members"),
    )
    buckets = broadcast_if_small(
        materialize(buckets.filter("members > 1"), "shingle-buckets")
    )
    # Jaccard upper bound: the other set contains the rest of this set and adds only its own rarer shingles.
    can_match = 100 * (size - F.col("rarer")) >= threshold_pct * (
        size + F.col("fewest")
    )
    members = postings.join(buckets, "bucket").filter(can_match)
    return materialize(
        members.select("bucket", "id", "anchor", "members"), "shingle-bucket-members"
    )


def _unpack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        arrays = [
            np.frombuffer(packed, np.int64) for packed in batch["shingles"].to_pylist()
        ]
        shingles = pa.ListArray.from_arrays(
            counts_to_bounds(np.array([*map(len, arrays)])), np.concatenate(arrays)
        )
        yield batch.drop_columns("shingles").append_column("shingles", shingles)

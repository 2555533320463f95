"""Co-locate the members of LSH buckets for comparison without enumerating candidate pairs.

Locality-sensitive hashing assigns each item to several buckets, and items that share one must be compared.
Items are partitioned into size-bounded blocks, with similar items in the same block. A tile is a pair of blocks,
each contributing only the items that share a bucket with an item in the other. As a result, each pair is compared
exactly once, an item is shuffled once per tile instead of once per candidate pair, and no task processes more than
two blocks, regardless of bucket skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.lookups import join_lookup
from fareline.sources.workspace import broadcast_if_small, materialize

TILE_KEYS = ("low_block", "high_block")

# Minimum bucket size at which computing the most frequent label is worth the cost.
LARGE_BUCKET_SIZE = 32


def find_shared_buckets(items_df: DataFrame) -> DataFrame:
    """Given (id, buckets), return (bucket, id, anchor, members) for buckets with more than one member.

    A bucket's anchor is its minimum id.
    """
    exploded_df = items_df.select("id", F.explode("buckets").alias("bucket"))
    bucket_stats_df = exploded_df.groupBy("bucket").agg(
        F.min("id").alias("anchor"), F.count("*").alias("members")
    )
    shared_buckets_df = materialize(
        bucket_stats_df.filter("members > 1"), "shared-buckets"
    )
    return materialize(
        join_lookup(exploded_df, shared_buckets_df, "bucket", "inner"), "bucket-members"
    )


def with_blocks(items_df: DataFrame, block_weight: int) -> DataFrame:
    """Add ``block`` to (id, home, weight): one per ``home`` key, salted into several above ``block_weight``."""
    block_counts_df = items_df.groupBy("home").agg(
        F.ceil(F.sum("weight") / block_weight).alias("parts")
    )
    skewed_keys_df = materialize(block_counts_df.filter("parts > 1"), "heavy-homes")
    salt = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    joined_df = items_df.join(broadcast_if_small(skewed_keys_df), "home", "left")
    return joined_df.withColumn("block", F.xxhash64("home", salt)).drop("parts")


def find_skewed_buckets(
    members_df: DataFrame, item_blocks_df: DataFrame, max_blocks: int
) -> DataFrame:
    """Return the buckets that span more than ``max_blocks`` blocks and contain more than one distinct label."""
    member_blocks_df = members_df.filter(F.col("members") > max_blocks).join(
        broadcast_if_small(item_blocks_df), "id"
    )
    is_skewed = (F.count_distinct("block") > max_blocks) & (
        F.min("label") < F.max("label")
    )
    flagged_df = member_blocks_df.groupBy("bucket").agg(is_skewed.alias("is_crowded"))
    return materialize(
        flagged_df.filter("is_crowded").select("bucket"), "crowded-buckets"
    )


def tile_seats(
    members_df: DataFrame, item_blocks_df: DataFrame, within_blocks: bool
) -> DataFrame:
    """Return the tile assignments of each item: (id, block, label, low_block, high_block).

    ``item_blocks_df`` is a materialized table (id, block, label). Items with the same label are already in one
    cluster and need no comparison. Unless ``within_blocks`` is set, comparisons within a block are skipped too.
    """
    member_blocks_df = _with_majority_label(
        members_df.join(broadcast_if_small(item_blocks_df), "id")
    )
    block_stats_df = member_blocks_df.groupBy(
        "bucket", F.col("block").alias("other")
    ).agg(
        F.min("label").alias("least_label"),
        F.max("label").alias("greatest_label"),
        F.bool_or(F.col("label") != F.col("majority")).alias("has_minority"),
    )
    # Join majority-label items only to blocks that contain other labels, to avoid self-joining a large cluster.
    majority_flags = F.when(F.col("has_minority"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    block_stats_df = block_stats_df.withColumn("in_majority", F.explode(majority_flags))
    member_blocks_df = member_blocks_df.withColumn(
        "in_majority", F.col("label").eqNullSafe(F.col("majority"))
    )

    needs_comparison = (F.col("label") != F.col("least_label")) | (
        F.col("label") != F.col("greatest_label")
    )
    if not within_blocks:
        needs_comparison &= F.col("block") != F.col("other")
    tile_cols = [
        func("block", "other").alias(name)
        for func, name in zip((F.least, F.greatest), TILE_KEYS, strict=True)
    ]
    assignments_df = (
        member_blocks_df.join(block_stats_df, ["bucket", "in_majority"])
        .filter(needs_comparison)
        .select("id", "block", "label", *tile_cols)
    )
    return materialize(assignments_df.distinct(), "tile-seats")


def _with_majority_label(members_df: DataFrame) -> DataFrame:
    """Add ``majority``, the most frequent label in each member's bucket, or null for small buckets."""
    label_counts_df = (
        members_df.filter(F.col("members") >= LARGE_BUCKET_SIZE)
        .groupBy("bucket", "label")
        .count()
    )
    majority_df = materialize(
        label_counts_df.groupBy("bucket").agg(
            F.max_by("label", "count").alias("majority")
        ),
        "majorities",
    )
    return members_df.join(broadcast_if_small(majority_df), "bucket", "left")

"""Group near-duplicate embeddings by cosine similarity.

Normalized vectors are bucketed into multiple LSH tables of quantized random projections. Candidates that share a
bucket are verified by exact cosine similarity, one tile (a pair of bounded-size blocks) at a time.

This would be quadratic for a large group of duplicates. However, vectors within half the threshold angle of a
common anchor form a clique (a core), so its edges are counted without pairwise comparisons.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.buckets import TILE_KEYS, find_shared_buckets, tile_seats, with_blocks
from fareline.llm.components import connected_components, local_connected_components
from fareline.llm.stable_hashing import HashFamily, normalize_rows
from fareline.llm.tasks import map_groups, prepare_workers
from fareline.sources.workspace import broadcast_if_small, materialize

# Minimum bucket size at which the anchor is tried as the center of a clique.
DENSE_GROUP_SIZE = 8
MAX_BATCH_ROWS = 256


def similar_vector_groups(
    embeddings: DataFrame,
    cosine: float = 0.95,
    recall: float = 0.99,
    block_vectors: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group similar vectors, returning the integer ID, n_links, component_id and kept for each input row.

    Vectors match only if their double-precision cosine similarity is at least ``cosine``. A pair exactly at the
    threshold is found with probability ``recall``, and closer pairs almost certainly. n_links counts direct
    matches, component_id is the smallest ID in the connected component, and the vector with that ID is kept.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing, and vectors of
    different dimensions never match. A row with a null ID matches nothing and is kept, with a null component_id.
    Rows that share an ID are treated as one vector, the minimum of their vectors. Other columns are ignored, and
    empty input produces no rows.
    """
    prepare_workers(embeddings.sparkSession)
    rows = embeddings.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_rows = rows.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    vectors = materialize(
        valid_rows.groupBy("id").agg(F.min("vector").alias("vector")), "vectors"
    )

    family = HashFamily.for_corpus(
        vectors.agg(F.sum(F.size("vector"))).first()[0] or 0, cosine, recall
    )
    members = find_shared_buckets(
        vectors.mapInArrow(
            partial(_hash_vectors, family), "id long, buckets array<long>"
        )
    )
    locality_groups = _assign_locality_groups(members, vectors, cosine)
    blocks = materialize(
        with_blocks(locality_groups, block_vectors).select("id", "block", "label"),
        "vector-blocks",
    )
    tiled = vectors.join(
        broadcast_if_small(tile_seats(members, blocks, within_blocks=True)), "id"
    )
    tile_edges = map_groups(
        tiled,
        TILE_KEYS,
        partial(_link_tiles, cosine),
        "id long, other long, n_links long",
    )

    cliques = blocks.groupBy("label").agg((F.count("*") - 1).alias("n_links"))
    cliques = materialize(cliques.filter("n_links > 0"), "vector-cores")
    clique_edges = blocks.join(broadcast_if_small(cliques), "label").select(
        "id", F.col("label").alias("other"), "n_links"
    )
    edges = materialize(tile_edges.unionByName(clique_edges), "vector-links")

    groups = edges.drop("other").unionByName(
        connected_components(edges), allowMissingColumns=True
    )
    groups = groups.groupBy("id").agg(
        F.sum("n_links").alias("n_links"), F.min("component_id").alias("component_id")
    )
    component = F.coalesce("component_id", "id")
    return rows.join(
        broadcast_if_small(materialize(groups, "vector-groups")), "id", "left"
    ).select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def _assign_locality_groups(
    members: DataFrame, vectors: DataFrame, cosine: float
) -> DataFrame:
    """Assign each candidate a label (its clique's center, else its ID) and a ``home`` to colocate similar vectors."""
    anchor_pairs = (
        members.filter(F.col("members") >= DENSE_GROUP_SIZE)
        .select("id", "anchor")
        .distinct()
    )
    anchor_pairs = anchor_pairs.join(vectors.toDF("anchor", "centre"), "anchor").join(
        vectors, "id"
    )
    similarities = anchor_pairs.mapInArrow(
        _compute_anchor_similarities, "id long, anchor long, cosine double"
    )
    half_angle_cosine = math.cos(math.acos(cosine) / 2) + 1e-12
    candidates = (
        members.select("id")
        .unionByName(similarities, allowMissingColumns=True)
        .groupBy("id")
    )
    clique_anchor = F.min(F.when(F.col("cosine") >= half_angle_cosine, F.col("anchor")))
    candidates = candidates.agg(
        clique_anchor.alias("core"), F.min("anchor").alias("crowd")
    )
    locality_key = F.xxhash64(F.coalesce("core", "crowd", "id"), F.col("core").isNull())
    assignments = candidates.withColumns(
        {"label": F.coalesce("core", "id"), "home": locality_key, "weight": F.lit(1)}
    )
    return materialize(assignments.drop("core", "crowd"), "vector-homes")


def _batch_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            same_length_rows = batch.filter(lengths == length)
            for start in range(0, len(same_length_rows), MAX_BATCH_ROWS):
                yield same_length_rows[start : start + MAX_BATCH_ROWS]


def _hash_vectors(
    family: HashFamily, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _batch_by_dimension(batches):
        yield pa.record_batch(
            {
                "id": batch["id"],
                "buckets": family.buckets(normalize_rows(batch["vector"])),
            }
        )


def _compute_anchor_similarities(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _batch_by_dimension(batches):
        cosines = np.einsum(
            "ij,ij->i", normalize_rows(batch["vector"]), normalize_rows(batch["centre"])
        )
        yield pa.record_batch(
            {"id": batch["id"], "anchor": batch["anchor"], "cosine": cosines}
        )


def _link_tiles(
    cosine: float, rows: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Return each matched vector's degree and a representative of its connected component, per tile."""
    ids, blocks, labels = (rows[name].to_numpy() for name in ("id", "block", "label"))
    degrees = np.zeros(len(rows), np.int64)
    root_ids = ids.copy()

    # Most tiles hold just two vectors from a random collision, so verify those in bulk.
    pair_starts = bounds[:-1][np.diff(bounds) == 2]
    lengths = rows["vector"].value_lengths().to_numpy()
    for length in np.unique(lengths[pair_starts]):
        left = pair_starts[lengths[pair_starts] == length]
        cosines = np.einsum(
            "ij,ij->i",
            *(normalize_rows(rows["vector"].take(left + offset)) for offset in (0, 1))
        )
        left = left[cosines >= cosine]
        degrees[left], degrees[left + 1], root_ids[left + 1] = 1, 1, ids[left]

    for tile_idx in np.flatnonzero(np.diff(bounds) > 2):
        tile = slice(bounds[tile_idx], bounds[tile_idx + 1])
        vectors = normalize_rows(rows["vector"][tile])
        tile_labels = labels[tile]
        in_first_block = blocks[tile] == blocks[tile.start]
        block_a = np.flatnonzero(in_first_block)
        block_b = block_a if in_first_block.all() else np.flatnonzero(~in_first_block)
        is_match = (vectors[block_a] @ vectors[block_b].T >= cosine) & (
            tile_labels[block_a, None] != tile_labels[block_b]
        )
        left, right = np.nonzero(np.triu(is_match) if block_b is block_a else is_match)
        degrees[tile] = np.bincount(
            block_a[left], minlength=len(vectors)
        ) + np.bincount(block_b[right], minlength=len(vectors))
        root_ids[tile] = ids[tile][
            local_connected_components(len(vectors), block_a[left], block_b[right])
        ]
    return pa.record_batch(
        {
            "id": ids[degrees > 0],
            "other": root_ids[degrees > 0],
            "n_links": degrees[degrees > 0],
        }
    )

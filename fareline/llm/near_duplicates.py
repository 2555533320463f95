"""Detect near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Sketch every text, and keep the lowest id as the representative of documents with identical sets.
2. Split the sketches into LSH bands. Documents that match in a band share a bucket.
3. Verify candidate pairs from each bucket on their full sets: first within blocks of similar documents, then
   across blocks if they are not yet connected. Tasks emit only the edges needed for connectivity, never all
   pairs. Skewed buckets that span many blocks are first split by rare shingles, which loses no links.
4. Compute the connected components of the resulting graph.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.arrays import counts_to_bounds, concat_ranges, sums
from fareline.llm.buckets import (
    TILE_KEYS,
    find_skewed_buckets,
    find_shared_buckets,
    tile_seats,
    with_blocks,
)
from fareline.llm.components import connected_components
from fareline.llm.lookups import join_lookup
from fareline.llm.rare_shingles import rare_shingle_buckets
from fareline.llm.sketches import band_keys, shingle_sets, similarity_sketches
from fareline.llm.tasks import flat_map_texts, map_groups
from fareline.sources.workspace import broadcast_if_small, materialize

_SKETCH_SCHEMA = "id long, n_shingles long, shingles binary, buckets array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity s is missed with a probability of about (1 - s ** band_size) ** bands. By default that
    is 5 in a million at the threshold and drops steeply above it. ``block_shingles`` bounds per-task memory, and
    buckets that span more than ``crowd_blocks`` blocks are split. Neither setting affects the result.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_size: int = 4
    block_shingles: int = 500_000
    crowd_blocks: int = 6

    def is_reached(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Return whether pairs of sets meet the Jaccard threshold, given their overlap and summed sizes."""
        return 100 * overlap >= self.percent * (size_sum - overlap)


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per input row with its integer id, n_shingles, component_id and kept.

    component_id is the smallest id in the connected component, and the document with that id is kept. Null or
    blank texts have no shingles and are never linked. Rows with a null id are never linked either; they are kept
    with a null component_id. Rows that share an id count as one document, with the links of all its texts. Texts
    are never truncated, other columns are ignored, and empty input produces no rows.
    """
    texts = documents.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).cast("string").alias("text"),
    )
    sketch_batch = partial(_sketch_documents, similarity, _digest)
    sketches = materialize(
        flat_map_texts(texts, sketch_batch, _SKETCH_SCHEMA), "sketches"
    )

    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    exact_groups = valid_sketches.groupBy("shingles").agg(
        F.min("id").alias("original"), F.count("*").alias("copies")
    )
    representatives = broadcast_if_small(
        materialize(exact_groups.filter("copies > 1").drop("copies"), "equal-sets")
    )
    distinct_sketches = valid_sketches.join(representatives, "shingles", "left").filter(
        "original IS NULL OR original = id"
    )
    components = connected_components(
        _find_verified_links(distinct_sketches, texts, similarity)
    )

    representative_id = F.when(F.col("id").isNotNull(), F.coalesce("original", "id"))
    rows = sketches.join(representatives, "shingles", "left").withColumn(
        "original", representative_id
    )
    rows = rows.join(
        broadcast_if_small(components).withColumnRenamed("id", "original"),
        "original",
        "left",
    )
    component_id = F.coalesce("component_id", "original")
    return rows.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one document per near-duplicate group and one row per non-null id, with columns unchanged."""
    groups = near_duplicate_groups(documents, similarity, id_col, text_col).filter(
        F.col(id_col).isNotNull()
    )
    id_summary = groups.groupBy(id_col).agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_ids = materialize(
        id_summary.filter("NOT kept OR rows > 1"), "duplicate-ids"
    )
    deduplicated = join_lookup(documents, duplicate_ids, id_col, "left_anti")
    repeated_ids = duplicate_ids.filter("kept")
    if not repeated_ids.isEmpty():
        rows_by_id = join_lookup(documents, repeated_ids, id_col, "left_semi").groupBy(
            id_col
        )
        representatives = rows_by_id.agg(
            F.min_by(F.struct("*"), F.xxhash64(text_col)).alias("document")
        )
        deduplicated = deduplicated.unionByName(representatives.select("document.*"))
    return deduplicated.to(documents.schema.toNullable())


def _find_verified_links(
    distinct_sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (id, other) with the same connectivity as all similar pairs that share a bucket."""
    members = find_shared_buckets(distinct_sketches)
    # Each document also replicates the anchor of one of its buckets ("guest") into its own block. These anchors
    # connect the blocks of a large group, so most of its documents need no cross-block comparison.
    replicated_anchor = F.min_by("anchor", F.xxhash64("id", "bucket"))
    doc_anchors = materialize(
        members.groupBy("id").agg(
            F.min("anchor").alias("home"), replicated_anchor.alias("guest")
        ),
        "homes",
    )
    candidates = join_lookup(texts, doc_anchors, "id", "left_semi")
    candidate_sets = flat_map_texts(
        candidates,
        partial(_sketch_documents, similarity, np.ndarray.tobytes),
        _SKETCH_SCHEMA,
    )
    candidate_sets = materialize(
        candidate_sets.filter("n_shingles > 0").distinct(), "shingle-sets"
    )
    weights = candidate_sets.select(
        "id", (F.col("n_shingles") + 4 * similarity.bands).alias("weight")
    )
    block_assignments = with_blocks(
        weights.join(broadcast_if_small(doc_anchors), "id"), similarity.block_shingles
    )

    def verify_candidates(
        assignments: DataFrame, tile_keys: tuple[str, ...]
    ) -> DataFrame:
        assigned_sets = join_lookup(candidate_sets, assignments, "id", "inner")
        return materialize(
            map_groups(
                assigned_sets,
                tile_keys,
                partial(_link_tiles, similarity),
                "id long, other long",
            ),
            "links",
        )

    block_members = block_assignments.select(
        "block", F.explode(F.array("id", "guest")).alias("id")
    ).distinct()
    links = verify_candidates(
        materialize(
            block_members.selectExpr("*", "id AS side", "id AS label"), "block-seats"
        ),
        ("block",),
    )
    component_labels = _assign_component_labels(block_assignments, links)

    skewed_buckets = find_skewed_buckets(
        members, component_labels, similarity.crowd_blocks
    )
    if not skewed_buckets.isEmpty():
        skewed_buckets = broadcast_if_small(skewed_buckets)
        skewed_doc_ids = materialize(
            members.join(skewed_buckets, "bucket").select("id").distinct(), "crowd"
        )
        rebucketed_members = rare_shingle_buckets(
            join_lookup(candidate_sets, skewed_doc_ids, "id", "inner"),
            similarity.percent,
        )
        members = members.join(skewed_buckets, "bucket", "left_anti").unionByName(
            rebucketed_members
        )
        anchor_links = verify_candidates(
            _assign_anchor_comparisons(rebucketed_members, component_labels), ("block",)
        )
        links = connected_components(links.unionByName(anchor_links)).toDF(
            "id", "other"
        )
        component_labels = _assign_component_labels(block_assignments, links)

    tile_assignments = tile_seats(members, component_labels, within_blocks=False)
    return links.unionByName(
        verify_candidates(
            tile_assignments.withColumnRenamed("block", "side"), TILE_KEYS
        )
    )


def _assign_component_labels(
    block_assignments: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each candidate's block and label, the lowest id it is known to be connected to."""
    all_links = block_assignments.selectExpr("id", "block", "id AS other").unionByName(
        links, allowMissingColumns=True
    )
    return materialize(
        all_links.groupBy("id").agg(
            F.min("block").alias("block"), F.min("other").alias("label")
        ),
        "labels",
    )


def _assign_anchor_comparisons(
    members: DataFrame, component_labels: DataFrame
) -> DataFrame:
    """Build assignments that compare each document, within its block, with the anchor of its largest bucket."""
    doc_anchors = members.groupBy("id").agg(
        F.max_by("anchor", "members").alias("anchor")
    )
    doc_anchors = doc_anchors.join(broadcast_if_small(component_labels), "id")
    assignments = doc_anchors.select(
        "block", F.posexplode(F.array("id", "anchor")).alias("side", "id")
    ).distinct()
    return materialize(
        assignments.join(broadcast_if_small(component_labels).drop("block"), "id"),
        "anchor-seats",
    )


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.sha256(shingles).digest()[:16]


def _sketch_documents(
    similarity: SimilarityConfig,
    encode: Callable[[np.ndarray], bytes],
    documents: pa.RecordBatch,
) -> pa.RecordBatch:
    """Compute each document's LSH buckets and shingle set, which ``encode`` serializes in full or as a digest."""
    shingles, bounds = shingle_sets(documents["text"], similarity.shingle_words)
    sketches = similarity_sketches(
        shingles, bounds, similarity.bands * similarity.band_size
    )
    return pa.record_batch(
        {
            "id": documents["id"],
            "n_shingles": np.diff(bounds),
            "shingles": pa.array(
                [encode(shingles[start:end]) for start, end in pairwise(bounds)],
                pa.binary(),
            ),
            "buckets": band_keys(sketches, similarity.bands),
        }
    )


def _link_tiles(
    similarity: SimilarityConfig, rows: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Merge labels within each tile and return the id and new label of every relabeled document."""
    sets = [
        np.frombuffer(encoded, np.uint64) for encoded in rows["shingles"].to_pylist()
    ]
    buckets = rows["buckets"].flatten().to_numpy().reshape(len(rows), similarity.bands)
    sides = rows["side"].to_numpy()
    initial_labels = rows["label"].to_numpy()
    labels = initial_labels.copy()
    for tile in (slice(start, end) for start, end in pairwise(bounds)):
        _merge_labels(similarity, sets[tile], buckets[tile], sides[tile], labels[tile])
    return pa.record_batch(
        {
            "id": rows["id"].to_numpy()[labels != initial_labels],
            "other": labels[labels != initial_labels],
        }
    )


def _merge_labels(
    similarity: SimilarityConfig,
    sets: list[np.ndarray],
    buckets: np.ndarray,
    sides: np.ndarray,
    labels: np.ndarray,
) -> None:
    """Merge, in place, the labels of similar documents that share a bucket and are on different sides.

    Pairs that already share a label are not compared.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    bounds = counts_to_bounds(sizes)
    _, shingle_ids, doc_frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # Shingles unique to one set in the tile cannot be in an intersection. This prunes most heavily edited copies.
    max_overlap = sums(doc_frequencies[shingle_ids] > 1, bounds)
    last_seen_row = np.full(len(doc_frequencies), -1)
    for row in range(1, len(sets)):
        last_seen_row[shingle_ids[bounds[row] : bounds[row + 1]]] = row
        can_match = similarity.is_reached(
            np.minimum(max_overlap[:row], max_overlap[row]), sizes[:row] + sizes[row]
        )
        pending = np.flatnonzero(
            can_match & (sides[:row] != sides[row]) & (labels[:row] != labels[row])
        )
        batch_size = 4
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = batch_size * 8
            batch = batch[(buckets[batch] == buckets[row]).any(axis=1)]
            is_shared = (
                last_seen_row[shingle_ids[concat_ranges(bounds[batch], sizes[batch])]]
                == row
            )
            matches = batch[
                similarity.is_reached(
                    sums(is_shared, counts_to_bounds(sizes[batch])),
                    sizes[batch] + sizes[row],
                )
            ]
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[row])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
                pending = pending[labels[pending] != labels[row]]

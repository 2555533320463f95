"""Distributed connected components, computed by iteratively contracting the graph into a star forest."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.tasks import prepare_workers
from fareline.sources.workspace import broadcast_if_small, materialize

MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given integer edges (id, other), return (id, component_id) for every non-root node.

    A component's id is that of its root, the node with the minimum id. In each iteration, every task contracts its
    local edges into stars. Nodes with multiple parents then hook them to the lowest one, and pointer jumping halves
    long chains. Each iteration is materialized in the shared workspace. High-degree nodes add no extra cost because
    they are only aggregated or looked up.
    """
    prepare_workers(edges_df.sparkSession)
    while True:
        directed_df = edges_df.filter("id <> other").selectExpr(
            "greatest(id, other) AS id", "least(id, other) AS parent"
        )
        contracted_df = materialize(
            directed_df.distinct().mapInArrow(
                _contract_partition, "id long, parent long"
            ),
            "component-edges",
        )
        unconverged_df = materialize(
            _find_unconverged_nodes(contracted_df), "component-nodes"
        )
        if unconverged_df.isEmpty():
            return contracted_df.withColumnRenamed("parent", "component_id")
        lookup_df = broadcast_if_small(unconverged_df)
        hooked_df = contracted_df.join(lookup_df, "id", "left").withColumn(
            "lowest", F.coalesce("lowest", "parent")
        )
        edges_df = hooked_df.join(
            lookup_df.toDF("lowest", "above"), "lowest", "left"
        ).select(
            F.when(F.col("parent") == F.col("lowest"), F.col("id"))
            .otherwise(F.col("parent"))
            .alias("id"),
            F.coalesce("above", "lowest").alias("other"),
        )


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node ``0 .. num_nodes - 1`` of an in-memory graph with the minimum node in its component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return the nodes that have a parent and degree above 1, with their lowest parent. Empty for a star forest."""
    endpoints_df = edges_df.unionByName(
        edges_df.select(F.col("parent").alias("id")), allowMissingColumns=True
    )
    node_stats_df = endpoints_df.groupBy("id").agg(
        F.min("parent").alias("lowest"), F.count("*").alias("edges")
    )
    return node_stats_df.filter("lowest IS NOT NULL AND edges > 1").drop("edges")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_EDGES_IN_MEMORY:
            yield _contract_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _contract_edges(pa.concat_batches(buffer))


def _contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    ids, endpoint_idx = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    parents = ids[local_connected_components(len(ids), *endpoint_idx.reshape(2, -1))]
    return pa.record_batch(
        {"id": ids[ids != parents], "parent": parents[ids != parents]}
    )

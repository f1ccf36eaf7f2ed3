"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration merges every
node into the neighbour with the lowest seeded hash. This removes a constant fraction of the nodes regardless of graph
topology, so even a long chain needs only O(log n) iterations. Each task first computes the components of its local
edges, which pre-aggregates high-degree nodes and speeds up convergence.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from ledgerloom.plans.joins import lookup
from ledgerloom.plans.scratch import StagedFrame, stage
from ledgerloom.plans.workers import coalesce_batches, map_batches


def connected_components(
    edges: StagedFrame, edges_per_task: int = 250_000
) -> StagedFrame:
    """Label each ``node`` of the undirected, non-null edges ``(a, b)`` with its ``component`` (a member node's ID).

    Each task holds about ``edges_per_task`` edges at a time, and iteration stops once fewer than that remain.
    """
    remaining = edges
    levels = [stage(_find_leaders(remaining, edges_per_task, seed=0))]
    while remaining.rows >= edges_per_task:
        previous = remaining
        remaining = stage(_contract_edges(remaining.frame, levels[-1]))
        if previous is not edges:
            previous.discard()
        levels.append(stage(_find_leaders(remaining, edges_per_task, seed=len(levels))))

    # Propagate labels from the smallest level to the largest so that each level is joined only once.
    labels = levels.pop()
    for leaders in reversed(levels):
        label_mapping = labels.select(
            col("node").alias("component"), col("component").alias("merged_into")
        )
        merged = lookup(leaders.frame, label_mapping, ["component"])
        labels = stage(
            merged.select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        )
    return labels


def with_endpoint_attribute(
    edges: DataFrame, nodes: StagedFrame, column: str
) -> DataFrame:
    """Join a node attribute onto both endpoints of each edge, as ``<column>_a`` and ``<column>_b``."""
    result = edges
    for endpoint in ("a", "b"):
        attributes = nodes.select(
            col("node").alias(endpoint), col(column).alias(f"{column}_{endpoint}")
        )
        result = lookup(result, attributes, [endpoint], "inner", keys=edges)
    return result


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into a path-compressed union-find forest, where each node points to the lowest node in its tree."""
    src, dst = roots[src], roots[dst]
    while (src != dst).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots


def _contract_edges(edges: DataFrame, leaders: StagedFrame) -> DataFrame:
    labels = col("component_a"), col("component_b")
    cross_edges = with_endpoint_attribute(
        edges.select("a", "b"), leaders, "component"
    ).where(labels[0] != labels[1])
    return cross_edges.select(
        least(*labels).alias("a"), greatest(*labels).alias("b")
    ).distinct()


def _find_leaders(edges: StagedFrame, edges_per_task: int, seed: int) -> DataFrame:
    """Map each node to its leader, the node with the lowest hash in any of its task-local components."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_find_local_leaders, coalesce_batches(batches, edges_per_task))

    node_type = edges.frame.schema["a"].dataType.simpleString()
    hashed_edges = edges.frame.coalesce(edges.rows // edges_per_task + 1).select(
        "a",
        "b",
        *(
            xxhash64(lit(seed), endpoint).alias(f"lot_{endpoint}")
            for endpoint in ("a", "b")
        ),
    )
    candidates = map_batches(
        hashed_edges,
        find_candidates,
        f"node {node_type}, lot bigint, leader {node_type}",
    )
    return candidates.groupBy("node").agg(min_by("leader", "lot").alias("component"))


def _find_local_leaders(held: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([held["a"], held["b"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    nodes = endpoints.dictionary
    hashes = np.empty(len(nodes), dtype=np.int64)
    hashes[codes] = np.concatenate([held["lot_a"].to_numpy(), held["lot_b"].to_numpy()])
    hash_order = np.argsort(hashes)
    src, dst = np.argsort(hash_order)[codes].reshape(2, -1)
    leaders = hash_order[merge_roots(np.arange(len(nodes)), src, dst)]
    return pa.record_batch(
        {
            "node": nodes.take(hash_order),
            "lot": hashes[leaders],
            "leader": nodes.take(leaders),
        }
    )

"""Connected components for skewed near-duplicate graphs, where one component may contain most of the nodes.

Implements the partition-aware variant (Park et al., 2016) of alternating star contraction (Kiveris et al., 2014).
Nodes are hash-partitioned, with partition ids stored in the ``*_home`` columns. Each task finds the components of
its edges and rewrites them as two-level stars: nodes point to a local root, their component's minimum node in their
partition, and only that root points to the overall minimum. This keeps a component's edges from piling up on one node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.llm.arrays import split_batch
from stayrank.sources.scratch import materialize

EDGE_SCHEMA = "high bigint, low bigint"
EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the minimum node of its component, as ``component_id``.

    Edges point from the larger node (``high``) to the smaller (``low``). The minimum node itself has no output row.
    """
    edges_df = materialize(edges_df, "links")
    num_edges = edges_df.count()
    if not num_edges:
        return edges_df.selectExpr("high AS node", "low AS component_id")
    num_partitions = max(
        -(-num_edges // edges_per_task),
        edges_df.sparkSession.sparkContext.defaultParallelism,
    )
    while True:
        edges_df = materialize(
            _contract_edges(
                _contract_edges(edges_df, num_partitions, "high"),
                num_partitions,
                "low",
                "high",
            ),
            "stars",
        )
        if edges_df.filter("NOT settled").isEmpty():
            return edges_df.selectExpr("high AS node", "component_id").dropDuplicates(
                ["node"]
            )


def build_spanning_edges(adjacency_df: DataFrame) -> DataFrame:
    """Reduce adjacency lists (``node``, ``neighbours``) to one edge per node and task, preserving connectivity."""

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty_edges = edges = build_star_edges(
            np.empty(0, np.int64), np.empty(0, np.int64)
        )
        for batch in batches:
            for block in split_batch(
                batch, pc.list_value_length(batch["neighbours"]), EDGES_PER_TASK
            ):
                nodes = np.repeat(
                    block["node"].to_numpy(),
                    pc.list_value_length(block["neighbours"]).to_numpy(),
                )
                neighbours = block["neighbours"].flatten().to_numpy()
                edges = build_star_edges(
                    np.append(edges["high"], nodes), np.append(edges["low"], neighbours)
                )
                if len(edges) > EDGES_PER_TASK:
                    yield from edges.to_batches()
                    edges = empty_edges
        yield from edges.to_batches()

    return adjacency_df.select("node", "neighbours").mapInArrow(
        reduce_batches, EDGE_SCHEMA
    )


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Replace the edges between ``src`` and ``dst`` with an edge from each node to its component's minimum node."""
    nodes, _, labels = _find_local_components(src, dst)
    is_non_root = labels != np.arange(len(nodes))
    return pa.table({"high": nodes[is_non_root], "low": nodes[labels[is_non_root]]})


def _find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted nodes, plus the edge endpoints and each node's component minimum as indices into them."""
    nodes, endpoints = np.unique(np.append(src, dst), return_inverse=True)
    labels = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    active_edges = endpoints
    while (active_edges := active_edges[:, active_edges[0] != active_edges[1]]).size:
        np.minimum.at(labels, active_edges.max(axis=0), active_edges.min(axis=0))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        active_edges = labels[active_edges]
    return nodes, endpoints, labels


def _contract_edges(
    edges_df: DataFrame, num_partitions: int, owner_end: str, *replica_ends: str
) -> DataFrame:
    """Contract each edge in the partition of its ``owner_end`` node, replicating it to those of ``replica_ends``."""

    def contract_partition(key: tuple, edges: pa.Table) -> pa.Table:
        nodes, (high, low), labels = _find_local_components(
            edges["high"].to_numpy(), edges["low"].to_numpy()
        )
        partitions = np.empty(len(nodes), np.int64)
        partitions[high], partitions[low] = (
            edges["high_home"].to_numpy(),
            edges["low_home"].to_numpy(),
        )
        _, first_idx, groups = np.unique(
            labels * num_partitions + partitions, return_index=True, return_inverse=True
        )
        local_roots = first_idx[groups]
        # Converged once every cross-partition edge points to the label that both partitions assign to it.
        is_unconverged = (partitions[high] != partitions[low]) & (labels[low] != low)
        should_rewrite = edges[f"{owner_end}_home"].to_numpy() == key[0].as_py()
        # A partition that owns no edges must still emit a row to report that it has not converged.
        should_rewrite[np.flatnonzero(is_unconverged)[:1]] = True
        out_idx = np.union1d(high[should_rewrite], low[should_rewrite])
        out_idx = np.setdiff1d(np.append(out_idx, local_roots[out_idx]), labels)
        return pa.table(
            {
                "high": nodes[out_idx],
                "low": nodes[
                    np.where(
                        local_roots[out_idx] == out_idx,
                        labels[out_idx],
                        local_roots[out_idx],
                    )
                ],
                "component_id": nodes[labels[out_idx]],
                "settled": np.full(len(out_idx), not is_unconverged.any()),
            }
        )

    partition_cols = {
        f"{end}_home": F.pmod(F.xxhash64(end), F.lit(num_partitions))
        for end in ("high", "low")
    }
    target_partitions = F.array_distinct(
        F.array(*[f"{end}_home" for end in (owner_end, *replica_ends)])
    )
    df = (
        edges_df.select("high", "low")
        .withColumns(partition_cols)
        .withColumn("part", F.explode(target_partitions))
    )
    return df.groupBy("part").applyInArrow(
        contract_partition, f"{EDGE_SCHEMA}, component_id bigint, settled boolean"
    )

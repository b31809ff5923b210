"""Connected components of an edge list, computed by graph contraction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.execution import delete_checkpoints
from demandkit.llm.hashing import mix64
from demandkit.llm.tables import join_lookup, checkpoint_and_cleanup
from demandkit.llm.tasks import Batches, Columns, map_partitions

EDGE_SCHEMA = "a long, b long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return a checkpointed DataFrame of each ``node`` in ``edges`` and its ``component``, the smallest reachable node.

    ``edges`` has the columns ``a`` and ``b``; self-loops are ignored. At each level every task contracts about
    ``links_per_task`` edges, and only conflicting root assignments between tasks become edges of the next level.
    Tasks choose their roots by a hash seeded with the level, so that chains shrink by a constant factor.
    """
    levels: list[DataFrame] = []
    edges = _normalize_edges(edges)
    while (edge_count := edges.count()) > links_per_task:
        partitioned = edges.repartitionByRange(
            -(-edge_count // links_per_task), "a", "b"
        )
        roots = checkpoint_and_cleanup(
            map_partitions(
                partitioned,
                partial(_contract_edges, len(levels) + 1),
                "node long, root long",
            )
        )
        levels.append(
            checkpoint_and_cleanup(
                roots.groupBy("node").agg(F.min("root").alias("parent"))
            )
        )
        delete_checkpoints(edges)
        edges = _normalize_edges(
            roots.join(levels[-1], "node").selectExpr("root AS a", "parent AS b")
        )
        delete_checkpoints(roots)

    labels = checkpoint_and_cleanup(
        map_partitions(
            edges.coalesce(1),
            partial(_contract_edges, None),
            "node long, component long",
        ),
        edges,
    )
    if not levels:
        return labels
    for parents in reversed(levels):
        labelled = join_lookup(
            parents, labels.withColumnRenamed("node", "parent"), "parent", "node"
        )
        labels = checkpoint_and_cleanup(
            labelled.select(
                "node", F.coalesce("component", "parent").alias("component")
            ),
            labels,
            parents,
        )
    min_nodes = checkpoint_and_cleanup(
        labels.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    relabelled = join_lookup(labels, min_nodes, "component", "node").selectExpr(
        "node", "smallest AS component"
    )
    return checkpoint_and_cleanup(relabelled, labels, min_nodes)


def label_local_components(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes ``0 .. node_count - 1`` with the smallest node in their component, given edges ``(src, dst)``."""
    labels = np.arange(node_count)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        unmerged = labels[src] != labels[dst]
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return checkpoint_and_cleanup(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_edges(seed: int | None, batches: Batches) -> Iterator[Columns]:
    """Yield a partition's nodes with their roots: the smallest node of each component, by hash if a seed is given."""
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        nodes, endpoints = np.unique(
            np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
            return_inverse=True,
        )
        if seed is not None:
            order = np.argsort(mix64(mix64(nodes.view(np.uint64)) + np.uint64(seed)))
            nodes = nodes[order]
            endpoints = np.argsort(order)[endpoints]
        yield [
            nodes,
            nodes[label_local_components(len(nodes), *endpoints.reshape(2, -1))],
        ]

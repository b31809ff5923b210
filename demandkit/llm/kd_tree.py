"""A KD-tree for exact, batched top-k search."""

from __future__ import annotations

from typing import Literal

import numpy as np

from demandkit.llm.arrays import concat_ranges, runs

# Higher scores are better for both metrics: the Euclidean score is the negated squared distance.
Metric = Literal["inner_product", "euclidean"]


class KDTree:
    """A KD-tree that splits at the median of the widest dimension and stores a tight bounding box per node."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> None:
        self._children: dict[int, list[int]] = {}
        self._leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        nodes, lows, highs = [np.argsort(ids)], [], []
        for node, rows in enumerate(nodes):
            node_points = points[rows]
            lows.append(node_points.min(axis=0))
            highs.append(node_points.max(axis=0))
            if len(rows) <= leaf_size:
                self._leaves[node] = ids[rows], node_points
                continue
            order = np.argpartition(
                node_points[:, np.argmax(highs[-1] - lows[-1])], len(rows) // 2
            )
            self._children[node] = [len(nodes), len(nodes) + 1]
            # Keep rows sorted by id, because tie-breaking depends on this order.
            nodes += [rows[np.sort(half)] for half in np.split(order, [len(rows) // 2])]
        self._lows = np.array(lows)
        self._highs = np.array(highs)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        metric: Metric,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` points as (query index, point id, score) arrays, breaking ties by smaller id.

        Points with the query's own id or a score below its ``min_scores`` entry are excluded. The search is best-first:
        each query expands the frontier node with the highest upper bound, and stops once that bound is below its k-th
        score. Queries that expand the same node in the same step share one matrix multiplication.
        """
        frontier = np.full((len(queries), len(self._lows)), -np.inf, queries.dtype)
        frontier[:, :1] = self._bounds(queries, [0], metric)
        top_scores = np.repeat(min_scores.astype(queries.dtype)[:, None], k, axis=1)
        hits = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, queries.dtype))
        ]
        active = np.arange(len(queries))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            upper_bounds = frontier[active, nodes]
            should_expand = (upper_bounds > -np.inf) & (
                upper_bounds >= top_scores[active, 0]
            )
            active = active[should_expand]
            nodes = nodes[should_expand]
            frontier[active, nodes] = -np.inf
            for node in np.unique(nodes).tolist():
                query_rows = active[nodes == node]
                if children := self._children.get(node):
                    frontier[query_rows[:, None], children] = self._bounds(
                        queries[query_rows], children, metric
                    )
                    continue
                ids, points = self._leaves[node]
                scores = _scores(queries[query_rows], points, metric)
                scores[query_ids[query_rows, None] == ids] = -np.inf
                top_scores[query_rows] = np.partition(
                    np.hstack([top_scores[query_rows], scores]), -k, axis=1
                )[:, -k:]
                rows, columns = _select_top_k_candidates(
                    scores, top_scores[query_rows, :1], k
                )
                hits.append((query_rows[rows], ids[columns], scores[rows, columns]))

        query_indices, ids, scores = map(np.concatenate, zip(*hits))
        order = np.flatnonzero(scores >= top_scores[query_indices, 0])
        order = order[np.lexsort((ids[order], -scores[order], query_indices[order]))]
        starts, sizes = runs(query_indices[order])
        top_indices = order[concat_ranges(starts, np.minimum(sizes, k))]
        return query_indices[top_indices], ids[top_indices], scores[top_indices]

    def _bounds(
        self, queries: np.ndarray, nodes: list[int], metric: Metric
    ) -> np.ndarray:
        """Return, for each query and node, an upper bound on the score of any point in the node's bounding box."""
        lows = self._lows[nodes]
        highs = self._highs[nodes]
        if metric == "inner_product":
            return np.maximum(queries, 0) @ highs.T + np.minimum(queries, 0) @ lows.T
        return -np.square(
            queries[:, None] - np.clip(queries[:, None], lows, highs)
        ).sum(axis=2)


def _scores(queries: np.ndarray, points: np.ndarray, metric: Metric) -> np.ndarray:
    products = queries @ points.T
    if metric == "inner_product":
        return products
    return (
        2 * products
        - np.square(queries).sum(axis=1)[:, None]
        - np.square(points, dtype=queries.dtype).sum(axis=1)
    )


def _select_top_k_candidates(
    scores: np.ndarray, kth_scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of entries above their row's k-th score, plus the first ``k`` ties per row."""
    rows, columns = np.nonzero((scores >= kth_scores) & (scores > -np.inf))
    ties = np.flatnonzero(scores[rows, columns] == kth_scores[rows, 0])
    starts, sizes = runs(rows[ties])
    excess_ties = ties[concat_ranges(starts + k, np.maximum(sizes - k, 0))]
    return np.delete(rows, excess_ties), np.delete(columns, excess_ties)

"""Exact top-k search over sparse vectors, using a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from demandkit.llm.arrays import (
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    runs,
)

BLOCK_SIZE = 64

# Scores are rounded to this many places, so that equal vectors tie regardless of summation order.
_DECIMAL_PLACES = 12


class SparseRows(NamedTuple):
    """Sparse vectors in CSR format: row ``i`` is slice ``offsets[i]:offsets[i + 1]`` of ``terms`` and ``weights``."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms and weights of one vector."""
        row_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.terms[row_slice], self.weights[row_slice]


class BlockMaxIndex:
    """Posting lists of positive weights, split into row-aligned blocks that each store their maximum weight."""

    def __init__(
        self, rows: SparseRows, term_count: int, block_size: int = BLOCK_SIZE
    ) -> None:
        sizes = np.diff(rows.offsets)
        row_ids = sizes_to_group_ids(sizes)
        nonempty_rows = np.flatnonzero(sizes)
        # Cluster rows by their highest-weighted term, which keeps the maxima of most other blocks low.
        top_entries = np.lexsort((-rows.weights, row_ids))[rows.offsets[nonempty_rows]]
        self._rows = nonempty_rows[
            np.lexsort((rows.weights[top_entries], rows.terms[top_entries]))
        ]
        position = np.zeros(len(sizes), np.int64)
        position[self._rows] = np.arange(len(nonempty_rows))

        order = np.lexsort((position[row_ids], rows.terms))
        terms = rows.terms[order]
        self._positions = position[row_ids[order]]
        self._weights = rows.weights[order]
        self._starts, self._sizes = runs(terms, self._positions // block_size)
        self._blocks = self._positions[self._starts] // block_size
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._parts_per_term = np.bincount(terms[self._starts], minlength=term_count)
        self._first_part = sizes_to_offsets(self._parts_per_term)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``k`` rows with the highest positive inner product, and their scores.

        Ties are broken by lowest row index. Blocks are scored in descending order of upper bound, in batches of
        increasing size, until no remaining block can reach the k-th score.
        """
        parts = concat_ranges(self._first_part[terms], self._parts_per_term[terms])
        factors = np.repeat(weights, self._parts_per_term[terms])
        blocks = self._blocks[parts]
        bounds = np.bincount(blocks, factors * self._maxima[parts]).round(
            _DECIMAL_PLACES
        )
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 4
        while len(
            candidates := np.flatnonzero(
                bounds >= scores[-1] if len(scores) == k else bounds > 0
            )
        ):
            in_batch = np.zeros(len(bounds), bool)
            in_batch[candidates[np.argsort(-bounds[candidates])[:batch_size]]] = True
            bounds[in_batch], batch_size = -1, 4 * batch_size

            mask = in_batch[blocks]
            sizes = self._sizes[parts[mask]]
            postings = concat_ranges(self._starts[parts[mask]], sizes)
            totals = np.bincount(
                self._positions[postings],
                np.repeat(factors[mask], sizes) * self._weights[postings],
            )
            hits = np.flatnonzero(totals)
            rows = np.append(rows, self._rows[hits])
            scores = np.append(scores, totals[hits].round(_DECIMAL_PLACES))
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
        return rows, scores

"""Compute word shingles as sets of 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from demandkit.llm.arrays import (
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    runs,
)
from demandkit.llm.hashing import mix64, hash_windows
from demandkit.llm.texts import Texts, WordSpans


@dataclass(frozen=True)
class ShingleSets:
    """Sorted shingle sets stored in a flat array: set ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, width: int) -> ShingleSets:
        """Build distinct ``width``-word shingles, lowercasing A-Z. Shorter texts give one, or none if they have no words."""
        words = WordSpans.of(Texts.of(column).lower_ascii())
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
        shingles = hash_windows(padded, width)[
            concat_ranges(
                sizes_to_offsets(word_counts + width - 1)[:-1], shingle_counts
            )
        ]
        offsets = sizes_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_idx, _ = runs(sizes_to_group_ids(shingle_counts), shingles)
        return cls(shingles[distinct_idx], np.searchsorted(distinct_idx, offsets))

    @classmethod
    def from_arrow(cls, column: pa.Array) -> ShingleSets:
        """Deserialize a binary column produced by :meth:`to_arrow`."""
        packed = Texts.of(column)
        return cls(packed.data.view(np.uint64), packed.offsets // 8)

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Serialize the sets to a binary column."""
        return Texts(self.values.view(np.uint8), 8 * self.offsets).to_arrow()

    def minhashes(self, num_hashes: int) -> np.ndarray:
        """Return ``num_hashes`` MinHash values per set. Each matches across two sets with probability equal to their Jaccard similarity."""
        seeds = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64))
        nonempty_idx = np.flatnonzero(self.sizes)
        hashes32 = self.values.astype(np.uint32) | np.uint32(1)
        starts = self.offsets[nonempty_idx]
        signatures = np.zeros((num_hashes, len(self.sizes)), np.uint64)
        permuted = np.empty_like(hashes32)
        for i, multiplier in enumerate(seeds.astype(np.uint32) | np.uint32(1)):
            signatures[i, nonempty_idx] = np.minimum.reduceat(
                np.multiply(hashes32, multiplier, out=permuted), starts
            )
        return mix64(np.ascontiguousarray(signatures.T) ^ seeds)

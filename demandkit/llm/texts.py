"""Text batches stored as flat NumPy arrays for vectorised rather than row-by-row processing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from demandkit.llm.arrays import sizes_to_offsets, concat_ranges
from demandkit.llm.hashing import GOLDEN_GAMMA, mix64

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self, null_like: pa.Array | None = None) -> pa.Array:
        """Return a zero-copy Arrow binary array, with the null mask of ``null_like`` if given."""
        validity = (
            None
            if null_like is None
            else pa.array(null_like.is_valid().to_numpy(False)).buffers()[1]
        )
        buffers = [validity, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the given byte ranges of ``data`` as a binary array."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            sizes_to_offsets(ends - starts),
        ).to_arrow()

    def lower_ascii(self) -> Texts:
        """Return a batch with A-Z lowercased and all other bytes unchanged."""
        return Texts(
            self.data | ((self.data - np.uint8(65) < 26).view(np.uint8) << 5),
            self.offsets,
        )


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in a batch. Text ``i`` contains words ``offsets[i] .. offsets[i + 1] - 1``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, in_word: np.ndarray | None = None) -> WordSpans:
        """Find the maximal runs of bytes in the ``in_word`` mask. By default, split on ASCII whitespace."""
        if in_word is None:
            in_word = (texts.data != 32) & (texts.data - np.uint8(9) > 4)
        same_word = np.zeros(len(in_word) + 1, bool)
        same_word[1:-1] = in_word[1:] & in_word[:-1]
        same_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~same_word[:-1])
        ends = np.flatnonzero(in_word & ~same_word[1:]) + 1
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte chunks."""
        padded = np.append(self.texts.data, np.zeros(8, np.uint8))
        chunks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = (
            mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes.view(np.uint64) * GOLDEN_GAMMA
        )

        long_word_idx = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tails = (
            chunks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes, word_idx, mix64(tails + offsets.view(np.uint64) * GOLDEN_GAMMA)
        )
        return hashes

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's index and the dictionary of distinct words."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.texts.data)
        )
        words_and_gaps = Texts(self.texts.data, boundaries).to_arrow()
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

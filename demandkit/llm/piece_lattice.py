"""Batched Viterbi segmentation of words over a SentencePiece vocabulary.

Words of equal length are processed together. The lattice is built by looking up their substring hashes in the sorted
piece keys; at each position, the best-scoring piece that ends there is stored as a backpointer.

A unigram model selects the path with the highest total score. A BPE model must reproduce greedy merging, whose result
is the only path where no two adjacent pieces would merge across their boundary. Transitions that would merge therefore
score negative infinity.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from demandkit.llm.hashing import GOLDEN_GAMMA

NO_PIECE = -1

# SentencePiece scores an unknown character this much below its least likely piece.
_UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)


class PieceLattice:
    """An index for batched search over a model's normal pieces, built from a mapping of text to ``(id, score)``."""

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        unknown_id: int,
        size: int,
        is_bpe: bool,
    ) -> None:
        self._unknown_id = unknown_id
        self._longest = max(map(len, pieces))
        self._merges = _MergeHistories(pieces, size, self._longest) if is_bpe else None
        texts = [
            text
            for text in pieces
            if self._merges is None or self._merges.reachable[pieces[text][0]]
        ]

        # The extra last entry is the score of NO_PIECE.
        self._scores = np.full(size + 1, -np.inf)
        ids = np.array([pieces[text][0] for text in texts], np.int32)
        self._scores[ids] = [pieces[text][1] for text in texts]
        self._scores[unknown_id] = self._scores[ids].min() - _UNKNOWN_PENALTY

        lengths = np.array([len(text) for text in texts])
        padded = to_code_points(
            "".join(text.ljust(self._longest) for text in texts)
        ).reshape(len(texts), -1)
        keys = np.zeros(len(texts), np.uint64)
        for position in range(self._longest):
            keys = np.where(
                position < lengths, _extend_hashes(keys, padded[:, position]), keys
            )
        self._keys = np.sort(keys)
        self._ids = ids[np.argsort(keys)]
        is_within_piece = np.arange(1, self._longest) < lengths[:, None]
        self._pairs = np.unique(
            _pack_pair_keys(padded[:, :-1], padded[:, 1:])[is_within_piece]
        )

    def can_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each character bigram occurs in any piece. If not, every path has a boundary there."""
        return (
            _search_sorted_keys(self._pairs, _pack_pair_keys(left, right))[1]
            if len(self._pairs)
            else np.zeros(len(left), bool)
        )

    def segment(self, words: np.ndarray) -> np.ndarray:
        """Segment one word per matrix row, returning the id of the piece ending at each character, or ``NO_PIECE``."""
        n_words, word_length = words.shape
        lattice = self._probe(words)
        all_rows = np.arange(n_words)
        best_scores = np.zeros((n_words, word_length + 1))
        backpointers = np.zeros((n_words, word_length + 1), np.int64)
        for end in range(1, word_length + 1):
            # Try longer pieces first to match SentencePiece's tie-breaking.
            piece_lengths = np.arange(min(end, self._longest), 0, -1)
            path_scores = (
                best_scores[:, end - piece_lengths]
                + self._scores[lattice[:, end, piece_lengths]]
            )
            if self._merges:
                word_idx, length_idx = np.nonzero(
                    (path_scores > -np.inf) & (piece_lengths < end)
                )
                boundary = end - piece_lengths[length_idx]
                left_ids = lattice[word_idx, boundary, backpointers[word_idx, boundary]]
                right_ids = lattice[word_idx, end, piece_lengths[length_idx]]
                is_invalid = self._merges.cross(
                    lattice, self._scores, word_idx, boundary, left_ids, right_ids
                )
                path_scores[word_idx[is_invalid], length_idx[is_invalid]] = -np.inf
            length_idx = path_scores.argmax(axis=1)
            best_scores[:, end], backpointers[:, end] = (
                path_scores[all_rows, length_idx],
                piece_lengths[length_idx],
            )

        piece_ids = np.full(words.shape, NO_PIECE, np.int32)
        word_idx = all_rows
        end = np.full(n_words, word_length)
        while len(word_idx):
            piece_ids[word_idx, end - 1] = lattice[
                word_idx, end, backpointers[word_idx, end]
            ]
            end = end - backpointers[word_idx, end]
            word_idx, end = word_idx[end > 0], end[end > 0]
        return piece_ids

    def _probe(self, words: np.ndarray) -> np.ndarray:
        """Build the ``[word, end, length]`` lattice of piece ids. The last length is a sentinel for overlong spans."""
        n_words, word_length = words.shape
        max_piece_length = min(word_length, self._longest)
        lattice = np.full(
            (n_words, word_length + 1, max_piece_length + 2), NO_PIECE, np.int32
        )
        hashes = np.zeros((n_words, word_length + 1), np.uint64)
        for size in range(1, max_piece_length + 1):
            hashes = _extend_hashes(hashes[:, :-1], words[:, size - 1 :])
            key_idx, found = _search_sorted_keys(self._keys, hashes)
            lattice[:, size:, size] = np.where(
                found, self._ids[key_idx], self._unknown_id if size == 1 else NO_PIECE
            )
        return lattice


class _MergeHistories:
    """BPE merge history per piece: each merge's score and the lengths of the first and last symbols before it."""

    def __init__(
        self, pieces: Mapping[str, tuple[int, float]], size: int, max_piece_length: int
    ) -> None:
        self.reachable = np.zeros(size, bool)
        self._next = np.full((size, max_piece_length), -np.inf)
        self._head, self._tail = np.ones((2, size, max_piece_length), np.int16)
        scores = {text: score for text, (_, score) in pieces.items()}
        for text, (piece_id, _) in pieces.items():
            symbols = list(text)
            for step in range(len(text) - 1):
                merge_scores = [
                    scores.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                if (score := max(merge_scores)) == -np.inf:
                    break
                merge_idx = merge_scores.index(score)
                symbols[merge_idx : merge_idx + 2] = [
                    symbols[merge_idx] + symbols[merge_idx + 1]
                ]
                self._next[piece_id, step] = score
                self._head[piece_id, step + 1], self._tail[piece_id, step + 1] = len(
                    symbols[0]
                ), len(symbols[-1])
            self.reachable[piece_id] = len(symbols) == 1

    def cross(
        self,
        lattice: np.ndarray,
        scores: np.ndarray,
        word_idx: np.ndarray,
        boundary: np.ndarray,
        left_ids: np.ndarray,
        right_ids: np.ndarray,
    ) -> np.ndarray:
        """Return whether BPE would merge across the boundary while building each pair of adjacent pieces.

        Both merge histories are replayed, taking the higher-scoring step first. Ties go to the leftmost merge.
        """
        crosses_boundary = np.zeros(len(word_idx), bool)
        pair_idx = np.arange(len(word_idx))
        max_steps = self._next.shape[1]
        left_cursor = left_ids.astype(np.int64) * max_steps
        right_cursor = right_ids.astype(np.int64) * max_steps
        while len(pair_idx):
            head_length = self._head.take(right_cursor)
            tail_length = self._tail.take(left_cursor)
            boundary_score = scores[
                lattice[
                    word_idx[pair_idx],
                    boundary[pair_idx] + head_length,
                    np.minimum(head_length + tail_length, lattice.shape[2] - 1),
                ]
            ]
            left_score = self._next.take(left_cursor)
            right_score = self._next.take(right_cursor)
            crosses_boundary[pair_idx] = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            active_idx = np.flatnonzero(
                ~crosses_boundary[pair_idx]
                & (np.maximum(left_score, right_score) > -np.inf)
            )
            advance_left = (left_score >= right_score)[active_idx]
            pair_idx = pair_idx[active_idx]
            left_cursor = left_cursor[active_idx] + advance_left
            right_cursor = right_cursor[active_idx] + ~advance_left
        return crosses_boundary


def _extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    hashes = (hashes + code_points + np.uint64(1)) * GOLDEN_GAMMA
    return hashes ^ hashes >> 32


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left << _CODE_POINT_BITS | right


def _search_sorted_keys(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return idx, sorted_keys[idx] == query_keys

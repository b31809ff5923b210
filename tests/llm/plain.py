"""Simple pure-Python reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations

Document = tuple[int | None, str | None]


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def find_repeated_positions(
    sequences: Sequence[tuple[int | None, Sequence]], width: int
) -> list[set[int]]:
    """Return each sequence's positions covered by a window that also occurs in a sequence with a smaller ID."""

    def sliding_windows(doc_id, sequence):
        return (
            []
            if doc_id is None
            else [
                sequence[start : start + width]
                for start in range(len(sequence) - width + 1)
            ]
        )

    min_id_by_window = {}
    for doc_id, sequence in sequences:
        for window in sliding_windows(doc_id, sequence):
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))
    return [
        {
            position
            for start, window in enumerate(sliding_windows(doc_id, sequence))
            if min_id_by_window[window] < doc_id
            for position in range(start, start + width)
        }
        for doc_id, sequence in sequences
    ]


def remove_positions(sequence: Sequence, positions: set[int]) -> tuple:
    return tuple(
        item for position, item in enumerate(sequence) if position not in positions
    )


def positions_to_spans(positions: set[int]) -> tuple[tuple[int, int], ...]:
    starts = sorted(position for position in positions if position - 1 not in positions)
    ends = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return tuple(zip(starts, ends))


def shingles_of(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return (
        {
            words[start : start + width]
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def jaccard_components(
    documents: Sequence[Document], threshold_percent: int
) -> dict[int, int]:
    """Cluster documents by exact Jaccard similarity, comparing every pair that shares a shingle."""
    shingle_sets = {doc_id: shingles_of(text) for doc_id, text in documents}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return find_connected_components(shingle_sets, edges)


def compute_text_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words covered by repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(words[start : start + 8] for start in range(len(words) - 7))
    repeated_starts = [
        start
        for start in range(len(words) - 7)
        if ngram_counts[words[start : start + 8]] > 1
    ]
    repeated_positions = {
        position for start in repeated_starts for position in range(start, start + 8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )

"""Deduplicate word-level passages across documents using sharded Aho-Corasick automata."""

from __future__ import annotations

from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from demandkit.llm.arrays import coverage_mask, sizes_to_offsets, runs
from demandkit.llm.hashing import hash_windows
from demandkit.llm.repeats import (
    HOT_ANCHOR_SEGMENTS,
    SPANS_SCHEMA,
    RepeatSearch,
    merge_repeat_spans,
    to_span_lists,
    window_starts,
    with_repeats,
)
from demandkit.llm.tasks import Columns, with_computed_columns
from demandkit.llm.texts import Texts, WordSpans


def remove_repeated_passages(
    docs: DataFrame, width: int = 50, hot_segments: int = HOT_ANCHOR_SEGMENTS
) -> DataFrame:
    """Remove every word in a ``width``-word window that also occurs in a document with a smaller ``doc_id``.

    Words are compared without normalization, whitespace between them is ignored, and all windows are matched against
    the original input. Returns every row with all its columns, the deduplicated ``text``, the original ``n_words``,
    ``n_removed`` and ``removed_spans`` as half-open word ranges. The remaining text keeps its spacing.

    A null text stays null and has zero words. Repeats within a document, or among rows with the same id, are kept.
    Rows with a null id are excluded from matching. Empty input returns no rows. ``hot_segments`` only affects how the
    work is distributed (see :mod:`demandkit.llm.repeats`).
    """
    search = RepeatSearch(True, width, -(-width // 3), match_passages, hot_segments)
    computed_schema = (
        f"text string, n_words long, n_removed long, removed_spans {SPANS_SCHEMA}"
    )
    return with_computed_columns(
        with_repeats(docs, search),
        "text",
        partial(_remove_word_spans, width),
        computed_schema,
    )


def match_passages(segments: Texts, doc_ids: np.ndarray, width: int) -> np.ndarray:
    """Flag windows that occur in an earlier document by scanning a shard with an automaton of its repeated passages."""
    words = WordSpans.of(segments)
    word_ids, _ = words.coded()
    starts, segment_idx = window_starts(words.offsets, width)
    passage_starts, window_counts, first_doc_ids = _find_repeated_passages(
        hash_windows(word_ids, width)[starts], segment_idx, doc_ids[segment_idx]
    )
    if not len(passage_starts):
        return np.zeros(len(starts), bool)

    word_sequence = tuple(word_ids.tolist())
    passage_lengths = window_counts + width - 1
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for passage_id, (start, length) in enumerate(
        zip(starts[passage_starts].tolist(), passage_lengths.tolist())
    ):
        automaton.add_word(word_sequence[start : start + length], passage_id)
    automaton.make_automaton()
    last_word, passage_ids = np.array(list(automaton.iter(word_sequence))).T

    first_word = last_word + 1 - passage_lengths[passage_ids]
    match_segments = np.searchsorted(words.offsets, last_word, "right") - 1
    is_duplicate = (first_word >= words.offsets[match_segments]) & (
        doc_ids[match_segments] > first_doc_ids[passage_ids]
    )
    first_window = np.searchsorted(starts, first_word[is_duplicate])
    return coverage_mask(
        first_window,
        first_window + window_counts[passage_ids[is_duplicate]],
        len(starts),
    )


def _find_repeated_passages(
    hashes: np.ndarray, segment_idx: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start window, window count and document id of each repeated passage's first occurrence.

    A passage is a maximal run of windows that always occur together. Every window shared by two or more documents
    belongs to exactly one passage, so matching the passages finds every occurrence of those windows.
    """
    order = np.argsort(hashes)
    run_starts, counts = runs(hashes[order])
    hash_ids = np.empty(len(hashes), np.int64)
    hash_ids[order] = np.repeat(np.arange(len(run_starts)), counts)

    def min_max_by_hash(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.minimum.reduceat(values[order], run_starts), np.maximum.reduceat(
            values[order], run_starts
        )

    min_successor, max_successor = min_max_by_hash(
        np.append(np.where(segment_idx[1:] == segment_idx[:-1], hash_ids[1:], -1), -1)
    )
    passage_continues = (
        (min_successor >= 0)
        & (min_successor == max_successor)
        & (counts == counts[min_successor])
    )
    starts = np.flatnonzero(~np.append(False, passage_continues[hash_ids[:-1]]))
    window_counts = np.diff(starts, append=len(hash_ids))

    min_doc_ids, max_doc_ids = min_max_by_hash(doc_ids)
    earliest_idx = np.flatnonzero(
        (doc_ids[starts] == min_doc_ids[hash_ids[starts]])
        & (doc_ids[starts] < max_doc_ids[hash_ids[starts]])
    )
    unique_idx = earliest_idx[
        np.unique(hash_ids[starts[earliest_idx]], return_index=True)[1]
    ]
    return starts[unique_idx], window_counts[unique_idx], doc_ids[starts[unique_idx]]


def _remove_word_spans(width: int, column: pa.StructArray) -> Columns:
    texts = Texts.of(column.field("text"))
    words = WordSpans.of(texts)
    row_idx, start, end = merge_repeat_spans(
        column.field("repeats"), words.offsets, width
    )
    n_words = np.diff(words.offsets)

    # Remove each span with its trailing whitespace, or its leading whitespace if the span ends the text.
    start_word = words.offsets[row_idx] + start
    end_word = words.offsets[row_idx] + end
    is_at_end = end == n_words[row_idx]
    byte_start = np.where(
        is_at_end & (start > 0), words.ends[start_word - 1], words.starts[start_word]
    )
    byte_end = np.where(
        is_at_end, words.ends[end_word - 1], words.starts.take(end_word, mode="clip")
    )

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_idx, values, len(texts)).astype(np.int64)

    sizes = np.diff(texts.offsets) - sum_by_text(byte_end - byte_start)
    deduplicated = Texts(
        texts.data[~coverage_mask(byte_start, byte_end, len(texts.data))],
        sizes_to_offsets(sizes),
    )
    spans = to_span_lists(row_idx, start, end, len(texts))
    return [
        deduplicated.to_arrow(null_like=column.field("text")),
        n_words,
        sum_by_text(end - start),
        spans,
    ]

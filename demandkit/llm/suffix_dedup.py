"""Deduplicate exact byte substrings across documents using depth-limited suffix arrays."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from demandkit.llm.arrays import coverage_mask, sizes_to_offsets, runs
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
from demandkit.llm.texts import Texts


def remove_repeated_bytes(
    docs: DataFrame,
    width: int = 50,
    hot_segments: int = HOT_ANCHOR_SEGMENTS,
    max_waves: int = 3,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``width``-byte window that also occurs in a document with a smaller id.

    Matches may overlap, never cross document boundaries, and are all computed on the original input. All rows and
    other columns are preserved. ``text`` is replaced by ``kept_bytes`` (binary, since a removal may split a character),
    the original length ``n_bytes``, ``n_removed`` and ``removed_spans`` (half-open byte ranges).

    Null text is treated as empty. Repeats within a document, or among rows with the same id, are kept. Rows with a null
    id are excluded from matching. Empty input produces empty output. ``hot_segments`` and ``max_waves`` only affect
    how the work is distributed (see :mod:`demandkit.llm.repeats`).
    """
    search = RepeatSearch(
        False, width, -(-2 * width // 5), match_suffixes, hot_segments, max_waves
    )
    added_ddl = (
        f"kept_bytes binary, n_bytes long, n_removed long, removed_spans {SPANS_SCHEMA}"
    )
    return with_computed_columns(
        with_repeats(docs, search),
        "text",
        partial(_remove_byte_spans, width),
        added_ddl,
        keep_source=False,
    )


def match_suffixes(segments: Texts, doc_ids: np.ndarray, width: int) -> np.ndarray:
    """Group a shard's suffixes by their first ``width`` bytes and flag those outside each group's earliest document."""
    starts, segment_idx = window_starts(segments.offsets, width)
    suffix_doc_ids = np.zeros(len(segments.data), np.int64)
    suffix_doc_ids[starts] = doc_ids[segment_idx]
    suffixes, group_ids = group_suffixes_by_prefix(segments.data, starts, width)
    group_starts, group_sizes = runs(group_ids)
    is_repeat = np.zeros(len(segments.data), bool)
    is_repeat[suffixes] = suffix_doc_ids[suffixes] > np.repeat(
        np.minimum.reduceat(suffix_doc_ids[suffixes], group_starts), group_sizes
    )
    return is_repeat[starts]


def group_suffixes_by_prefix(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes that share their first ``depth`` bytes with another, in sorted order, and their group ids.

    Uses a most-significant-digit radix sort. A digit is as many bytes as fit in 64 bits alongside the bucket id, so
    one pass splits all buckets at once. A suffix is dropped as soon as it is the only one in its bucket.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    prefixes64 = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    digit_bytes = (63 - len(suffixes).bit_length()) // 8
    bucket_ids = np.zeros(len(suffixes), np.uint64)
    for offset in range(0, depth, digit_bytes):
        bits = 8 * min(digit_bytes, depth - offset)
        keys = bucket_ids << bits | prefixes64[offset:][suffixes] >> (64 - bits)
        # After the first pass the keys are nearly sorted, which the stable sort exploits.
        order = np.argsort(keys, stable=offset > 0)
        keys = keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])[
            : len(keys) + 1
        ]
        tied_idx = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        suffixes = suffixes[order[tied_idx]]
        bucket_ids = np.cumsum(is_boundary[tied_idx], dtype=np.uint64)
    return suffixes, bucket_ids


def _remove_byte_spans(width: int, column: pa.StructArray) -> Columns:
    texts = Texts.of(column.field("text"))
    row_idx, starts, ends = merge_repeat_spans(
        column.field("repeats"), texts.offsets, width
    )
    n_bytes = np.diff(texts.offsets)
    n_removed = np.bincount(row_idx, ends - starts, len(texts)).astype(np.int64)
    is_removed = coverage_mask(
        texts.offsets[row_idx] + starts, texts.offsets[row_idx] + ends, len(texts.data)
    )
    deduplicated = Texts(texts.data[~is_removed], sizes_to_offsets(n_bytes - n_removed))
    return [
        deduplicated.to_arrow(),
        n_bytes,
        n_removed,
        to_span_lists(row_idx, starts, ends, len(texts)),
    ]

"""Tests for document chunking and sequence packing."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from demandkit.llm import queries
from demandkit.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from demandkit.llm.packing_plan import pack_best_fit_decreasing, plan_layouts
from demandkit.llm.tokenizing import BYTE_BPE_FILE, TokenizerFile
from tests.comparison import row_multiset
from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, read_sample_rows


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_buffer(TokenizerFile.read(BYTE_BPE_FILE).content)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "").ids, 2]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def count_sequences(layouts):
    return sum(layout.count for layout in layouts)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 30) | st.integers(1, 10**11)),
    st.integers(1, 12),
)
def test_plan_preserves_piece_length_histogram(histogram, num_groups):
    planned_counts = Counter()
    for layout in plan_layouts(histogram, 40, num_groups, 1 / 8):
        assert 0 < layout.used <= 40 and layout.count > 0
        for length, copies in layout.slots:
            planned_counts[length] += copies * layout.count
    assert planned_counts == histogram


def test_planner_beats_best_fit_decreasing_on_its_worst_case():
    histogram = {510: 6000, 270: 6000, 260: 6000, 230: 12_000}
    assert count_sequences(pack_best_fit_decreasing([], histogram, 1000)) == 11_000
    assert 9000 <= count_sequences(plan_layouts(histogram, 1000, 256, 1 / 8)) <= 9050


@pytest.mark.parametrize("scale", [1, 10**7])
def test_plan_is_near_optimal_with_bounded_layout_count(scale):
    rng = random.Random(0)
    histogram = Counter(
        int(rng.lognormvariate(6.4, 1)) % 1024 + 1 for _ in range(20_000)
    )
    layouts = plan_layouts(
        {length: count * scale for length, count in histogram.items()}, 1024, 256, 1 / 8
    )
    assert count_sequences(layouts) <= 1.005 * scale * sum(histogram.elements()) / 1024
    assert len(layouts) < 5000


def test_edge_case_rows_round_trip_through_packing(table):
    texts = 2 * EDGE_CASE_TEXTS + [" the" * 15, " the" * 16, "go " * 9000]
    rows = [(index % 4 or None, text) for index, text in enumerate(texts)]
    docs_df = table(
        f"{DOCUMENT_SCHEMA}, length string", *[(*row, "clash") for row in rows]
    )
    pieces_df = tokenize_and_split(docs_df, TokenizerFile.read(BYTE_BPE_FILE), 16, 2)
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "1 AS rank", "2 AS row", "3 AS offset"), 16
    )
    assert row_multiset(packed_df, *pieces_df.columns) == Counter(
        expected_pieces(rows, 16)
    )
    sequence_tokens = dict(
        assemble_sequences(packed_df).select("sequence_id", "token_ids").collect()
    )
    packed_rows = packed_df.collect()
    assert count_gapless_sequences(packed_rows, 16) == len(sequence_tokens)
    assert all(
        sequence_tokens[row.sequence_id][4 * row.offset :].startswith(row.token_ids)
        and row.rank == 1
        for row in packed_rows
    )


def test_rejects_invalid_piece_lengths(table):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            table(
                "doc_id long, piece int, length long",
                (1, 0, None),
                (2, 0, 0),
                (3, 0, 17),
                (4, 0, 16),
            ),
            16,
        )


def test_packed_pieces_query_matches_reference(spark, sample_dir):
    pieces = list(
        expected_pieces(
            read_sample_rows(sample_dir, "documents", "doc_id", "text"), 1024
        )
    )
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    assert count_gapless_sequences(packed_rows, 1024) <= math.ceil(
        1.02 * sum(piece[3] for piece in pieces) / 1024
    )

"""Tests for passage-level and byte-level deduplication."""

import hashlib
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandkit.llm import queries, repeats
from demandkit.llm.phrase_dedup import match_passages, remove_repeated_passages
from demandkit.llm.suffix_dedup import (
    match_suffixes,
    remove_repeated_bytes,
    group_suffixes_by_prefix,
)
from demandkit.llm.texts import Texts
from tests.comparison import row_multiset
from tests.llm.plain import (
    find_repeated_positions,
    positions_to_spans,
    remove_positions,
    split_words,
)
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    read_sample_rows,
)

SEGMENTS = st.lists(
    st.tuples(st.integers(-2, 3), st.text("ab", min_size=12, max_size=30)),
    min_size=1,
    max_size=8,
)


def corpus():
    rng = random.Random(3)
    passage = generate_text(rng, 70)
    line = generate_text(rng, 20)
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(rng, long_text, 40),
        passage,
        passage.replace(" ", "\n\t"),
    ]
    texts += [
        f"{generate_text(rng, rng.randrange(60))} {passage} {generate_text(rng, rng.randrange(3) * 20)}"
        for _ in range(20)
    ]
    texts += [
        f"{generate_text(rng, 40)} {line} {generate_text(rng, 40)}" for _ in range(20)
    ]
    texts += [" ".join(passage.split()[:size]) for size in (49, 50)]
    texts += [passage[:49], passage[:50], "é" * 60, "è" + "é" * 30]
    rows = list(zip(rng.sample(range(-40, 900), len(texts)), texts))
    return [
        *rows,
        rows[-9],
        (rows[-10][0], passage + " under a used id"),
        (None, passage),
    ]


def assert_bytes_match_brute_force(table, rows, **options):
    byte_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    results = remove_repeated_bytes(
        table(DOCUMENT_SCHEMA, *rows).repartition(3), **options
    ).collect()
    assert Counter(
        (row.doc_id, tuple(row.kept_bytes), tuple(row.removed_spans)) for row in results
    ) == Counter(
        (doc_id, remove_positions(data, positions), positions_to_spans(positions))
        for (doc_id, data), positions in zip(
            byte_rows, find_repeated_positions(byte_rows, 50)
        )
    )


@pytest.fixture
def sent(monkeypatch):
    """Record the bytes shuffled to shards per pass: ``bytes`` for segments, ``remains`` for hot-segment residuals."""
    shuffle_sizes = SimpleNamespace(bytes=[], remains=[])
    original_sharded = repeats._sharded

    def record_shuffle_size(df):
        sizes = shuffle_sizes.remains if "twins" in df.columns else shuffle_sizes.bytes
        sizes.append(df.selectExpr("sum(length(content))").first()[0])
        return original_sharded(df)

    monkeypatch.setattr(repeats, "_sharded", record_shuffle_size)
    return shuffle_sizes


@settings(deadline=None)
@given(SEGMENTS, st.integers(1, 12))
def test_matchers_flag_exactly_windows_seen_in_earlier_documents(segments, width):
    windows = [
        (doc_id, text[start : start + width])
        for doc_id, text in segments
        for start in range(len(text) - width + 1)
    ]
    expected = [
        any(
            other_id < doc_id and other_window == window
            for other_id, other_window in windows
        )
        for doc_id, window in windows
    ]
    ids = np.array([doc_id for doc_id, _ in segments])
    texts = [text for _, text in segments]
    assert match_suffixes(Texts.of(pa.array(texts)), ids, width).tolist() == expected
    assert (
        match_passages(
            Texts.of(pa.array([" ".join(text) for text in texts])), ids, width
        ).tolist()
        == expected
    )


def test_radix_sort_orders_tied_suffixes_only_up_to_depth():
    data = b"mississippi river, mississippi delta"
    suffixes, groups = group_suffixes_by_prefix(
        np.frombuffer(data, np.uint8), np.arange(len(data) - 9), 10
    )
    assert [data[start : start + 10] for start in suffixes] == sorted(
        2 * [b"mississipp", b"ississippi", b"ssissippi "]
    )
    assert groups.tolist() == [1, 1, 2, 2, 3, 3]


@pytest.mark.parametrize("hot_segments", [4, 1024])
def test_passages_match_brute_force(table, hot_segments):
    rows = corpus()
    repeated_positions = find_repeated_positions(
        [(doc_id, split_words(text)) for doc_id, text in rows], 50
    )
    results = remove_repeated_passages(
        table(DOCUMENT_SCHEMA, *rows).repartition(3), hot_segments=hot_segments
    ).collect()
    actual = [
        (
            row.doc_id,
            split_words(row.text),
            row.n_words,
            row.n_removed,
            tuple(row.removed_spans),
        )
        for row in results
    ]
    assert Counter(actual) == Counter(
        (
            doc_id,
            remove_positions(split_words(text), positions),
            len(split_words(text)),
            len(positions),
            positions_to_spans(positions),
        )
        for (doc_id, text), positions in zip(rows, repeated_positions)
    )
    assert {(row.doc_id, row.text) for row in results if not row.n_removed} <= set(rows)


@pytest.mark.parametrize("hot_segments", [4, 1024])
def test_bytes_match_brute_force(table, hot_segments):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in corpus()]
    results = remove_repeated_bytes(
        table(DOCUMENT_SCHEMA, *corpus()).repartition(3), hot_segments=hot_segments
    ).collect()
    actual = [
        (row.doc_id, tuple(row.kept_bytes), *row[2:4], tuple(row.removed_spans))
        for row in results
    ]
    assert Counter(actual) == Counter(
        (
            doc_id,
            remove_positions(data, positions),
            len(data),
            len(positions),
            positions_to_spans(positions),
        )
        for (doc_id, data), positions in zip(rows, find_repeated_positions(rows, 50))
    )


def test_duplicate_passages_are_shuffled_about_once_in_single_pass(table, sent):
    rng = random.Random(5)
    passage = rng.randbytes(2000).hex()
    rows = [
        (doc_id, rng.randbytes(1000 + doc_id).hex() + passage) for doc_id in range(10)
    ]
    assert_bytes_match_brute_force(table, rows)
    assert len(sent.bytes) == 1 and sent.bytes[0] < 1.5 * len(rows) * len(passage)


def test_scattered_duplicates_exceeding_corpus_size_are_shuffled_in_multiple_passes(
    table, sent
):
    rng = random.Random(6)
    phrases = [rng.randbytes(30).hex() for _ in range(1000)]
    assert_bytes_match_brute_force(
        table, [(doc_id, "".join(rng.sample(phrases, 30))) for doc_id in range(150)]
    )
    assert len(sent.bytes) > 1 and max(sent.bytes) < 150 * 30 * 60


def test_hot_passage_is_not_shuffled_per_window(table, configure, sent):
    configure(
        {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.enabled": "false"}
    )
    passage = random.Random(8).randbytes(500).hex()
    assert_bytes_match_brute_force(
        table, [(doc_id, passage) for doc_id in range(40)], hot_segments=4
    )
    assert sum(sent.bytes) < 40 * len(passage) and sum(sent.remains) < 5 * len(passage)


def test_hot_passages_exceeding_shard_size_match_brute_force(table, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 300)
    test_passages_match_brute_force(table, hot_segments=4)


@pytest.mark.parametrize("hot_segments", [2, 30, 1024])
def test_duplicates_within_and_across_documents_match_brute_force(
    table, configure, monkeypatch, hot_segments
):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1000)
    configure(
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"}
    )
    rng = random.Random(9)
    fragments = [
        "a" * 70,
        "ab" * 40,
        *[rng.randbytes(rng.randrange(5, 40)).hex() for _ in range(12)],
    ]
    rows = [
        (rng.randrange(60), "".join(rng.choices(fragments, k=rng.randrange(20))))
        for _ in range(80)
    ]
    assert_bytes_match_brute_force(table, rows, hot_segments=hot_segments)


def test_rows_sharing_doc_id_get_their_own_spans_regardless_of_length(table):
    text = random.Random(7).randbytes(500).hex()
    rows = [
        (1, text),
        (None, text),
        (None, None),
        (2, text),
        (2, text),
        (2, None),
        (2, ""),
    ]
    rows += [
        (size, variant)
        for size in range(49, 400, 13)
        for variant in (text, text[:size])
    ]
    assert_bytes_match_brute_force(table, rows)


@pytest.mark.parametrize(
    "rows",
    [[], [(None, "ab" * 50)], [(1, None), (2, ""), (3, "short")], [(1, "ab" * 50)]],
)
def test_corpus_without_duplicate_segments_is_unchanged(table, rows):
    assert_bytes_match_brute_force(table, rows)


def test_duplicate_spans_are_not_broadcast(spark, configure, tmp_path, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    spark.range(3000).selectExpr(
        "id AS doc_id", "sha2(string(id % 2900), 256) AS text"
    ).write.parquet(f"{tmp_path}/d")
    remove_repeated_bytes(spark.read.parquet(f"{tmp_path}/d")).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_duplicate_group_exceeding_shard_size_keeps_only_first_occurrence(table):
    docs_df = table(
        DOCUMENT_SCHEMA, *[(doc_id, "to and fro " * 2000) for doc_id in range(60)]
    ).repartition(4)
    removed_counts_df = remove_repeated_passages(docs_df).selectExpr(
        "doc_id = 0", "n_removed"
    )
    assert row_multiset(removed_counts_df) == {(True, 0): 1, (False, 6000): 59}


def test_passage_dedup_preserves_whitespace_and_extra_columns(table):
    docs_df = table(
        f"{DOCUMENT_SCHEMA}, owner string, version int, n_words string, `a.b` int",
        (1, "a b c", "me", 7, "stale", 0),
        (2, "x\ty  a b\nc z\n", None, None, None, None),
        (3, "x\n\na b c\n", "you", 8, "stale", 1),
    )
    assert row_multiset(
        remove_repeated_passages(docs_df, 3),
        "text",
        "owner",
        "version",
        "n_words",
        "`a.b`",
    ) == Counter(
        [
            ("a b c", "me", 7, 3, 0),
            ("x\ty  z\n", None, None, 6, None),
            ("x\n", "you", 8, 4, 1),
        ]
    )


def test_queries_match_brute_force_on_sample_documents(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    word_rows = [(doc_id, split_words(text)) for doc_id, text in rows]
    byte_rows = [(doc_id, text.encode()) for doc_id, text in rows]
    assert row_multiset(queries.repeated_passages(spark, sample_dir)) == Counter(
        (
            doc_id,
            len(words),
            len(positions),
            hashlib.sha256(
                " ".join(remove_positions(words, positions)).encode()
            ).hexdigest(),
        )
        for (doc_id, words), positions in zip(
            word_rows, find_repeated_positions(word_rows, 50)
        )
    )
    assert row_multiset(queries.repeated_bytes(spark, sample_dir)) == Counter(
        (
            doc_id,
            len(data),
            len(positions),
            len(positions_to_spans(positions)),
            hashlib.sha256(bytes(remove_positions(data, positions))).hexdigest(),
        )
        for (doc_id, data), positions in zip(
            byte_rows, find_repeated_positions(byte_rows, 50)
        )
    )

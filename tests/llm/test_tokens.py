"""Tests for tokenisation, SentencePiece and the token count cache against the reference tokenizer libraries."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from demandkit.llm import queries
from demandkit.llm.sentence_pieces import decode_pieces, encode_pieces, piece_codec
from demandkit.llm.token_counts import TokenCountCache, count_tokens
from demandkit.llm.tokenizing import BYTE_BPE_FILE, TokenizerFile
from tests.comparison import row_multiset
from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, read_sample_rows

FRAGMENTS = [
    *" \n\t  -=.aé1▁'",
    "  ",
    "the",
    "ing",
    "'s",
    "<|endoftext|>",
    "東京",
    "🙂",
    "aaaa",
    "----",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
    min_size=1,
    max_size=6,
)
# Appending this protobuf field to a SentencePiece model sets its model type to unigram.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def byte_bpe():
    tokenizer_file = TokenizerFile.read(BYTE_BPE_FILE)
    return tokenizer_file, Tokenizer.from_buffer(tokenizer_file.content)


@pytest.fixture(scope="module")
def piece_bpe():
    tokenizer_file = TokenizerFile.read(queries.SENTENCEPIECE_FILE)
    return tokenizer_file, SentencePieceProcessor(model_proto=tokenizer_file.content)


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(byte_bpe, texts):
    tokenizer_file, reference = byte_bpe
    assert tokenizer_file.encode(pa.array(texts)).to_pylist() == [
        reference.encode(text).ids for text in texts
    ]


@settings(deadline=None, max_examples=150)
@given(TEXTS)
def test_viterbi_matches_reference_for_bpe_model(piece_bpe, texts):
    tokenizer_file, reference = piece_bpe
    assert piece_codec(tokenizer_file).encode(
        pa.array(texts)
    ).to_pylist() == reference.encode(texts)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 400) | st.integers(0, 31_999), max_size=8),
        min_size=1,
        max_size=4,
    )
)
def test_decoding_arbitrary_ids_matches_reference(piece_bpe, id_lists):
    tokenizer_file, reference = piece_bpe
    decoded = piece_codec(tokenizer_file).decode(
        pa.array(id_lists, pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [reference.decode(ids) for ids in id_lists]


def test_viterbi_finds_best_path_for_unigram_model(piece_bpe, sample_dir):
    tokenizer_file = TokenizerFile(piece_bpe[0].content + UNIGRAM_MODEL_OVERRIDE, True)
    reference = SentencePieceProcessor(model_proto=tokenizer_file.content)
    words = sorted(
        {
            word
            for (text,) in read_sample_rows(sample_dir, "documents", "text")[:30]
            for word in text.split()
        }
    )
    encoded = piece_codec(tokenizer_file).encode(pa.array(words)).to_pylist()
    assert reference.decode(encoded) == words
    for actual_ids, reference_ids in zip(encoded, reference.encode(words)):
        assert sum(map(reference.get_score, actual_ids)) >= sum(
            map(reference.get_score, reference_ids)
        )
    assert sum(a == b for a, b in zip(encoded, reference.encode(words))) > 0.99 * len(
        words
    )


def test_sentencepiece_round_trips_edge_case_and_long_texts(table, piece_bpe):
    tokenizer_file, reference = piece_bpe
    texts = [*EDGE_CASE_TEXTS, "one", "a long text " * 100_000]
    docs_df = table(
        f"{DOCUMENT_SCHEMA}, ids string", *[(None, text, "stale") for text in texts]
    )
    encoded_df = encode_pieces(docs_df, tokenizer_file, verify=True)
    rows = decode_pieces(
        encoded_df.withColumnRenamed("text", "source"), tokenizer_file
    ).collect()
    assert Counter(row.source for row in rows) == Counter(texts)
    for row in rows:
        assert row.ids == reference.encode(row.source or "")
        assert row.text == (row.source or "").replace("▁", " ")
        assert row.round_trip == ("▁" not in (row.source or ""))


def test_decodes_null_and_unknown_ids(table, piece_bpe):
    id_lists = [None, [], [1, 2], [None], [-1], [10**6]]
    decoded_df = decode_pieces(table("ids array<int>", *zip(id_lists)), piece_bpe[0])
    assert row_multiset(decoded_df, "text") == Counter({("",): 3, (" ⁇ ",): 3})


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, table, tmp_path, byte_bpe, piece_bpe
):
    tokenizer_file, reference = byte_bpe
    initial_rows = [
        (i % 5 or None, text, b"clash")
        for i, text in enumerate(2 * EDGE_CASE_TEXTS + ["word " * 200_000])
    ]
    n_distinct = len({text or "" for _, text, _ in initial_rows})
    cache = TokenCountCache(spark, str(tmp_path), tokenizer_file)
    for rows, expected_entries in [
        (initial_rows, n_distinct),
        (initial_rows, n_distinct),
        (initial_rows + 2 * [(7, "a new text", None)], n_distinct + 1),
    ]:
        assert row_multiset(
            count_tokens(
                table(f"{DOCUMENT_SCHEMA}, digest binary", *rows),
                tokenizer_file,
                str(tmp_path),
            )
        ) == Counter(
            (doc_id, len((text or "").encode()), len(reference.encode(text or "").ids))
            for doc_id, text, _ in rows
        )
        assert cache.entries().count() == expected_entries

    piece_counts_df = count_tokens(
        table(DOCUMENT_SCHEMA, (1, EDGE_CASE_TEXTS[7])), piece_bpe[0], str(tmp_path)
    )
    assert (
        piece_counts_df.first().n_tokens
        == len(piece_bpe[1].encode(EDGE_CASE_TEXTS[7]))
        != len(reference.encode(EDGE_CASE_TEXTS[7]).ids)
    )


def test_normalising_tokenizer_encodes_full_texts():
    tokenizer_file = TokenizerFile.read("word_bpe_49k.json")
    reference = Tokenizer.from_buffer(tokenizer_file.content)
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert tokenizer_file.encode(pa.array(EDGE_CASE_TEXTS)).to_pylist() == expected


def test_queries_match_reference_on_sample_documents(
    spark, sample_dir, byte_bpe, piece_bpe
):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    token_counts = {
        doc_id: len(byte_bpe[1].encode(text).ids) for doc_id, text in texts.items()
    }
    assert row_multiset(queries.token_counts(spark, sample_dir)) == Counter(
        (doc_id, len(texts[doc_id].encode()), n_tokens, n_tokens > 1024)
        for doc_id, n_tokens in token_counts.items()
    )
    encoded = queries.sentencepiece_ids(spark, sample_dir).collect()
    assert {row.doc_id: (row.ids, row.round_trip) for row in encoded} == {
        doc_id: (piece_bpe[1].encode(text), True) for doc_id, text in texts.items()
    }

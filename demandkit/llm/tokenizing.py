"""Encode full texts with a public tokenizer file, producing exactly the same ids as its native library."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from demandkit.llm.arrays import to_list_array, sizes_to_offsets
from demandkit.llm.texts import Texts

Encoder = Callable[[pa.Array], pa.ListArray]

BYTE_BPE_FILE = "byte_bpe_50k.json"
TOKEN_LIST_TYPE = pa.list_(pa.int32())
# Tokenising uses larger slices than usual, because each distinct word is looked up once per slice.
ENCODING_SLICE_BYTES = 4 << 20

_WORDS_PER_LINE = 256


@dataclass(frozen=True)
class TokenizerFile:
    """An in-memory ``tokenizers`` (.json) or ``sentencepiece`` (.model) file. Executors need no access to its path."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> TokenizerFile:
        """Read a file by absolute path or from ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(
                f"Expected a .json or .model tokenizer file, not {path.name}"
            )
        return cls(path.read_bytes(), path.suffix == ".model")

    def version(self) -> str:
        """Return a digest of the file content and the tokenizer library's name and version."""
        library = sentencepiece if self.is_sentencepiece else tokenizers
        return hashlib.sha256(
            f"{library.__name__} {library.__version__} ".encode() + self.content
        ).hexdigest()

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Return token ids per text, without added special tokens, truncation or padding. Nulls give empty lists."""
        return _load_encoder(self)(column.fill_null(""))


class CachedWordEncoder:
    """Encodes texts word by word, caching each word's token ids up to a fixed size in bytes."""

    def __init__(self, encode_words: Encoder, max_cache_bytes: int = 24 << 20) -> None:
        self._encode_words = encode_words
        self._budget = max_cache_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], TOKEN_LIST_TYPE)

    def encode(self, texts: Texts, is_word_start: np.ndarray) -> pa.ListArray:
        """Return token ids per text. ``is_word_start`` marks the bytes before which a split cannot change any token."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return to_list_array(
            ids.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)],
            ids.values,
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        word_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        if len(misses):
            cache_idx[misses] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [
                    self._ids,
                    self._encode_words(words.take(misses).cast(pa.large_string())),
                ]
            )
            self._words = pa.concat_arrays([self._words, words.take(misses)])
        ids = self._ids.take(cache_idx)
        while len(self._words) and self._words.nbytes + self._ids.nbytes > self._budget:
            # Frequent words tend to be cached early, so evict the newest entries.
            num_retained = len(self._words) * 3 // 4
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        return ids


@lru_cache(maxsize=2)
def _load_encoder(file: TokenizerFile) -> Encoder:
    if file.is_sentencepiece:
        processor = sentencepiece.SentencePieceProcessor(model_proto=file.content)
        return lambda column: pa.array(
            processor.encode(column.to_pylist(), num_threads=1), TOKEN_LIST_TYPE
        )

    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(file.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(column: pa.Array) -> pa.ListArray:
        encodings = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in column.to_pylist()
        )
        return pa.array([encoding.ids for encoding, in encodings], TOKEN_LIST_TYPE)

    config = json.loads(file.content)
    return (
        _ByteLevelEncoder(config, encode_texts).encode
        if _is_plain_byte_level_bpe(config)
        else encode_texts
    )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where tokens do not depend on surrounding words."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config.get("normalizer"))
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(
            byte in model["vocab"]
            for byte in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


class _ByteLevelEncoder:
    """Encodes each distinct word once, which is several times faster than encoding full texts.

    The byte-level split pattern always starts a token at the last whitespace before a visible character, so it is safe
    to split texts and join words there. Bytes that could start Unicode whitespace or an added token are not treated
    as visible.
    """

    def __init__(self, config: dict, encode_texts: Encoder) -> None:
        self._encode_whole = encode_texts
        self._memo = CachedWordEncoder(self._encode_words)
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        tokens = {
            token_id: text for text, token_id in config["model"]["vocab"].items()
        } | added_tokens
        self._token_bytes = np.array(
            [len(tokens.get(token_id, "")) for token_id in range(max(tokens) + 1)]
        )
        self._is_visible = np.arange(256) > ord(" ")
        self._is_visible[
            [0xC2, 0xE1, 0xE2, 0xE3, *(text[0] for text in added_tokens.values())]
        ] = False

    def encode(self, column: pa.Array) -> pa.ListArray:
        texts = Texts.of(column)
        return self._memo.encode(texts, self._word_starts(texts))

    def _word_starts(self, texts: Texts) -> np.ndarray:
        is_word_start = (texts.data == ord(" ")) | (texts.data == ord("\n"))
        is_word_start[texts.offsets[texts.offsets > 0] - 1] = False
        whitespace_idx = np.flatnonzero(is_word_start)
        is_word_start[whitespace_idx] = self._is_visible[texts.data[whitespace_idx + 1]]
        return is_word_start

    def _encode_words(self, column: pa.Array) -> pa.ListArray:
        words = Texts.of(column)
        is_line_start = np.append(~self._word_starts(words)[words.offsets[:-1]], True)
        is_line_start[::_WORDS_PER_LINE] = True
        lines = (
            Texts(words.data, words.offsets[is_line_start])
            .to_arrow()
            .cast(pa.large_string())
        )
        ids = self._encode_whole(lines).flatten()
        return to_list_array(
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids.to_numpy()]), words.offsets
            ),
            ids,
        )

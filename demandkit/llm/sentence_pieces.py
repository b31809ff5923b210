"""Encode and decode SentencePiece ids, for unigram and BPE models without user-defined symbols."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from demandkit.llm.arrays import (
    to_list_array,
    list_sizes,
    sizes_to_offsets,
    concat_ranges,
)
from demandkit.llm.piece_lattice import NO_PIECE, PieceLattice, to_code_points
from demandkit.llm.tasks import Columns, with_computed_columns
from demandkit.llm.texts import Texts
from demandkit.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    TokenizerFile,
    CachedWordEncoder,
)

SPACE_MARKER = "▁"

# A longer span with no split point would form a batch of one, so it is segmented by SentencePiece directly.
_MAX_BATCHED_LENGTH = 64
_CHARS_PER_BATCH = 1 << 17
# Appending this protobuf field to a model disables its character map, dummy prefix and whitespace trimming.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def encode_pieces(
    docs: DataFrame, model: TokenizerFile, verify: bool = False
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column without BOS or EOS tokens. Null or empty text gives an empty list.

    The ids match SentencePiece's output, except where two unigram paths tie within rounding error. With ``verify``,
    also add ``round_trip``, which is true if the ids decode to the original text. Rows are encoded independently, so
    document ids, duplicates and other columns have no effect. Empty input produces empty output.
    """

    def encode(column: pa.Array) -> Columns:
        codec = piece_codec(model)
        texts = column.cast(pa.large_string()).fill_null("")
        ids = codec.encode(texts)
        return [ids, pc.equal(codec.decode(ids), texts)] if verify else [ids]

    added_ddl = "ids array<int>, round_trip boolean" if verify else "ids array<int>"
    return with_computed_columns(docs, "text", encode, added_ddl, ENCODING_SLICE_BYTES)


def decode_pieces(encoded_df: DataFrame, model: TokenizerFile) -> DataFrame:
    """Decode ``ids`` into a ``text`` column.

    A null or empty list decodes to an empty string. Control ids are dropped, null or out-of-range ids are treated as
    the unknown token, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    return with_computed_columns(
        encoded_df, "ids", lambda ids: [piece_codec(model).decode(ids)], "text string"
    )


class PieceCodec:
    """Encodes and decodes whole columns with a SentencePiece model."""

    def __init__(self, model: TokenizerFile) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=model.content)
        self._plain_processor = SentencePieceProcessor(
            model_proto=model.content + _IDENTITY_NORMALIZER_SPEC
        )
        self._unknown_id = processor.unk_id()
        self._size = processor.get_piece_size()
        self._is_control = np.array(
            [processor.is_control(piece_id) for piece_id in range(self._size)]
        )
        byte_ids = [
            piece_id for piece_id in range(self._size) if processor.is_byte(piece_id)
        ]
        self._byte_ids = np.array(sorted(byte_ids, key=processor.id_to_piece), np.int32)

        special_ids = {
            self._unknown_id,
            *byte_ids,
            *np.flatnonzero(self._is_control).tolist(),
        }
        normal_ids = [
            piece_id
            for piece_id in range(self._size)
            if piece_id not in special_ids and not processor.is_unused(piece_id)
        ]
        vocab = {
            processor.id_to_piece(piece_id): (piece_id, processor.get_score(piece_id))
            for piece_id in normal_ids
        }
        self._lattice = PieceLattice(
            vocab, self._unknown_id, self._size, _is_bpe(processor)
        )
        self._spaces_open_words = not any(
            SPACE_MARKER in text.lstrip(SPACE_MARKER) for text in vocab
        )
        self._memo = CachedWordEncoder(self._encode_words)

        # Each piece has two surface forms: mid-text in the first half of the list, start-of-text in the second.
        surfaces = 2 * [
            processor.decode([piece_id]).encode() for piece_id in range(self._size)
        ]
        for text, (piece_id, _) in vocab.items():
            surfaces[piece_id] = text.replace(SPACE_MARKER, " ").encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = surfaces[self._size + piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        texts = Texts.of(
            pa.array(
                [self._processor.normalize(text) for text in column.to_pylist()],
                pa.large_string(),
            )
        )
        padded, (first, second, third) = (
            np.pad(texts.data, (3, 2)),
            SPACE_MARKER.encode(),
        )
        is_space = (
            (padded[:-2] == first) & (padded[1:-1] == second) & (padded[2:] == third)
        )
        return self._memo.encode(
            texts, is_space[3:] & ~is_space[:-3] & self._spaces_open_words
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        offsets = sizes_to_offsets(list_sizes(id_lists))
        ids = np.where((ids < 0) | (ids >= self._size), self._unknown_id, ids)
        starts, ends = offsets[:-1], offsets[1:]
        while len(starts):
            starts, ends = starts[starts < ends], ends[starts < ends]
            is_control = self._is_control[ids[starts]]
            ids[starts] += self._size
            starts = starts[is_control] + 1
            ends = ends[is_control]

        surfaces = Texts.of(self._surfaces.take(ids))
        joined = Texts(surfaces.data, surfaces.offsets[offsets]).to_arrow()
        try:
            return joined.cast(pa.large_string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in joined.to_pylist()
            )
            return pa.array(
                [re.sub(r"[\udc80-\udcff]", "�", text) for text in escaped],
                pa.large_string(),
            )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        utf8 = Texts.of(words).data
        text = utf8.tobytes().decode()
        offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        ids_by_end = self._segment(text, offsets)
        is_unknown = ids_by_end == self._unknown_id
        counts = (ids_by_end != NO_PIECE).astype(np.int64)
        if not len(self._byte_ids):
            follows_unknown = np.append(False, is_unknown)
            follows_unknown[offsets] = False
            counts[is_unknown & follows_unknown[:-1]] = 0
            return to_list_array(
                sizes_to_offsets(counts)[offsets], np.repeat(ids_by_end, counts)
            )

        char_starts = np.flatnonzero(utf8 & 0xC0 != 0x80)
        counts[is_unknown] = np.diff(char_starts, append=len(utf8))[is_unknown]
        ids = np.repeat(ids_by_end, counts)
        id_offsets = sizes_to_offsets(counts)
        fallback_bytes = utf8[
            concat_ranges(char_starts[is_unknown], counts[is_unknown])
        ]
        ids[concat_ranges(id_offsets[:-1][is_unknown], counts[is_unknown])] = (
            self._byte_ids[fallback_bytes]
        )
        return to_list_array(id_offsets[offsets], ids)

    def _segment(self, text: str, word_offsets: np.ndarray) -> np.ndarray:
        """Return the id of the piece that ends at each character of the concatenated words, or ``NO_PIECE``."""
        code_points = to_code_points(text)
        is_boundary = np.concatenate(
            [[True], ~self._lattice.can_join(code_points[:-1], code_points[1:]), [True]]
        )
        is_boundary[word_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)

        ids_by_end = np.full(len(text), NO_PIECE, np.int32)
        for length in np.unique(lengths[lengths <= _MAX_BATCHED_LENGTH]):
            same_length_starts = starts[lengths == length]
            for batch in np.array_split(
                same_length_starts,
                len(same_length_starts) * length // _CHARS_PER_BATCH + 1,
            ):
                positions = batch[:, None] + np.arange(length)
                ids_by_end[positions] = self._lattice.segment(code_points[positions])
        for start, length in zip(
            starts[lengths > _MAX_BATCHED_LENGTH],
            lengths[lengths > _MAX_BATCHED_LENGTH],
        ):
            ids = self._plain_processor.encode(text[start : start + length])
            ids_by_end[start : start + length][: len(ids)] = ids
        return ids_by_end


@lru_cache(maxsize=2)
def piece_codec(model: TokenizerFile) -> PieceCodec:
    """Return the codec for a model, cached per process."""
    return PieceCodec(model)


def _is_bpe(processor: SentencePieceProcessor) -> bool:
    """Detect a BPE model by trying n-best encoding, which only unigram models support."""
    try:
        return not processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return True

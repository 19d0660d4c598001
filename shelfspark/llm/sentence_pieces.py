"""Encoding and decoding with a SentencePiece BPE model that uses byte fallback.

The sentencepiece library loads the model and normalises the text. This module implements merging and decoding.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr
from sentencepiece import SentencePieceProcessor

from shelfspark.errors import InputError
from shelfspark.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
)
from shelfspark.llm.batches import apply_batched_udf, sanitize_text
from shelfspark.llm.merge_rounds import BpeMerger
from shelfspark.llm.rows import expand_struct
from shelfspark.llm.token_counts import CONTINUATION_PREFIX
from shelfspark.session import broadcast_value

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"
_EMPTY_IDS_SQL = "CAST(array() AS array<int>)"


def encode(documents: DataFrame, model_file: str) -> DataFrame:
    """Add or replace ``token_ids`` with the full text's ids, without BOS or EOS. Null text gives an empty array."""
    model = broadcast_value(documents.sparkSession, load_model(model_file))
    ids = apply_batched_udf(
        documents,
        lambda texts: model.value.encode(texts),
        "array<int>",
        sanitize_text(),
    )
    return documents.withColumn("token_ids", ids)


def decode(df: DataFrame, model_file: str) -> DataFrame:
    """Add or replace ``decoded`` with the text of ``token_ids``.

    A null array is treated as empty. Null and out-of-range ids decode as the unknown token.
    """
    model = broadcast_value(df.sparkSession, load_model(model_file))
    ids = coalesce(col("token_ids"), expr(_EMPTY_IDS_SQL))
    return df.withColumn(
        "decoded",
        apply_batched_udf(
            df, lambda id_lists: model.value.decode(id_lists), "string", ids
        ),
    )


def round_trip(documents: DataFrame, model_file: str) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single Python UDF instead of two."""
    model = broadcast_value(documents.sparkSession, load_model(model_file))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = model.value.encode(texts)
        return to_struct_array(token_ids=ids, decoded=model.value.decode(ids))

    result_struct = apply_batched_udf(
        documents,
        encode_and_decode,
        "token_ids array<int>, decoded string",
        sanitize_text(),
    )
    return expand_struct(documents, result_struct)


def load_model(model_file: str) -> PieceModel:
    """Load a model, rejecting unsupported types such as unigram that would be tokenized incorrectly."""
    processor = SentencePieceProcessor(model_file=model_file)
    model = PieceModel(processor)
    sample_texts = [
        "".join(list(_get_text_piece_ids(processor))[:2000]) + chr(sys.maxunicode),
        "  a  b ",
    ]
    ids = model.encode(pa.array(sample_texts))
    if ids.to_pylist() != processor.encode(sample_texts) or model.decode(
        ids
    ).to_pylist() != processor.decode(ids.to_pylist()):
        raise InputError(
            f"{model_file} is not a plain byte-pair model with byte fallback."
        )
    return model


def build_word_piece_vocabulary(model_file: str) -> list[str]:
    """Convert a model's pieces to WordPiece notation. Space-prefixed pieces and single characters can start a word."""
    pieces = _get_text_piece_ids(SentencePieceProcessor(model_file=model_file))
    initial_pieces = {
        piece.removeprefix(_SPACE_MARKER)
        for piece in pieces
        if piece.startswith(_SPACE_MARKER) or len(piece) == 1
    }
    vocabulary = {CONTINUATION_PREFIX + piece for piece in pieces} | {
        piece for piece in initial_pieces if not piece.startswith(CONTINUATION_PREFIX)
    }
    return sorted(piece for piece in vocabulary if piece and _SPACE_MARKER not in piece)


def _get_text_piece_ids(processor: SentencePieceProcessor) -> dict[str, int]:
    ids = list(range(len(processor)))
    special_flags = zip(
        processor.is_control(ids),
        processor.is_unknown(ids),
        processor.is_byte(ids),
        processor.is_unused(ids),
    )
    return {
        piece: piece_id
        for piece_id, piece, flags in zip(
            ids, processor.id_to_piece(ids), special_flags
        )
        if not any(flags)
    }


class PieceModel:
    """Array-backed SentencePiece model.

    A symbol is a piece id or, for an out-of-vocabulary character, the vocabulary size plus its code point.
    """

    def __init__(self, processor: SentencePieceProcessor):
        self._library = processor
        self._size = len(processor)
        pieces = _get_text_piece_ids(processor)
        ids = list(range(len(processor)))
        self._merges = BpeMerger(pieces, np.array(processor.get_score(ids)))
        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        self._symbols = np.arange(sys.maxunicode + 1, dtype=np.int32) + self._size
        for piece, piece_id in pieces.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = piece_id

        # No merge can span two characters that are never adjacent in a piece, so such a pair marks a word boundary.
        char_pairs = np.array(
            [
                (ord(left), ord(right))
                for piece in pieces
                for left, right in zip(piece, piece[1:])
            ]
        )
        alphabet = np.unique(char_pairs)
        self._letters = np.zeros(sys.maxunicode + 1, np.uint16)
        self._letters[alphabet] = np.arange(1, len(alphabet) + 1)
        self._joinable = np.zeros((len(alphabet) + 1,) * 2, bool)
        self._joinable[tuple(self._letters[char_pairs.T])] = True

        self._is_control = np.array(processor.is_control(ids))
        self._spellings = pa.array(
            self._spelled(pieces, "") + self._spelled(pieces, _SPACE_MARKER),
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids, running BPE merges only once per distinct word."""
        normalised = list(map(self._library.normalize, texts.to_pylist()))
        text_offsets = lengths_to_offsets(list(map(len, normalised)))
        code_points = np.frombuffer("".join(normalised).encode("utf-32-le"), "<u4")
        char_indices = self._letters.take(code_points)
        is_word_start = np.ones(len(code_points) + 1, bool)
        is_word_start[1:-1] = ~self._joinable.take(
            char_indices[:-1].astype(np.int64) * len(self._joinable) + char_indices[1:]
        )
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)

        words = to_binary_array(
            self._symbols.take(code_points), word_offsets
        ).dictionary_encode()
        symbols, offsets = flatten_to_bytes(words.dictionary)
        merged = self._with_byte_fallback(
            *self._merges.merged(symbols.view(np.int32), offsets // 4)
        )
        ids, offsets = flatten_to_bytes(to_binary_array(*merged).take(words.indices))
        return to_list_array(
            ids.view(np.int32),
            offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Each invalid UTF-8 byte becomes a replacement character."""
        offsets = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._library.unk_id())
        non_control_positions = np.append(
            np.flatnonzero(~self._is_control.take(ids)), len(ids)
        )
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += self._size
        data, piece_offsets = flatten_to_bytes(self._spellings.take(ids))
        text_bytes = to_binary_array(data, piece_offsets[offsets])
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in text_bytes.to_pylist()
            )
            return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])

    def _spelled(self, pieces: dict[str, int], prefix_to_strip: str) -> list[bytes]:
        """Build an id-to-bytes table. ``prefix_to_strip`` removes the space that encoding prepends to a text."""
        id_to_bytes = [b""] * self._size
        id_to_bytes[self._library.unk_id()] = self._library.decode(
            [self._library.unk_id()]
        ).encode()
        for byte, piece_id in enumerate(self._byte_ids):
            id_to_bytes[piece_id] = bytes([byte])
        for piece, piece_id in pieces.items():
            id_to_bytes[piece_id] = (
                piece.removeprefix(prefix_to_strip).replace(_SPACE_MARKER, " ").encode()
            )
        return id_to_bytes

    def _with_byte_fallback(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        code_points = symbols - self._size
        ids_per_symbol = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        fallback_bytes = (
            code_points[code_points >= 0]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        ids = np.repeat(symbols, ids_per_symbol)
        ids[ids >= self._size] = self._byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return ids, lengths_to_offsets(ids_per_symbol)[offsets]

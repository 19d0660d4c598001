"""Span tagging with a conditional random field (CRF) over word shape and context features."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfspark.llm import crf
from shelfspark.llm.arrays import (
    TokenizedTexts,
    build_byte_mask,
    combine_hashes,
    flatten_to_bytes,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    hash_spans,
)

_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
_MIN_OCCURRENCES = 4
# A word's core is the word with surrounding quotes and punctuation stripped.
_OPENS_CORE = build_byte_mask(rb"[A-Za-z0-9(+\x80-\xFF]")
_CLOSES_CORE = build_byte_mask(rb"[A-Za-z0-9\x80-\xFF]")
_ALL_BYTES = bytes(range(256))
_LOWERCASE_TABLE = np.frombuffer(_ALL_BYTES.lower(), np.uint8)
_SHAPE_TABLE = np.frombuffer(
    re.sub(
        rb"[0-9]",
        b"9",
        re.sub(rb"[A-Z]", b"X", re.sub(rb"[a-z\x80-\xFF]", b"x", _ALL_BYTES)),
    ),
    np.uint8,
)
_CHAR_CLASSES = (rb"[a-z\x80-\xFF]", rb"[A-Z]", rb"[0-9]", rb"@", rb"[-_./]")
_CHAR_CLASS_BITS = sum(
    build_byte_mask(char_class).astype(np.uint8) << bit
    for bit, char_class in enumerate(_CHAR_CLASSES)
)
_LENGTH_BIN_EDGES = (2, 4, 7, 10, 13, 17, 20, 28, 48)


class ShapeTagger:
    """Span tagger trained on texts that are each labeled with a list of {kind, start, end} in code points."""

    def __init__(self, texts: pa.Array, spans: pa.ListArray):
        lines = _LineFeatures(texts)
        annotations = spans.flatten()
        kinds, kind_ids = np.unique(
            annotations.field("kind").to_numpy(zero_copy_only=False),
            return_inverse=True,
        )
        self._kinds = np.array([None, *kinds], object)
        labels = np.zeros(len(lines.words), np.int64)
        text_ids = spans.value_parent_indices().to_numpy()
        starts, ends = lines.words_within(
            text_ids,
            annotations.field("start").to_numpy(),
            annotations.field("end").to_numpy(),
        )
        labels[concat_ranges(starts, ends - starts)] = np.repeat(
            kind_ids + 1, ends - starts
        )

        # Rare features get no weight, so the model learns to handle out-of-vocabulary words.
        feature_hashes, counts = np.unique(
            lines.traits[lines.around], return_counts=True
        )
        self._traits = pd.Index(
            feature_hashes[counts >= _MIN_OCCURRENCES * len(_CONTEXT_OFFSETS)]
        )
        num_features = len(self._traits) + 1
        feature_ids = self._numbers(lines)
        features = np.hstack(
            [
                feature_ids[neighbors] + position * num_features
                for position, neighbors in enumerate(lines.around)
            ]
        )
        weights, transitions = crf.fit(
            features,
            labels,
            lines.offsets,
            (len(_CONTEXT_OFFSETS) * num_features, len(self._kinds)),
        )
        self._weights = weights.reshape(len(_CONTEXT_OFFSETS), num_features, -1).astype(
            np.float32
        )
        self._transitions = transitions.astype(np.float32)

    def spans(self, texts: pa.Array) -> list[tuple[int, str, int, int]]:
        """Return (text index, kind, start, end) for every predicted span, in order."""
        lines = _LineFeatures(texts)
        feature_ids = self._numbers(lines).T
        emissions = np.zeros((len(lines.words), len(self._kinds)), np.float32)
        for weights, neighbors in zip(self._weights, lines.around):
            emissions += sum(weights.take(ids, axis=0) for ids in feature_ids).take(
                neighbors, axis=0
            )
        labels = crf.viterbi(emissions, self._transitions, lines.offsets)

        is_boundary = np.append(run_start_mask(labels), True)
        is_boundary[lines.offsets] = True
        first = np.flatnonzero(is_boundary[:-1] & (labels > 0))
        last = np.flatnonzero(is_boundary[1:] & (labels > 0))
        text_ids, starts, ends = lines.extent(first, last)
        return list(
            zip(
                text_ids.tolist(),
                self._kinds[labels[first]],
                starts.tolist(),
                ends.tolist(),
            )
        )

    def _numbers(self, lines: _LineFeatures) -> np.ndarray:
        return (
            self._traits.get_indexer(lines.traits.ravel()).reshape(lines.traits.shape)
            + 1
        )


class _LineFeatures:
    """Word features for a batch of texts, with each line treated as a separate sequence.

    ``traits`` has one row of feature hashes per distinct word, plus a final padding row for line boundaries. ``around``
    holds the row index into ``traits`` for each context offset and word.
    """

    def __init__(self, texts: pa.Array):
        data, self._text_offsets = flatten_to_bytes(texts)
        self._continuations = np.flatnonzero(data >> 6 == 2)
        self.words = TokenizedTexts.of(texts)
        line_breaks = np.searchsorted(
            self.words.starts, np.flatnonzero(data == ord("\n"))
        )
        self.offsets = np.union1d(self.words.offsets, line_breaks)

        encoded = self.words.column().dictionary_encode()
        self._spelling = encoded.indices.to_numpy()
        self.traits, self._leading, self._trailing = _traits(
            *flatten_to_bytes(encoded.dictionary)
        )
        radius = max(_CONTEXT_OFFSETS)
        num_words = len(self.words)
        line_ids = offsets_to_segment_ids(self.offsets)
        padded_line_ids = np.pad(line_ids, radius, constant_values=-1)
        padded_word_ids = np.pad(self._spelling, radius)
        windows = [
            slice(radius + offset, radius + offset + num_words)
            for offset in _CONTEXT_OFFSETS
        ]
        self.around = np.stack(
            [
                np.where(
                    padded_line_ids[window] == line_ids,
                    padded_word_ids[window],
                    len(encoded.dictionary),
                )
                for window in windows
            ]
        )

    def extent(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and code point range from each ``first`` word's core through the ``last`` word's core."""
        text_ids = np.searchsorted(self.words.offsets, first, "right") - 1
        text_starts = self._code_points(self._text_offsets[text_ids])
        starts = self._code_points(
            self.words.starts[first] + self._leading[self._spelling[first]]
        )
        ends = self._code_points(
            self.words.ends[last] - self._trailing[self._spelling[last]]
        )
        return text_ids, starts - text_starts, ends - text_starts

    def words_within(
        self, text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of words that overlap each code point span."""
        text_starts = self._code_points(self._text_offsets[text_ids])
        first = np.searchsorted(
            self._code_points(self.words.ends), text_starts + starts, "right"
        )
        return first, np.maximum(
            first,
            np.searchsorted(self._code_points(self.words.starts), text_starts + ends),
        )

    def _code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(self._continuations, byte_offsets)


def _traits(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's feature hashes and the number of bytes before and after its core.

    For ``"Ab-12",`` the features are the lowercased core ``ab-12``, its shape ``Xx-99``, its short shape ``Xx-9``, the
    character classes combined with the binned length, the trailing punctuation ``",`` and the raw word.
    """
    candidate_starts = np.append(np.flatnonzero(_OPENS_CORE.take(data)), len(data))
    candidate_ends = np.append(0, np.flatnonzero(_CLOSES_CORE.take(data)) + 1)
    starts = candidate_starts[np.searchsorted(candidate_starts, offsets[:-1])]
    ends = candidate_ends[np.searchsorted(candidate_ends, offsets[1:], "right") - 1]
    has_no_core = starts >= ends
    starts = np.where(has_no_core, offsets[:-1], starts)
    ends = np.where(has_no_core, offsets[1:], ends)

    shapes = _SHAPE_TABLE.take(data)
    run_starts = run_start_mask(shapes)
    run_starts[starts] = True
    run_starts = np.flatnonzero(run_starts)
    char_classes = np.bitwise_or.reduceat(
        _CHAR_CLASS_BITS.take(data), offsets[:-1]
    ).astype(np.uint64)
    features = [
        hash_spans(_LOWERCASE_TABLE.take(data), starts, ends),
        hash_spans(shapes, starts, ends),
        hash_spans(
            shapes[run_starts],
            np.searchsorted(run_starts, starts),
            np.searchsorted(run_starts, ends),
        ),
        combine_hashes(
            char_classes,
            np.searchsorted(_LENGTH_BIN_EDGES, ends - starts, "right").astype(np.uint64)
            + 1,
        ),
        hash_spans(data, ends, offsets[1:]) + 1,
        hash_spans(data, offsets[:-1], offsets[1:]),
    ]
    padded_features = np.pad(np.stack(features, axis=1), ((0, 1), (0, 0)))
    feature_hashes = combine_hashes(
        np.arange(1, len(features) + 1, dtype=np.uint64), padded_features
    )
    return feature_hashes, starts - offsets[:-1], offsets[1:] - ends

"""Caching for expensive computations, so they run once per distinct word instead of once per occurrence."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfspark.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    flatten_to_bytes,
    hash_spans,
)

_BYTES_PER_ENTRY, _SLOTS_PER_ENTRY = 24, 3


class WordCache:
    """Direct-mapped cache of byte strings for up to ``size`` words, backed by fixed-size arrays and cleared when full.

    Each word hashes to one slot, which points to the latest entry stored there. A hit requires an exact word match.
    """

    def __init__(self, size: int = 2_000_000):
        self._size = size
        # Allocate the arrays lazily so they are never serialized to the executors.
        self._slots = None

    def joined(
        self, texts: pa.Array, compute: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        """Split each text on ASCII whitespace and concatenate the ``compute`` results for its words."""
        words = TokenizedTexts.of(texts)
        encoded = words.column().dictionary_encode()
        data, offsets = flatten_to_bytes(
            self._values(encoded.dictionary, compute).take(encoded.indices)
        )
        return to_binary_array(data, offsets[words.offsets])

    def _values(
        self, words: pa.Array, compute: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        if self._slots is None:
            self._slots = np.zeros(self._size * _SLOTS_PER_ENTRY, np.int32)
            # Words and values are interleaved. The first pair is an empty sentinel that unused slots point to.
            self._bytes = np.empty(self._size * _BYTES_PER_ENTRY, np.uint8)
            self._offsets, self._used = np.zeros(2 * self._size + 3, np.int32), 2
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._bytes)]
        cached = pa.Array.from_buffers(pa.binary(), self._used, buffers)

        data, offsets = flatten_to_bytes(words)
        slots = hash_spans(data, offsets[:-1], offsets[1:]) % len(self._slots)
        entries = self._slots[slots]
        is_miss = pc.not_equal(cached.take(entries), words)
        new_words = words.filter(is_miss)
        computed = pa.array(
            compute(new_words.cast(pa.large_string()).to_numpy(False).tolist()),
            words.type,
        )
        values = pc.replace_with_mask(
            cached.take(entries + 1).cast(words.type), is_miss, computed
        )
        self._remember(slots[is_miss.to_numpy(False)], new_words, computed)
        return values

    def _remember(self, slots: np.ndarray, words: pa.Array, values: pa.Array) -> None:
        interleaved_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        data, offsets = flatten_to_bytes(
            pa.concat_arrays([words, values]).take(interleaved_indices)
        )
        start = int(self._offsets[self._used])
        end = self._used + len(interleaved_indices)
        if end >= len(self._offsets) or start + len(data) > len(self._bytes):
            self._slots = None
            return
        self._bytes[start : start + len(data)] = data
        self._offsets[self._used : end + 1] = start + offsets
        self._slots[slots], self._used = np.arange(self._used, end, 2), end

"""Vectorised helpers for processing texts and words as flat NumPy arrays within a task."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_mask(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of which of the 256 byte values match ``pattern``."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


NON_WHITESPACE_MASK = build_byte_mask(rb"[^\x20\x09-\x0D]")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array. Empty segments sum to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of true values, split at segment boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Update each sequence hash with its next element."""
    return mix64(hashes * GOLDEN_RATIO + next_values)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    sums = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        + GOLDEN_RATIO
    )
    sums[lengths == 0] = 0
    # Most words fit in eight bytes; only longer spans need additional chunks.
    long_spans = np.flatnonzero(lengths > 8)
    offsets = lengths_to_offsets((lengths[long_spans] - 1) >> 3)
    segment_ids = offsets_to_segment_ids(offsets)
    span_ids = long_spans[segment_ids]
    byte_offsets = (np.arange(1, len(segment_ids) + 1) - offsets[segment_ids]) << 3
    chunks = uint64_view[starts[span_ids] + byte_offsets] & _LOW_BYTE_MASKS.take(
        lengths[span_ids] - byte_offsets, mode="clip"
    )
    sums[long_spans] += segment_sums(
        combine_hashes((byte_offsets + 1).astype(np.uint64), chunks), offsets
    )
    return combine_hashes(lengths.astype(np.uint64), sums)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an Arrow text array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


class TokenizedTexts:
    """A batch of texts split into words, where a word is a maximal run of bytes set in the ``inside`` mask.

    ``starts`` and ``ends`` are byte offsets into ``data``. ``offsets`` holds the word index at which each text begins.
    """

    def __init__(
        self, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ):
        self.data = data
        self.inside = word_mask
        self.starts, self.ends = find_true_runs(word_mask, text_offsets)
        self.offsets = np.searchsorted(self.starts, text_offsets)

    @classmethod
    def of(cls, texts: pa.Array, byte_mask: np.ndarray | None = None) -> TokenizedTexts:
        """Tokenize with a ``build_byte_mask`` table. The default matches ``NON_WHITESPACE_MASK`` without a lookup."""
        data, offsets = flatten_to_bytes(texts)
        word_mask = (
            (data != 0x20) & ((data < 0x09) | (data > 0x0D))
            if byte_mask is None
            else byte_mask.take(data)
        )
        return cls(data, offsets, word_mask)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def column(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        )

    def count_marked(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes of each word that are set in ``mask``. Fastest for sparse masks."""
        positions = np.flatnonzero(mask & self.inside)
        return np.bincount(
            np.searchsorted(self.ends, positions, "right"), minlength=len(self)
        )

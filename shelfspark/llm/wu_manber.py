"""Wu-Manber multi-pattern matching (1994) over words instead of characters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfspark.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

# The text is split into lanes of this many words, whose cursors all advance in one vectorized operation.
_LANE_WORDS = 256
_TABLE_SLOTS_PER_PATTERN = 16


class WuManber:
    """Matcher for patterns given as ``starts`` and ``lengths`` into a sequence of ``words`` and their ``hashes``.

    The search uses a sliding window as long as the shortest pattern. The hash of the window's last words, its
    *block*, determines how far it can shift without skipping a match.
    """

    def __init__(
        self,
        words: pa.Array,
        hashes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ):
        self._words = words
        self._hashes = hashes
        self._starts = starts
        self._lengths = lengths
        self._window = int(lengths.min())
        self._block = min(3, (self._window + 1) // 2)
        self._bits = max(16, (len(starts) * _TABLE_SLOTS_PER_PATTERN).bit_length() - 1)

        max_shift = min(self._window - self._block + 1, 255)
        self._shifts = np.full(1 << self._bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_slots(hashes, starts + self._window - shift)] = (
                shift
            )

        keys = self._bucket_keys(hashes, starts)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def occurrences(
        self, words: pa.Array, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern index of every match that does not cross a text boundary in ``offsets``."""
        positions = self.stops(hashes)[0]
        keys = self._bucket_keys(hashes, positions)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        positions = np.repeat(positions, bucket_sizes)
        pattern_ids = self._by_bucket[concat_ranges(bucket_starts, bucket_sizes)]

        in_bounds = (
            positions + self._lengths[pattern_ids]
            <= offsets[np.searchsorted(offsets, positions, "right")]
        )
        positions = positions[in_bounds]
        pattern_ids = pattern_ids[in_bounds]
        lengths = self._lengths[pattern_ids]
        text_words = words.take(concat_ranges(positions, lengths))
        pattern_words = self._words.take(
            concat_ranges(self._starts[pattern_ids], lengths)
        )
        is_match = (
            segment_sums(
                pc.equal(text_words, pattern_words).to_numpy(zero_copy_only=False),
                lengths_to_offsets(lengths),
            )
            == lengths
        )
        return positions[is_match], pattern_ids[is_match]

    def stops(self, hashes: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the start word index of each candidate (zero-shift) window, and the number of windows scanned."""
        ends = np.arange(self._window, len(hashes) + 1, _LANE_WORDS)
        limits = np.minimum(ends + _LANE_WORDS, len(hashes) + 1)
        candidate_ends, num_scanned = [ends[:0]], 0
        while len(ends):
            shifts = self._shifts[self._block_slots(hashes, ends)]
            candidate_ends.append(ends[shifts == 0])
            num_scanned += len(ends)
            ends = ends + np.maximum(shifts, 1)
            ends, limits = ends[ends < limits], limits[ends < limits]
        return np.concatenate(candidate_ends) - self._window, num_scanned

    def _block_slots(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash_windows(hashes, ends - self._block, self._block) >> (
            64 - self._bits
        )

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys that bucket by block slot and then sort by prefix hash, since many patterns may share a suffix."""
        prefixes = _hash_windows(hashes, starts, max(self._window - self._block, 1))
        return (
            self._block_slots(hashes, starts + self._window) << (64 - self._bits)
            | prefixes >> self._bits
        )


def _hash_windows(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    combined = hashes[starts]
    for offset in range(1, length):
        combined = combine_hashes(combined, hashes[starts + offset])
    return combined

"""Circulant MinHash signatures and exact similarity for sets of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfspark.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    combine_hashes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
)

# Shingles are hashed into 2**_SLOT_BITS slots, the domain of both permutations.
_SLOT_BITS = 20
_SHINGLE_BATCH_SIZE = 2048


def _shingle_words(
    words: TokenizedTexts, symbols: np.ndarray, shingle_size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return all shingles as one symbol array per word position, along with each text's shingle offsets.

    A non-empty text with fewer than ``shingle_size`` words produces one zero-padded shingle.
    """
    word_counts = np.diff(words.offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    padded = np.zeros(padded_offsets[-1], symbols.dtype)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = symbols
    starts = concat_ranges(padded_offsets[:-1], shingle_counts)
    return [
        padded[starts + position] for position in range(shingle_size)
    ], lengths_to_offsets(shingle_counts)


def hash_shingles(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as 64-bit hashes."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    (hashes, *remaining_columns), offsets = _shingle_words(
        words, words.hashes(), shingle_size
    )
    for word_hashes in remaining_columns:
        hashes = combine_hashes(hashes, word_hashes)
    sorted_hashes = map(np.sort, np.split(hashes, offsets[1:-1]))
    return [shingles[run_start_mask(shingles)] for shingles in sorted_hashes]


class CirculantMinHash:
    """C-MinHash (Li and Li, 2021): one permutation shuffles the set, and circular shifts of a second give all hashes.

    Hash k is the minimum of ``second[first[slot] + k]``. A shingle's values for all k are contiguous in
    memory, so a signature needs one read per shingle and no rehashing for each k.
    """

    def __init__(self, num_hashes: int, seed: int = 0):
        rng = np.random.RandomState(seed)
        self.first, self.second = (
            rng.permutation(1 << _SLOT_BITS).astype(np.int32) for _ in range(2)
        )
        wrapped = np.concatenate([self.second, self.second[: num_hashes - 1]])
        self._shifts = np.lib.stride_tricks.sliding_window_view(wrapped, num_hashes)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of one set of hashed shingles."""
        permuted_slots = self.first[shingles >> (64 - _SLOT_BITS)]
        min_hashes = np.full(self._shifts.shape[1], 1 << _SLOT_BITS, np.int32)
        for start in range(0, len(permuted_slots), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                self._shifts[permuted_slots[start : start + _SHINGLE_BATCH_SIZE]].min(
                    axis=0
                ),
                out=min_hashes,
            )
        return min_hashes

    def buckets(self, shingle_sets: list[np.ndarray], num_bands: int) -> np.ndarray:
        """Return an LSH bucket key for each set and band, hashed from the band number and its signature values."""
        signatures = np.stack(
            [self.signature(shingles) for shingles in shingle_sets]
        ).astype(np.uint64)
        keys = np.arange(1, num_bands + 1, dtype=np.uint64)
        for band_row in np.moveaxis(
            signatures.reshape(len(shingle_sets), num_bands, -1), 2, 0
        ):
            keys = combine_hashes(keys, band_row)
        return keys.view(np.int64)


def count_shared_shingles(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Return the matrix of pairwise shared shingle counts for a small group of texts.

    The diagonal holds each text's distinct shingle count. Counts are exact and unaffected by hash collisions.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    word_ids = words.column().dictionary_encode().indices.to_numpy() + 1
    columns, offsets = _shingle_words(words, word_ids, shingle_size)
    shingle_bytes = to_binary_array(
        np.stack(columns, axis=1).ravel(), np.arange(offsets[-1] + 1) * shingle_size
    )
    pair_keys = np.sort(
        shingle_bytes.dictionary_encode().indices.to_numpy().astype(np.int64)
        * len(texts)
        + offsets_to_segment_ids(offsets)
    )
    shingle_ids, text_ids = np.divmod(pair_keys[run_start_mask(pair_keys)], len(texts))
    set_sizes = np.bincount(text_ids, minlength=len(texts))

    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    shingle_ids = np.cumsum(run_start_mask(shingle_ids[is_shared])) - 1
    text_ids = text_ids[is_shared]
    shared_counts = np.zeros((len(texts), len(texts)))
    split_indices = np.flatnonzero(run_start_mask(shingle_ids // _SHINGLE_BATCH_SIZE))[
        1:
    ]
    for row_indices, col_indices in zip(
        np.split(text_ids, split_indices),
        np.split(shingle_ids % _SHINGLE_BATCH_SIZE, split_indices),
    ):
        incidence = np.zeros((len(texts), col_indices.max(initial=0) + 1), np.float32)
        incidence[row_indices, col_indices] = 1
        shared_counts += incidence @ incidence.T
    np.fill_diagonal(shared_counts, set_sizes)
    return shared_counts


def find_cluster_representatives(
    texts: pa.Array, shingle_size: int, threshold_percent: int
) -> np.ndarray:
    """Return the lowest index in each text's connected component.

    Two texts are connected if their Jaccard similarity is at least ``threshold_percent``.
    """
    shared_counts = count_shared_shingles(texts, shingle_size)
    set_sizes = shared_counts.diagonal()
    adjacency = (shared_counts > 0) & (
        (100 + threshold_percent) * shared_counts
        >= threshold_percent * (set_sizes[:, None] + set_sizes)
    )
    representatives = np.full(len(texts), -1)
    for text_id in range(len(texts)):
        frontier = [text_id] if representatives[text_id] < 0 else []
        while len(frontier):
            representatives[frontier] = text_id
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (representatives < 0)
            )
    return representatives

"""Vectorized byte-pair encoding (BPE) merges over flat arrays of symbols."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from shelfspark.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
)

# The vectorized path needs one round per merge, so it is quadratic in word length. Longer words use a priority queue.
_MAX_VECTORIZED_LENGTH = 256
_NONE = -1


class BpeMerger:
    """Greedily merges the highest-scoring adjacent pair, leftmost first, until no pair forms a vocabulary piece."""

    def __init__(self, vocab: Mapping[str, int], scores: np.ndarray):
        self._piece_of = {
            vocab[piece[:split]] << 32 | vocab[piece[split:]]: piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self._pairs = pd.Index(list(self._piece_of), np.int64)
        # Both arrays end with a sentinel entry for pairs that cannot be merged.
        self._pieces = np.array([*self._piece_of.values(), _NONE], np.int32)
        self._ranks = np.append(np.unique(-scores, return_inverse=True)[1], len(scores))

    def merged(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to the words delimited by ``offsets`` and return the new symbols and offsets."""
        result = np.full(len(symbols), _NONE, np.int32)
        word_ids = offsets_to_segment_ids(offsets)
        is_long = np.diff(offsets) > _MAX_VECTORIZED_LENGTH
        positions = np.flatnonzero(~is_long[word_ids])
        result[positions] = self._in_rounds(
            symbols[positions], word_ids[positions].astype(np.int32)
        )
        for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            result[start:end] = self._by_queue(symbols[start:end].tolist())
        return result[result != _NONE], lengths_to_offsets(result != _NONE)[offsets]

    def _in_rounds(self, symbols: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Merge in vectorized rounds: apply each word's best merge, then drop consumed symbols and finished words."""
        result = np.full(len(symbols), _NONE, np.int32)
        source_idx = np.arange(len(symbols), dtype=np.int32)
        candidates = self._spelled_at(source_idx, symbols, word_ids)
        while len(symbols):
            starts = np.flatnonzero(run_start_mask(word_ids))
            best = (
                np.minimum.reduceat(
                    self._ranks[candidates] << 32 | np.arange(len(symbols)), starts
                )
                & 0xFFFFFFFF
            )
            can_merge = candidates[best] != _NONE
            left = best[can_merge]
            symbols[left] = candidates[left]

            is_active = np.repeat(can_merge, np.diff(starts, append=len(symbols)))
            finished = np.flatnonzero(~is_active)
            result[source_idx[finished]] = symbols[finished]
            is_active[left + 1] = False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_ids = word_ids[active]
            source_idx = source_idx[active]
            candidates = candidates[active]

            left = np.searchsorted(active, left)
            stale = np.concatenate([left, np.maximum(left - 1, 0)])
            candidates[stale] = self._spelled_at(stale, symbols, word_ids)
        return result

    def _spelled_at(
        self, positions: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        right = np.minimum(positions + 1, len(symbols) - 1)
        pair_idx = self._pairs.get_indexer(
            symbols[positions].astype(np.int64) << 32 | symbols[right]
        )
        return self._pieces[
            np.where(
                (right > positions) & (word_ids[right] == word_ids[positions]),
                pair_idx,
                _NONE,
            )
        ]

    def _by_queue(self, symbols: list[int]) -> list[int]:
        """Merge a single word of any length using a priority queue, in the same order as ``_in_rounds``."""
        symbols, heap = [_NONE, *symbols, _NONE], []
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))

        def lookup_merge(pos: int) -> int:
            return self._piece_of.get(
                symbols[pos] << 32 | symbols[next_pos[pos]], _NONE
            )

        def push_candidate(pos: int) -> None:
            if (piece_id := lookup_merge(pos)) != _NONE:
                heapq.heappush(heap, (int(self._ranks[piece_id]), pos, piece_id))

        for pos in range(1, len(symbols) - 1):
            push_candidate(pos)
        while heap:
            _, pos, piece_id = heapq.heappop(heap)
            if lookup_merge(pos) == piece_id:
                right = next_pos[pos]
                symbols[pos], symbols[right] = piece_id, _NONE
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols[1:-1]

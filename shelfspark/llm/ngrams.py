"""Hashed word trigrams and their serialization into compressed batches for shuffling.

A token is a 64-bit hash of a word and its language, so each word gets its own token without a vocabulary. N-grams are
stored as matrix columns. The first three rows hold the tokens (previous, earlier, word), where ``previous`` is the
middle word of the trigram.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard

from shelfspark.llm.arrays import (
    GOLDEN_RATIO,
    TokenizedTexts,
    combine_hashes,
    lengths_to_offsets,
    run_start_mask,
)

# End-of-text marker, also used to pad bigrams and unigrams.
NO_WORD = 0
_START, _STUTTER = np.uint64(1), np.uint64(2)
# A word preceded by this many copies of itself becomes the _STUTTER token. A trigram is too short to distinguish such
# runs from prose, and would give a high probability to endless repeats of a common word. Training therefore never
# counts this token, and scoring treats it as highly improbable.
_REPEAT_THRESHOLD = 3


def words_to_tokens(
    words: TokenizedTexts, language_ids: np.ndarray, stutters: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's token and a mask of excessive repeats (stutters), given each text's language id."""
    hashes = words.hashes()
    is_stutter = np.zeros(len(words), bool)
    if stutters:
        repeats = np.setdiff1d(np.flatnonzero(~run_start_mask(hashes)), words.offsets)
        ends = repeats[_REPEAT_THRESHOLD - 1 :]
        is_stutter[ends[ends - repeats[: len(ends)] < _REPEAT_THRESHOLD]] = True
        hashes[is_stutter] = _STUTTER
    return (
        hash_pair(np.repeat(language_ids, np.diff(words.offsets)), hashes),
        is_stutter,
    )


def extract_trigrams(
    tokens: np.ndarray, offsets: np.ndarray, language_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram ending at each word, plus one end-of-text trigram per text, and their text indices."""
    text_idx = np.flatnonzero(np.diff(offsets))
    start_offsets = offsets[text_idx]
    start_tokens = hash_pair(language_ids[text_idx], _START)
    previous = np.insert(tokens, start_offsets, start_tokens)
    earlier = np.roll(previous, 1)
    earlier[start_offsets + np.arange(len(text_idx))] = start_tokens
    trigrams = np.stack(
        [previous, earlier, np.insert(tokens, offsets[text_idx + 1], NO_WORD)]
    )
    return trigrams, np.repeat(text_idx, np.diff(offsets)[text_idx] + 1)


def is_first_trigram(trigrams: np.ndarray, language_ids: np.ndarray) -> np.ndarray:
    """Return whether each trigram begins a text, i.e. its previous token is the start marker."""
    return trigrams[0] == hash_pair(language_ids, _START)


def hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash pairs of 64-bit integers element-wise."""
    return combine_hashes(first.view(np.uint64), second.view(np.uint64)).view(np.int64)


def group_by_shard(
    shards: np.ndarray, ngrams: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Return (shard, n-grams) for each non-empty shard, preserving the order of its n-grams."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(shards[order]))
    return zip(
        shards[order[starts]].tolist(),
        (ngrams.take(idx, axis=1) for idx in np.split(order, starts[1:])),
    )


class Codebook:
    """Lossless dictionary encoding of n-grams. Stores the given tokens (most frequent first) by rank, others as literals."""

    def __init__(self, tokens: np.ndarray):
        self._tokens = np.insert(tokens, 0, NO_WORD)
        self._codes = HashLookup(self._tokens, np.arange(1, len(self._tokens) + 1))

    def has(self, tokens: np.ndarray) -> np.ndarray:
        """Return whether each token is in the codebook."""
        return self._codes.of(tokens) > 0

    def packed(self, ngrams: np.ndarray) -> bytes:
        """Serialize n-grams and their non-negative value rows. Zeros and consecutive repeated tokens take one bit each."""
        tokens = ngrams[:3].ravel()
        nonzero = ngrams[3:] != 0
        run_starts = run_start_mask(tokens)
        tokens = tokens[run_starts]
        codes = self._codes.of(tokens)
        bitmap = np.packbits(np.append(run_starts, nonzero))
        values = (row[mask] for row, mask in zip(ngrams[3:], nonzero))
        return compress_rows(
            np.array(ngrams.shape),
            bitmap,
            codes,
            tokens[codes == 0].view(np.uint64),
            *values,
        )

    def unpacked(self, payload: bytes) -> np.ndarray:
        """Deserialize the output of ``packed`` into n-grams and their value rows."""
        shape, bitmap, codes, literals, *values = decompress_rows(payload)
        ngrams = np.zeros(shape, np.int64)
        tokens = self._tokens.take(codes - 1)
        bitmap = (
            np.unpackbits(bitmap.astype(np.uint8), count=ngrams.size)
            .view(bool)
            .reshape(shape)
        )
        tokens[codes == 0] = literals
        ngrams[:3] = tokens.take(np.cumsum(bitmap[:3]) - 1).reshape(3, -1)
        ngrams[3:][bitmap[3:]] = np.concatenate(values)
        return ngrams


def compress_rows(*rows: np.ndarray) -> bytes:
    """Compress rows of non-negative integers, each downcast to its narrowest dtype and split into byte planes."""
    rows = [
        row.astype(f"<u{np.min_scalar_type(row.max(initial=0)).itemsize}")
        for row in rows
    ]
    header = np.array(
        [len(rows), *(row.itemsize for row in rows), *(row.nbytes for row in rows)],
        "<i8",
    )
    parts = [
        header,
        *(plane for row in rows for plane in row[:, None].view(np.uint8).T.copy()),
    ]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        sum(part.nbytes for part in parts)
    )
    blocks = [
        stream.compress(part.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join([*blocks, stream.flush()])


def decompress_rows(payload: bytes) -> Iterator[np.ndarray]:
    """Yield the rows written by ``compress_rows`` as int64 arrays."""
    data = np.frombuffer(zstandard.decompress(payload), np.uint8)
    header, planes = np.split(data[8:], 16 * data[:8].view("<i8"))
    widths, sizes = header.view("<i8").reshape(2, -1)
    for width, row_bytes in zip(widths, np.split(planes, np.cumsum(sizes)[:-1])):
        yield np.stack(row_bytes.reshape(width, -1), axis=1).ravel().view(
            f"<u{width}"
        ).astype(np.int64)


def sum_by_ngram(ngrams: np.ndarray) -> np.ndarray:
    """Group by n-gram and sum the values in the last row."""
    group_ids, keys = pd.factorize(
        hash_pair(hash_pair(ngrams[0], ngrams[1]), ngrams[2])
    )
    distinct = ngrams.compress(run_start_mask(np.maximum.accumulate(group_ids)), axis=1)
    distinct[-1] = np.bincount(group_ids, ngrams[-1], len(keys))
    return distinct


def rebatch_matrices(
    matrices: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Concatenate matrices horizontally into batches of about ``batch_size`` columns."""
    buffer, num_columns = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        num_columns += matrix.shape[1]
        if num_columns >= batch_size:
            yield np.hstack(buffer)
            buffer, num_columns = [], 0
    if buffer:
        yield np.hstack(buffer)


class HashLookup:
    """Maps unique keys to 64-bit values or rows of values, returning zeros for missing keys.

    Hashed keys are sorted, and an index on their leading bits gives the starting position for a linear probe. Most
    lookups hit on the first probe, and values are stored next to their keys for memory locality.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        keys, bits = _hash_keys(keys), (2 * len(keys) + 1).bit_length()
        self._shift = 64 - bits
        self._kind = values.dtype
        self._columns = 1 if values.ndim == 1 else slice(1, None)
        self._firsts = lengths_to_offsets(
            np.bincount(self._leading(keys), minlength=1 << bits)
        ).astype(np.int32)
        rows = np.column_stack([keys, values.view(np.uint64)])
        self._rows = np.insert(
            rows.take(np.argsort(keys), axis=0), len(keys), 0, axis=0
        )
        self._rows[-1, 0] = ~np.uint64(0)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the value for each key."""
        keys = _hash_keys(keys)
        rows = self._rows
        width = self._rows.shape[1]
        slots = self._firsts.take(self._leading(keys)).astype(np.int64)
        slot_keys = rows.take(slots * width)
        pending = np.flatnonzero(slot_keys < keys)
        while len(pending):
            slots[pending] = next_slots = slots[pending] + 1
            slot_keys[pending] = next_keys = rows.take(next_slots * width)
            pending = pending[next_keys < keys[pending]]
        return rows.take(
            np.where(slot_keys == keys, slots, len(rows) - 1), axis=0
        ).view(self._kind)[:, self._columns]

    def _leading(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> self._shift).view(np.int64)


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    return np.asarray(keys, np.int64).view(np.uint64) * GOLDEN_RATIO

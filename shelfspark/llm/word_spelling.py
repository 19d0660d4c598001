"""Byte n-gram spelling model that gives a language model the surprisal of out-of-vocabulary words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from shelfspark.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from shelfspark.llm.ngrams import HashLookup

_NUM_BYTE_VALUES = 256
_BOUNDARY = ord(" ")
_CONTEXT_BYTES = 3


def extract_byte_ngrams(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, languages: np.ndarray
) -> np.ndarray:
    """Pack (language, preceding bytes, byte) into one integer for every word byte and end-of-word boundary."""
    word_bytes = data.take(concat_ranges(starts, lengths + 1), mode="clip")
    word_bytes[np.cumsum(lengths + 1) - 1] = _BOUNDARY
    contexts = np.repeat(languages, lengths + 1)
    previous = np.roll(word_bytes, 1)
    for _ in range(_CONTEXT_BYTES):
        contexts = contexts * _NUM_BYTE_VALUES + previous
        previous = np.where(previous == _BOUNDARY, previous, np.roll(previous, 1))
    return contexts * _NUM_BYTE_VALUES + word_bytes


def uniform_surprisal(lengths: np.ndarray) -> np.ndarray:
    """Return the surprisal, in nats, of words with the given lengths under a uniform byte distribution."""
    return (lengths + 1) * np.log(_NUM_BYTE_VALUES)


class SpellingModel:
    """Witten-Bell smoothed model built from distinct ``extract_byte_ngrams`` values and their counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self._orders = []
        for order_ngrams in _iter_ngram_orders(ngrams):
            ngram_ids, distinct_ngrams = pd.factorize(order_ngrams)
            context_ids, contexts = pd.factorize(distinct_ngrams // _NUM_BYTE_VALUES)
            context_stats = np.stack(
                [np.bincount(context_ids[ngram_ids], counts), np.bincount(context_ids)],
                axis=1,
            )
            self._orders.append(
                (
                    HashLookup(distinct_ngrams, np.bincount(ngram_ids, counts)),
                    HashLookup(contexts, context_stats),
                )
            )

    def surprise(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        languages: np.ndarray,
    ) -> np.ndarray:
        """Return each word's surprisal, in nats, under an equal mixture of its language's model and uniform bytes."""
        ngram_ids, ngrams = pd.factorize(
            extract_byte_ngrams(data, starts, lengths, languages)
        )
        probs = np.full(len(ngrams), 1 / _NUM_BYTE_VALUES)
        for order_ngrams, (counts, context_stats) in zip(
            _iter_ngram_orders(ngrams), self._orders
        ):
            total, num_distinct = context_stats.of(order_ngrams // _NUM_BYTE_VALUES).T
            np.divide(
                counts.of(order_ngrams) + num_distinct * probs,
                total + num_distinct,
                out=probs,
                where=total > 0,
            )
        word_log_probs = np.bincount(
            offsets_to_segment_ids(lengths_to_offsets(lengths + 1)),
            np.log(probs)[ngram_ids],
        )
        return np.log(2) - np.logaddexp(word_log_probs, -uniform_surprisal(lengths))


def _iter_ngram_orders(ngrams: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the n-grams with their context truncated to the nearest byte, then the nearest two, and so on."""
    return (
        ngrams // _NUM_BYTE_VALUES**dropped * _NUM_BYTE_VALUES
        + ngrams % _NUM_BYTE_VALUES
        for dropped in range(_CONTEXT_BYTES, 0, -1)
    )

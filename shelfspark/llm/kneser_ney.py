"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998), for one shard of a trigram model's counts."""

from __future__ import annotations

import numpy as np
import pandas as pd

from shelfspark.llm.ngrams import NO_WORD, HashLookup, hash_pair

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def compute_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the counts of counts 1 to 4, along the last axis."""
    clipped = np.maximum(counts_of_counts, 1)
    counts = np.arange(1, 4)
    scale = clipped[..., :1] / (clipped[..., :1] + 2 * clipped[..., 1:2])
    estimated = counts - (counts + 1) * scale * clipped[..., 1:] / clipped[..., :-1]
    is_valid = (counts_of_counts > 0).all(axis=-1) & (estimated > 0).all(axis=-1)
    return np.insert(
        np.where(is_valid[..., None], estimated, _FALLBACK_DISCOUNTS), 0, 0, axis=-1
    )


class SmoothingParams:
    """Per-language smoothing parameters shared by all shards.

    ``counts_of_counts`` holds, for each language, the number of unigrams, bigrams and trigrams with counts of 1, 2, 3,
    4 and 5+. ``totals`` holds the sum of each language's unigram counts.
    """

    def __init__(self, counts_of_counts: np.ndarray, totals: np.ndarray):
        self._discounts = compute_discounts(counts_of_counts[..., :4])
        self.totals = totals
        self.freed = (
            counts_of_counts[:, 0] * self._discounts[:, 0][:, [1, 2, 3, 3, 3]]
        ).sum(axis=1)

    def taken_from(
        self, order: int, lang_ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the discount for each n-gram of the given ``order``, based on its language and count."""
        return self._discounts[:, order - 1].take(
            (lang_ids << 2) + np.minimum(counts, 3)
        )


class CountShard:
    """One shard of ``counts``: complete trigram contexts, plus the bigrams and unigrams of their ``previous`` tokens.

    A word's probability is its unigram probability times its lift given the two preceding words. The lift depends on
    the unigram probability only for observed bigrams, which carry the word's count, so no shard needs the full
    vocabulary.

    Occurrences flagged as ``in_training`` are first subtracted from the counts (leave-one-out). Otherwise the training
    texts would appear several times more likely than unseen texts of the same quality.
    """

    def __init__(self, counts: np.ndarray, smoothing: SmoothingParams):
        previous, earlier, word, _, count, word_count = counts
        is_trigram = earlier != NO_WORD
        has_word = word != NO_WORD
        uni_idx, bi_idx, tri_idx = map(
            np.flatnonzero,
            (~is_trigram & ~has_word, ~is_trigram & has_word, is_trigram),
        )
        self._smoothing = smoothing
        contexts = hash_pair(previous[tri_idx], earlier[tri_idx])
        self._unigrams = HashLookup(previous[uni_idx], count[uni_idx])
        self._bigrams = HashLookup(
            hash_pair(previous[bi_idx], word[bi_idx]),
            np.stack([count[bi_idx], word_count[bi_idx]], axis=1),
        )
        self._trigrams = HashLookup(hash_pair(contexts, word[tri_idx]), count[tri_idx])
        self._short_sums = self._context_sums(
            2, previous[bi_idx], *counts[2:5].take(bi_idx, axis=1)
        )
        self._long_sums = self._context_sums(
            3, contexts, *counts[2:5].take(tri_idx, axis=1)
        )

    def chances_alone(
        self,
        trigrams: np.ndarray,
        lang_ids: np.ndarray,
        in_training: np.ndarray | bool = False,
    ) -> tuple:
        """Return the unigram probability of each trigram's ``previous`` token and an out-of-vocabulary (OOV) mask.

        For an OOV token, the probability is the total mass shared by all OOV tokens.
        """
        (previous, earlier, _), smoothing = trigrams, self._smoothing
        counts = self._unigrams.of(previous)
        held_out = in_training & (counts > 0)
        candidates = np.flatnonzero(held_out)
        held_out[candidates] = (
            self._long_sums.of(hash_pair(previous[candidates], earlier[candidates]))[
                :, 2
            ]
            == 1
        )
        discounts = smoothing.taken_from(1, lang_ids, counts - held_out)
        total = smoothing.totals[lang_ids] - held_out
        backoff_mass = (
            smoothing.freed[lang_ids]
            - smoothing.taken_from(1, lang_ids, counts)
            + discounts
        )
        mass = np.where(counts > held_out, counts - held_out - discounts, backoff_mass)
        return (
            np.divide(mass, total, out=np.ones(len(total)), where=total > 0),
            counts == held_out,
        )

    def lifts(
        self,
        trigrams: np.ndarray,
        lang_ids: np.ndarray,
        in_training: np.ndarray | bool = False,
    ) -> np.ndarray:
        """Return the lift of each trigram: ``P(word | earlier, previous) / P(word)``."""
        (previous, earlier, word), get_discounts = trigrams, self._smoothing.taken_from
        contexts = hash_pair(previous, earlier)
        bigram_sums = self._short_sums.of(previous)
        trigram_sums = self._long_sums.of(contexts)
        continuations, word_count = self._bigrams.of(hash_pair(previous, word)).T
        occurrences = np.zeros(len(word), np.int64)
        word_count = np.maximum(word_count, 1)
        # A trigram can only have been observed if both of its bigrams were.
        candidates = np.flatnonzero((continuations > 0) & (trigram_sums[:, 0] > 0))
        occurrences[candidates] = self._trigrams.of(
            hash_pair(contexts[candidates], word[candidates])
        )
        unigram_probs = (
            word_count - get_discounts(1, lang_ids, word_count)
        ) / self._smoothing.totals[lang_ids]
        lifts = np.ones(len(word))
        for order, sums, counts, held_out in (
            (2, bigram_sums, continuations, in_training & (occurrences == 1)),
            (3, trigram_sums, occurrences, in_training & (occurrences > 0)),
        ):
            total, backoff_mass, _ = sums.T
            discounts = get_discounts(order, lang_ids, counts - held_out)
            backoff_mass = (
                backoff_mass - get_discounts(order, lang_ids, counts) + discounts
            )
            can_interpolate = (total > held_out) & (word != NO_WORD)
            np.divide(
                (counts - held_out - discounts) / unigram_probs + backoff_mass * lifts,
                total - held_out,
                out=lifts,
                where=can_interpolate,
            )
        return lifts

    def _context_sums(
        self,
        order: int,
        contexts: np.ndarray,
        word: np.ndarray,
        lang_ids: np.ndarray,
        count: np.ndarray,
    ) -> HashLookup:
        """Build a lookup of per-context sums: counts excluding end-of-text n-grams, their discounts, and all counts."""
        next_word_counts = np.where(word != NO_WORD, count, 0)
        discounts = self._smoothing.taken_from(order, lang_ids, next_word_counts)
        context_ids, contexts = pd.factorize(contexts)
        return HashLookup(
            contexts,
            np.stack(
                [
                    np.bincount(context_ids, values)
                    for values in (next_word_counts, discounts, count)
                ],
                axis=1,
            ),
        )

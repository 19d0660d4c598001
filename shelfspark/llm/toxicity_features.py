"""Text feature extraction for toxicity scoring."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfspark.llm.arrays import (
    TokenizedTexts,
    build_byte_mask,
    flatten_to_bytes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
    hash_spans,
)

# Common insults and second-person pronouns in English, German, French and Spanish.
INSULTS = (
    "idiot idiots stupid moron morons dumb loser losers jerk scum pathetic worthless disgusting bastard asshole"
    " dummkopf trottel arschloch abschaum imbécile crétin connard ordure idiota estúpido imbécil gilipollas"
)
SECOND_PERSON = "you your yours yourself du dich dir dein deine euch tu toi ton tes vous votre tú tus usted ustedes vosotros"
# A lexicon term counts toward every threshold that its strength meets.
STRENGTH_THRESHOLDS = (0.2, 0.35, 0.5, 0.65, 0.8)
FEATURE_NAMES = (
    *(
        f"{terms}_{measure}"
        for terms in ("word", "stem")
        for measure in ("peak", *(f"density_{t}" for t in STRENGTH_THRESHOLDS))
    ),
    "insult_density",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "log_words",
)

_STEM_BYTES = 6
_LETTER = build_byte_mask(rb"[a-z\x80-\xFF]")
_CAPITAL = build_byte_mask(rb"[A-Z]")
_PUNCTUATION_MASK = build_byte_mask(rb"[!-/:-@\[-`{-~]")
# Digits and symbols used in leetspeak, and the table that maps them back to letters.
_DIGIT = build_byte_mask(rb"[0-9]")
_SIGN = build_byte_mask(rb"[@$!*]")
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)


class _NormalizedTerms:
    """Word and stem hashes for a batch of texts, after lowercasing and decoding leetspeak."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
        is_letter = _LETTER.take(data)
        symbol_positions = np.flatnonzero(_SIGN.take(data))
        symbol_positions = symbol_positions[
            ~np.isin(symbol_positions, np.concatenate([offsets, offsets - 1]))
        ]
        is_leet = _DIGIT.take(data)
        is_alnum = is_letter | is_leet
        is_leet[
            symbol_positions[
                is_alnum[symbol_positions - 1] & is_alnum[symbol_positions + 1]
            ]
        ] = True

        words = TokenizedTexts(
            _LEETSPEAK_TABLE.take(data), offsets, is_letter | is_leet
        )
        leet_counts = words.count_marked(is_leet)
        self.offsets = words.offsets
        self.obfuscated = (leet_counts > 0) & (leet_counts < words.ends - words.starts)
        self.words = words.hashes().view(np.int64)
        stems = hash_spans(
            words.data, words.starts, np.minimum(words.ends, words.starts + _STEM_BYTES)
        )
        self.stems = mix64(stems).view(np.int64)


def distinct_terms(texts: pa.Array) -> pa.Array:
    """Return the distinct word and stem hashes of each text."""
    terms = _NormalizedTerms(texts)
    term_hashes = np.stack([terms.words, terms.stems], axis=1).ravel()
    distinct_hashes = [
        hashes[run_start_mask(hashes)]
        for hashes in map(np.sort, np.split(term_hashes, 2 * terms.offsets[1:-1]))
    ]
    return to_list_array(
        np.concatenate(distinct_hashes),
        lengths_to_offsets(list(map(len, distinct_hashes))),
    )


class Lexicon:
    """Learned ``terms``, with one row of ``strengths`` in [0, 1] for each lexicon variant."""

    def __init__(self, terms: np.ndarray, strengths: np.ndarray):
        self._terms = pd.Index(terms)
        self._strengths = strengths
        self._insults, self._second_person = (
            pd.Index(_NormalizedTerms(pa.array([word_list])).words)
            for word_list in (INSULTS, SECOND_PERSON)
        )

    def features(self, texts: pa.Array, variants: np.ndarray) -> np.ndarray:
        """Return one feature row per text, in ``FEATURE_NAMES`` order, using that text's lexicon variant."""
        terms = _NormalizedTerms(texts)
        text_ids = offsets_to_segment_ids(terms.offsets)
        word_counts = np.diff(terms.offsets)

        def density(positions: np.ndarray) -> np.ndarray:
            return _rate_per_text(positions, terms.offsets)

        def max_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
            maxima = np.zeros(len(texts))
            np.maximum.at(maxima, text_ids[positions], values)
            return maxima

        insult_positions = np.flatnonzero(self._insults.get_indexer(terms.words) >= 0)
        columns = []
        offensive_positions = insult_positions
        for hashes in (terms.words, terms.stems):
            term_ids = self._terms.get_indexer(hashes)
            matches = np.flatnonzero(term_ids >= 0)
            strength = self._strengths[variants[text_ids[matches]], term_ids[matches]]
            columns += [
                max_per_text(matches, strength),
                *(
                    density(matches[strength >= threshold])
                    for threshold in STRENGTH_THRESHOLDS
                ),
            ]
            offensive_positions = np.append(
                offensive_positions, matches[strength >= np.median(STRENGTH_THRESHOLDS)]
            )

        pronoun_positions = np.flatnonzero(
            self._second_person.get_indexer(terms.words) >= 0
        )
        columns += [
            density(insult_positions),
            density(pronoun_positions),
            max_per_text(
                offensive_positions,
                _inverse_distance(offensive_positions, pronoun_positions, text_ids),
            ),
        ]
        columns += [
            *_typography_features(texts),
            density(np.flatnonzero(terms.obfuscated)),
            np.log1p(word_counts),
        ]
        return np.stack(columns, axis=1)


def _rate_per_text(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's words or bytes listed in ``positions``, which must be sorted."""
    return np.diff(np.searchsorted(positions, offsets)) / np.maximum(
        np.diff(offsets), 1
    )


def _inverse_distance(
    positions: np.ndarray, targets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each word's inverse distance to the nearest of ``targets`` in the same text, or 0 if there is none."""
    if not len(targets):
        return np.zeros(len(positions))
    nearest = targets.take(np.searchsorted(targets, positions) - np.c_[:2], mode="clip")
    return (
        (text_ids[nearest] == text_ids[positions])
        / np.maximum(np.abs(nearest - positions), 1)
    ).max(axis=0)


def _typography_features(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = flatten_to_bytes(texts)
    is_upper = _CAPITAL.take(data)
    words = TokenizedTexts(data, offsets, is_upper | _LETTER.take(data))
    upper_counts = words.count_marked(is_upper)
    shouted_positions = np.flatnonzero(
        (upper_counts > 1) & (2 * upper_counts > words.ends - words.starts)
    )
    punctuation_rates = (
        _rate_per_text(np.flatnonzero(mask), offsets)
        for mask in (_PUNCTUATION_MASK.take(data), data == ord("!"))
    )
    return [
        _rate_per_text(np.flatnonzero(is_upper), offsets),
        _rate_per_text(shouted_positions, words.offsets),
        *punctuation_rates,
    ]

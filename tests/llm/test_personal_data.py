"""Tests for PII detection and masking. All names, addresses, numbers and secrets are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspark.llm import crf, queries
from shelfspark.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    mask_personal_data,
    find_pattern_spans,
)
from shelfspark.llm.personal_data_examples import generate_synthetic_examples
from tests.llm.support import EDGE_CASE_TEXTS, make_dataframe, generate_text, read_rows
from tests.support import assert_same_rows

FRAGMENTS = [
    *"@@..-+ ()_%aé09",
    "b.c",
    "a@b.c",
    "255",
    "256",
    "0001",
    "1.2.3",
    "+1 (555) 010",
    "4111111111111111",
]


def find_reference_spans(text):
    """Find PII spans with naive regexes, as a reference for the linear-time patterns."""

    def extract_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def passes_luhn(digits):
        return (
            sum(digits[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_synthetic_examples(spark))


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


def test_patterns_scan_long_alphanumeric_runs_in_linear_time():
    assert find_pattern_spans(
        "a" * 500_000 + "@ " + "7" * 500_000 + ".1.1.1 x@y.z"
    ) == [("email", 1_000_009, 1_000_014)]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 2**32), st.sampled_from([0.3, 1, 4]))
def test_viterbi_and_marginals_match_brute_force(seed, emission_scale):
    rng = np.random.default_rng(seed)
    offsets = np.cumsum([0, 3, 0, 1, 6, 2, 6, 0])
    emissions = rng.normal(0, emission_scale, (offsets[-1], 3))
    transitions = rng.normal(size=(3, 3))
    best_labels = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    for sequence in filter(len, np.split(emissions, offsets)):
        paths = np.array(list(product(range(3), repeat=len(sequence))))
        weights = np.exp(
            sequence[np.arange(len(sequence)), paths].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        best_labels += paths[weights.argmax()].tolist()
        marginals += [
            np.bincount(labels, weights / weights.sum()) for labels in paths.T
        ]
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            (weights / weights.sum())[:, None],
        )
    assert crf.viterbi(emissions, transitions, offsets).tolist() == best_labels
    actual = crf.compute_marginals(emissions, transitions, crf.PackedSequences(offsets))
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_tagger_reaches_90_percent_precision_and_recall_on_held_out_examples(
    spark, tagger
):
    held_out = generate_synthetic_examples(spark, seed=1).toArrow()
    expected = {
        (index, *span.values())
        for index, spans in enumerate(held_out["spans"].to_pylist())
        for span in spans
    }
    predicted = set(tagger.spans(held_out["text"].combine_chunks()))
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected))


def test_masks_only_pattern_matches_and_tagged_spans(spark, tagger):
    long_text = generate_text(0, 20_000)
    cases = {
        "Été \U0001f600: ask Dr. Greta Holmvik about it.": "Été \U0001f600: ask Dr. [NAME] about it.",
        "call (555) 010-4477 or +44 20 7946 0958": "call [TELEPHONE] or [PHONE]",
        "write to ann [at] example [dot] com or to ann@example.com.": "write to [MAILBOX] or to [EMAIL].",
        f'so token = "{"3fa9" * 10}" on 10.0.0.7': 'so token = "[SECRET]" on [IP]',
        "card 4111111111111111 and card 4111111111111112": "card [CARD] and card [ACCOUNT]",
        "mail 1.2.3.4@example.org": "mail [EMAIL]",
        f"{long_text} x@example.org": f"{long_text} [EMAIL]",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "In 2019 the Old Town had 1,204 shops. Licensed under CC BY 4.0.",
    ]
    rows = [*cases.items(), *zip(clean_texts, clean_texts)] * 2
    documents = make_dataframe(
        spark, "documents", [(None, text, expected) for text, expected in rows]
    )
    masked = mask_personal_data(documents, tagger)
    assert masked.columns == documents.columns
    assert_same_rows(
        masked.select("text", "lang"), [(expected, expected) for _, expected in rows]
    )


def test_untrained_tagger_returns_only_pattern_spans(spark):
    untrained = fit_tagger(generate_synthetic_examples(spark, lines=0))
    result = find_personal_data(
        make_dataframe(spark, "documents", [(1, "Dr. No, a@b.c")]), untrained
    )
    assert result.first().spans == [("email", 8, 13)]


def test_query_reports_all_pattern_spans_with_few_false_positives(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    rows = queries.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
    assert sum(
        bool(row.spans) and not re.search("[0-9@]", texts[row.doc_id]) for row in rows
    ) <= 0.003 * len(rows)

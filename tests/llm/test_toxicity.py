"""Tests for the toxicity classifier, evaluated by held-out accuracy. All insults are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from shelfspark.llm.queries import toxicity_scores
from shelfspark.llm.toxicity import fit_toxicity, score_toxicity
from shelfspark.llm.toxicity_features import FEATURE_NAMES, Lexicon
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, to_sorted_rows

SLURS = ["grobnax", "zwurfel", "quixpat", "yaffzug"]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def is_toxic(doc_id):
    return doc_id % 7 == 0


def make_document_text(doc_id):
    return f"{generate_text(doc_id, 20 + doc_id % 90)} {SLURS[doc_id % 4] if is_toxic(doc_id) else ''}"


def extract_feature_dicts(*texts):
    rows = Lexicon(np.zeros(0, np.int64), np.zeros((1, 0))).features(
        pa.array(texts), np.zeros(len(texts), int)
    )
    return [dict(zip(FEATURE_NAMES, row, strict=True)) for row in rows]


def test_features_detect_obfuscation_and_do_not_leak_across_texts():
    obfuscated, second_person, insult, empty = extract_feature_dicts(
        "YOU are an id!0t!", "thank you", "idiot", ""
    )
    assert obfuscated == pytest.approx(
        dict.fromkeys(FEATURE_NAMES, 0)
        | dict.fromkeys(
            [
                "insult_density",
                "second_person_density",
                "shouted_word_rate",
                "obfuscation_rate",
            ],
            1 / 4,
        )
        | {
            "shouted_word_rate": 1 / 5,
            "second_person_proximity": 1 / 3,
            "log_words": np.log(5),
        }
        | {
            "capital_rate": 3 / 17,
            "punctuation_rate": 2 / 17,
            "exclamation_rate": 2 / 17,
        }
    )
    assert (
        second_person["second_person_proximity"]
        == insult["second_person_proximity"]
        == 0
    )
    assert set(empty.values()) == {0}


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    def score_corpus(name, label_fn):
        documents = [(doc_id, make_document_text(doc_id)) for doc_id in range(900)]
        labels = [(doc_id, 1, label_fn(doc_id)) for doc_id in range(900)]
        return toxicity_scores(
            spark, write_corpus(tmp_path / name, documents=documents, labels=labels)
        ).collect()

    rows = score_corpus("true", lambda doc_id: int(is_toxic(doc_id)))
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.predicted == is_toxic(row.doc_id) for row in held_out]) >= 0.98
    assert np.mean([(row.score - is_toxic(row.doc_id)) ** 2 for row in held_out]) < 0.02
    assert_same_rows(
        score_corpus(
            "flipped", lambda doc_id: int(is_toxic(doc_id) != is_held_out(doc_id))
        ),
        rows,
    )


def test_handles_edge_case_rows_and_detects_slur_at_end_of_long_text(spark):
    rows = [(doc_id, make_document_text(doc_id)) for doc_id in range(700)] + list(
        enumerate(EDGE_CASE_TEXTS, 700)
    ) * 2
    labels = [(doc_id, 1, int(is_toxic(doc_id))) for doc_id in range(700)] + [
        (700, 1, None),
        (701, 1, 0),
        (None, 1, 1),
    ]
    duplicated_labels = make_dataframe(spark, "labels", labels * 2)
    model = fit_toxicity(
        make_dataframe(spark, "documents", rows),
        duplicated_labels,
        max_examples=1200,
        trees=5,
    )

    documents = make_dataframe(
        spark, "documents", [*rows, (None, f"{generate_text(0, 50_000)} GR0BNAX")]
    )
    scored = score_toxicity(documents, model)
    assert scored.columns == documents.columns
    scores = to_sorted_rows(scored.select("doc_id", "score", "_score"))
    assert len(scores) == len(rows) + 1 and all(
        0 <= score <= 1 and passthrough == "mine" for _, score, passthrough in scores
    )
    assert {doc_id for doc_id, score, _ in scores if score >= 0.5} == {
        None,
        *range(0, 700, 7),
    }


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 1, 0)], 0.0), ([(1, 1, 1)], 1.0)]
)
def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    documents = make_dataframe(spark, "documents", [(1, "text"), (2, None)])
    scored = score_toxicity(
        documents, fit_toxicity(documents, make_dataframe(spark, "labels", labels))
    )
    assert to_sorted_rows(scored.select("score")) == [(score,)] * 2

"""Test the language model's on-disk data, and that optimizations to reduce its size don't change results."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from shelfspark.llm import language_model
from shelfspark.llm.arrays import TokenizedTexts
from shelfspark.llm.language_model import compute_perplexities, train_language_model
from shelfspark.llm.ngrams import NO_WORD, Codebook, HashLookup, words_to_tokens
from tests.llm.support import make_dataframe, generate_text
from tests.support import to_sorted_rows

TEXTS = [
    (doc_id, generate_text(doc_id, 400), ["en", None][doc_id % 2])
    for doc_id in range(40)
]
TEXTS += [(40, "so so rare so", "en"), (41, "the " * 9, "en")]


@pytest.fixture(scope="module")
def documents(spark):
    return make_dataframe(spark, "documents", TEXTS)


@pytest.fixture(scope="module")
def model(documents):
    return train_language_model(documents.filter("doc_id >= 20"))


def test_codebook_round_trip_is_lossless():
    tokens = np.array([[5, 5, -(2**63), -1], [-1, NO_WORD, 2**63 - 1, 7], [7, 7, 1, 2]])
    ngrams = np.vstack([tokens, [0, 0, 0, 0], [2**40, 0, 255, 256]])
    for vocabulary in ([], [7, -1], tokens[tokens != NO_WORD]):
        codebook = Codebook(np.unique(vocabulary).astype(np.int64))
        assert np.array_equal(codebook.unpacked(codebook.packed(ngrams)), ngrams)


def test_codebook_encodes_common_words_in_about_two_bytes():
    rng = np.random.default_rng(0)
    tokens = rng.integers(1, 2**63, 50_000)
    ngrams = np.vstack([rng.choice(tokens, (3, 5000)), np.ones(5000, np.int64)])
    assert len(Codebook(tokens).packed(ngrams)) < 2.1 * 3 * 5000


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_hash_lookup_returns_stored_values_and_zero_for_missing_keys(size):
    keys = np.append(
        np.random.default_rng(0).integers(-(2**63), 2**63, 10_000), [0, -1]
    )
    values = np.arange(size) + 0.5
    assert HashLookup(keys[:size], values).of(keys).tolist() == [
        *values,
        *[0] * (len(keys) - size),
    ]


def test_flags_repeats_from_fourth_consecutive_occurrence_within_a_text():
    words = TokenizedTexts.of(pa.array(["a a a", "", "a a b b b b b a"]))
    assert np.flatnonzero(
        words_to_tokens(words, np.zeros(3, np.int64), stutters=True)[1]
    ).tolist() == [8, 9]


def test_multiple_passes_and_codebook_size_do_not_change_counts_or_perplexities(
    documents, model
):
    small_codebook_model = train_language_model(
        documents.filter("doc_id >= 20"), coded_words=10
    )
    assert sorted(to_sorted_rows(small_codebook_model.counts)) == sorted(
        to_sorted_rows(model.counts)
    )
    multi_pass_df = compute_perplexities(documents, small_codebook_model, turn_bytes=1)
    assert sorted(to_sorted_rows(multi_pass_df)) == sorted(
        to_sorted_rows(compute_perplexities(documents, model))
    )


def test_shuffle_files_are_cleaned_up_between_passes(
    spark, documents, model, monkeypatch
):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    original_settled_table = language_model.settled_table
    leaked_files = []

    def list_shuffle_files():
        return {
            path.name
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def spy_settled_table(df):
        files_before = list_shuffle_files()
        result_df = original_settled_table(df)
        leaked_files.append(list_shuffle_files() - files_before)
        return result_df

    monkeypatch.setattr(language_model, "settled_table", spy_settled_table)
    compute_perplexities(documents, model, turn_bytes=1)
    assert leaked_files == [set()] * 4

"""Tests for the sharded language model against a reference implementation, and the quality filter against labels."""

import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shelfspark.llm.arrays import TokenizedTexts
from shelfspark.llm.kneser_ney import CountShard
from shelfspark.llm.language_model import compute_perplexities, train_language_model
from shelfspark.llm.ngrams import NO_WORD, words_to_tokens
from shelfspark.llm.quality import (
    evaluate_quality,
    select_trusted_documents,
    remove_low_quality,
)
from shelfspark.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    read_rows,
    without_broadcasts,
)
from tests.support import assert_same_rows, to_sorted_rows

TRUSTED_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 1 + 7 * doc_id), [None, "en", "en"][doc_id % 3])
    for doc_id in range(90)
]
TRUSTED_DOCUMENTS += [(90, "ein Satz", "de"), (91, None, "fr")]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_dataframe(spark, "documents", TRUSTED_DOCUMENTS), shard_grams=500
    )


def get_trusted_words(lang):
    return [text.split() for _, text, doc_lang in TRUSTED_DOCUMENTS if doc_lang == lang]


def tokenize_english(model, text):
    return words_to_tokens(
        TokenizedTexts.of(pa.array([text])),
        np.array([model.languages.to_pylist().index("en")]),
    )[0]


def build_reference_spelling_model(vocabulary):
    """Return a P(word) function that averages a Witten-Bell byte 4-gram model and a uniform byte model."""

    def extract_ngrams(word):
        padded = f"   {word} ".encode()
        return [(padded[i - 3 : i], padded[i]) for i in range(3, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, byte in (
        ngram for word in vocabulary for ngram in extract_ngrams(word)
    ):
        for start in range(3):
            counts_by_context[context[start:]][byte] += 1

    def byte_probability(context, byte):
        counts = counts_by_context[context]
        backoff = byte_probability(context[1:], byte) if context else 1 / 256
        return (
            (counts[byte] + len(counts) * backoff) / (counts.total() + len(counts))
            if counts
            else backoff
        )

    def word_probability(word):
        probabilities = [byte_probability(*ngram) for ngram in extract_ngrams(word)]
        return (math.prod(probabilities) + 256.0 ** -len(probabilities)) / 2

    return word_probability


def build_reference_language_model(texts):
    """Return a dict-based P(token | context) function using Chen and Goodman's modified Kneser-Ney smoothing."""
    spelling_model = build_reference_spelling_model(
        {token for tokens in texts for token in tokens}
    )
    padded = [[None, None, *tokens] for tokens in texts]
    counts = {
        3: Counter(
            ngram for tokens in padded for ngram in zip(tokens, tokens[1:], tokens[2:])
        )
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    counts_by_context = defaultdict(dict)
    discounts = {}
    for order, ngrams in counts.items():
        for ngram, count in ngrams.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count
        n = Counter(ngrams.values())
        discounts[order] = [0, 0.5, 1, 1.5]
        if all(n[count] for count in (1, 2, 3, 4)):
            estimated = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            discounts[order] = (
                [0, *estimated] if min(estimated) > 0 else discounts[order]
            )

    def token_probability(token, context, leave_one_out):
        observed = Counter(counts_by_context[context]) - Counter(
            [token] * leave_one_out
        )
        discount = discounts[len(context) + 1]
        count = observed.get(token, 0)
        discounted_mass = sum(discount[min(freq, 3)] for freq in observed.values())
        if context:
            backoff = token_probability(
                token, context[1:], leave_one_out and token not in observed
            )
        else:
            backoff = 0 if count else spelling_model(token)
        return (
            (count - discount[min(count, 3)] + discounted_mass * backoff)
            / sum(observed.values())
            if observed
            else backoff
        )

    return token_probability


@pytest.mark.parametrize("lang", ["en", None, "de"])
def test_perplexities_match_reference_model(spark, model, lang):
    probability = build_reference_language_model(get_trusted_words(lang))
    texts = [
        "one",
        "ein Satz",
        "NEW!! 42 Words, the",
        TRUSTED_DOCUMENTS[40][1],
        generate_text(500, 3000),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        tokens = text.split()
        contexts, is_trusted = zip([None, None, *tokens], [None, *tokens]), (
            text,
            lang,
        ) in [row[1:] for row in TRUSTED_DOCUMENTS]
        log_probs = [
            math.log(probability(token, context, is_trusted))
            for token, context in zip(tokens, contexts)
        ]
        expected.append((doc_id, len(text.split()), math.exp(-np.mean(log_probs))))
    documents = make_dataframe(
        spark, "documents", [(doc_id, text, lang) for doc_id, text in enumerate(texts)]
    )
    assert_same_rows(compute_perplexities(documents, model), expected, tolerance=1e-6)


def test_conditional_probabilities_sum_to_one(model):
    shard = CountShard(
        np.stack([column.to_numpy() for column in model.counts.toArrow().columns]),
        model.smoothing,
    )
    tokens = tokenize_english(
        model,
        " ".join(
            {"UNSEEN!", *(word for words in get_trusted_words("en") for word in words)}
        ),
    )
    language_ids = np.full(len(tokens), model.languages.to_pylist().index("en"))
    unigram_probs, is_unseen = shard.chances_alone(np.stack([tokens] * 3), language_ids)
    assert is_unseen.sum() == 1
    for context in ("of the", "the UNSEEN!", "UNSEEN! the"):
        earlier, previous = tokenize_english(model, context)
        trigrams = np.stack(np.broadcast_arrays(previous, earlier, tokens))
        assert (
            unigram_probs * shard.lifts(trigrams, language_ids)
        ).sum() == pytest.approx(1)


def test_training_and_held_out_texts_have_similar_perplexity(spark, model):
    training = [row for row in TRUSTED_DOCUMENTS if row[2] == "en"]
    held_out = [
        (doc_id, generate_text(1000 + doc_id, 1 + 7 * doc_id), lang)
        for doc_id, _, lang in training
    ]
    scores = (
        compute_perplexities(make_dataframe(spark, "documents", rows), model)
        .toPandas()
        .perplexity
        for rows in (training, held_out)
    )
    assert next(scores).median() == pytest.approx(next(scores).median(), rel=0.1)


def test_large_vocabulary_of_rare_words_is_not_pruned(spark):
    words = [f"word{i}" for i in range(24_000)]
    model = train_language_model(
        make_dataframe(spark, "documents", [(0, " ".join(words[::2]), "en")])
    )
    documents = make_dataframe(
        spark,
        "documents",
        [(1, " ".join(words[-2::-2]), "en"), (2, " ".join(words[::-2]), "en")],
    )
    seen_perplexity, unseen_perplexity = (
        row.perplexity
        for row in sorted(compute_perplexities(documents, model).collect())
    )
    assert 4 * seen_perplexity < unseen_perplexity
    assert (
        model.counts.where(f"earlier = {NO_WORD} AND word = {NO_WORD}").count()
        == 12_000
    )


def test_rejects_random_letters_and_lowercase_keyword_spam(spark, sample_dir):
    # The junk text is synthetic.
    rng = random.Random(0)
    keywords = "cheap casino bonus pills loans jackpot discount replica".split()
    random_words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        for _ in range(2000)
    ]
    junk = [
        " ".join(rng.choices(words, k=200))
        for words in (random_words, keywords)
        for _ in range(10)
    ]
    junk_documents = make_dataframe(
        spark, "documents", [(-1 - i, text, "en") for i, text in enumerate(junk)]
    )
    documents, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    trained_model = train_language_model(select_trusted_documents(documents, labels))
    predictions = evaluate_quality(
        documents.unionByName(junk_documents, allowMissingColumns=True), trained_model
    )
    assert [row.kept for row in predictions.where("doc_id < 0").collect()] == [
        False
    ] * len(junk)


@pytest.mark.parametrize("spread_out", [False, True])
def test_removes_junk_and_empty_texts_but_keeps_unscorable_rows(
    spark, model, spread_out
):
    words = generate_text(999, 200).split()
    junk = [
        " | ".join(words),
        "!! ".join(words).upper(),
        "the " * 200,
        f"{generate_text(7, 20_000)} {'### ' * 20_000}",
    ]
    good_rows = [
        *((n, generate_text(1000 + n, 150), "en") for n in range(60)),
        *[(60, generate_text(0, 80), None)] * 2,
    ]
    good_rows += [
        (62, "Hm, the bako", "en"),
        (61, junk[0], "unknown"),
        (None, junk[0], "en"),
    ]
    bad_rows = [
        (100 + n, text, "en")
        for n, text in enumerate([*junk, *EDGE_CASE_TEXTS[:4], *[junk[1]] * 200])
    ]
    documents = make_dataframe(
        without_broadcasts(spark) if spread_out else spark,
        "documents",
        [*good_rows, *bad_rows, (None, "", "en")],
    )
    filtered = remove_low_quality(documents, model)
    assert filtered.columns == documents.columns
    assert_same_rows(filtered.select("doc_id", "text", "lang"), good_rows)


def test_trusted_documents_are_deduplicated_by_text(spark):
    documents = make_dataframe(
        spark, "documents", [(1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, "d")]
    )
    labels = make_dataframe(
        spark, "labels", [(1, 1), (2, 1), (3, 1), (3, 1), (4, 0), (5, None), (None, 1)]
    )
    assert to_sorted_rows(
        select_trusted_documents(documents, labels).select("doc_id")
    ) == [(1,), (3,)]


def test_predictions_match_held_out_labels(spark, sample_dir):
    documents, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    trained_model = train_language_model(
        select_trusted_documents(documents, labels.where("doc_id % 2 = 0"))
    )
    predictions = dict(
        to_sorted_rows(
            evaluate_quality(documents, trained_model).select("doc_id", "kept")
        )
    )
    for quality in (0, 1):
        held_out = [
            row
            for row in read_rows(sample_dir, "labels")
            if row["doc_id"] % 2 and row["quality"] == quality
        ]
        assert (
            np.mean([predictions[row["doc_id"]] == quality for row in held_out]) >= 0.95
        )

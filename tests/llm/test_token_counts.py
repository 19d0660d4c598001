"""Tests for the WordPiece automaton against brute-force tokenization and the tokenizers library."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfspark.llm.queries import (
    PIECE_MODEL,
    resolve_tokenizer_path,
    word_piece_counts,
)
from shelfspark.llm.sentence_pieces import build_word_piece_vocabulary
from shelfspark.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    aggregate_token_counts,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_dataframe, read_rows, write_corpus
from tests.support import assert_same_rows, to_sorted_rows

PIECES = st.tuples(
    st.sampled_from(["", "##", "##"]), st.text("ab", min_size=1, max_size=5)
).map("".join)


def brute_force_tokenize(word, vocabulary):
    token_count, prefix = 0, ""
    while word:
        length = max(
            (
                size
                for size in range(1, len(word) + 1)
                if prefix + word[:size] in vocabulary
            ),
            default=0,
        )
        if not length:
            return None
        word, token_count, prefix = word[length:], token_count + 1, "##"
    return token_count


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.sets(PIECES, min_size=8), st.lists(st.text("ab", max_size=14), min_size=10))
def test_automaton_counts_match_greedy_tokenization(vocabulary, words):
    automaton = LongestMatchAutomaton(vocabulary)
    assert list(map(automaton.count, words)) == [
        brute_force_tokenize(word, vocabulary) for word in words
    ]


def test_query_counts_match_tokenizers_library(spark, sample_dir, tmp_path):
    pieces = [
        "[UNK]",
        *build_word_piece_vocabulary(resolve_tokenizer_path(PIECE_MODEL)),
    ]
    piece_to_id = {piece: token_id for token_id, piece in enumerate(pieces)}
    tokenizer = Tokenizer(
        models.WordPiece(piece_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "«quoted» $5 a_b",
        *(row["text"] for row in read_rows(sample_dir, "documents")),
    ]
    encodings = tokenizer.encode_batch([text or "" for text in texts])
    expected = [
        (n, len(set(enc.word_ids)), len(enc.ids), enc.ids.count(0))
        for n, enc in enumerate(encodings)
    ]
    assert_same_rows(
        word_piece_counts(
            spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
        ),
        expected,
    )


def test_aggregated_counts_handle_long_words_duplicates_and_empty_input(spark):
    rows = [
        (1, "ab" * 300_000, "en"),
        (None, "ab, abb", None),
        (None, "ab, abb", None),
        (2, None, "en"),
    ]
    counts = count_tokens(
        make_dataframe(spark, "documents", rows), ["ab", "##ab", "##aba", "##b", ","]
    )
    assert to_sorted_rows(aggregate_token_counts(counts, "lang")) == [
        ("en", 2, 1, 300_000, 0),
        (None, 2, 6, 8, 0),
    ]
    assert to_sorted_rows(aggregate_token_counts(counts.limit(0))) == [(0, 0, 0, 0)]

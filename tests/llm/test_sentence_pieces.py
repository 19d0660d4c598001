"""Tests for BPE encoding and decoding against the sentencepiece library."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shelfspark.llm import sentence_pieces
from shelfspark.llm.queries import (
    PIECE_MODEL,
    sentence_piece_round_trip,
    resolve_tokenizer_path,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_dataframe, generate_text, read_rows
from tests.support import assert_same_rows

FRAGMENTS = [
    *"aeinrst.-=\n\r\t▁é語",
    " ",
    "  ",
    " " * 17,
    "the",
    "ing",
    "aaa",
    "====",
    "\U0001d518",
    "<0x0A>",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.load_model(resolve_tokenizer_path(PIECE_MODEL))


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join)),
        min_size=1,
    )
)
def test_encode_and_decode_match_sentencepiece(library, model, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == [
        library.decode(sequence) or "" for sequence in ids.to_pylist()
    ]


@pytest.mark.parametrize("length", [255, 256, 257, 50_000])
def test_long_word_encoding_matches_sentencepiece(library, model, length):
    texts = [
        " " * length,
        "a" * length,
        "=" * length,
        "".join(random.Random(0).choices("aeinrst", k=length)),
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decoding_arbitrary_id_sequences_matches_sentencepiece(library, model):
    rng = random.Random(0)
    sequences = [
        [1, *rng.choices([0, *range(3, 300), 28705], k=rng.randint(1, 8)), 2]
        for _ in range(3000)
    ]
    assert model.decode(
        pa.array(sequences, pa.list_(pa.int32()))
    ).to_pylist() == library.decode(sequences)


def test_dataframe_encode_then_decode_handles_edge_cases(spark, library):
    texts = [*EDGE_CASE_TEXTS * 2, generate_text(0, 500_000)]
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    documents = make_dataframe(spark, "documents", [(None, text) for text in texts])
    result = sentence_pieces.decode(
        sentence_pieces.encode(documents, model_path), model_path
    ).select("text", "token_ids", "decoded")
    encoded = [library.encode(text or "") for text in texts]
    assert_same_rows(
        result,
        [(text, ids, library.decode(ids) or "") for text, ids in zip(texts, encoded)],
    )

    invalid_ids = spark.createDataFrame(
        [(None,), ([None],), ([10**6],)], "token_ids array<int>"
    )
    assert [
        row.decoded for row in sentence_pieces.decode(invalid_ids, model_path).collect()
    ] == ["", *library.decode([[0], [0]])]


def test_query_digests_match_sentencepiece(spark, sample_dir, library):
    def compute_digests(ids):
        return (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        )

    encoded = {
        row["doc_id"]: library.encode(row["text"])
        for row in read_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(ids), *compute_digests(ids)) for doc_id, ids in encoded.items()
    ]
    assert_same_rows(sentence_piece_round_trip(spark, sample_dir), expected)

"""Tests for token files: round trips, Zstandard seekable format compliance, random access and corruption handling."""

import io
import random
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from shelfspark.errors import InputError
from shelfspark.llm.queries import WORD_TOKENIZER, token_files, resolve_tokenizer_path
from shelfspark.llm.seekable import SeekableReader, SeekableWriter
from shelfspark.llm.token_files import read_token_files, write_token_files
from shelfspark.llm.word_cache import WordCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, session_with

FRAMES = [b"first " * 50, b"", random.Random(0).randbytes(300)]


def expected_rows(rows, tokenizer_path, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    encoded = [
        tokenizer.encode(text, add_special_tokens=False).ids + [end_id]
        for _, text in rows
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, encoded)
    ]


def make_seekable_file():
    writer = SeekableWriter(sink := io.BytesIO())
    for content in FRAMES:
        writer.add(content)
    writer.finish(b"notes")
    return sink.getvalue()


def test_standard_zstd_decoder_reads_seekable_file():
    stream = zstandard.ZstdDecompressor().stream_reader(
        make_seekable_file(), read_across_frames=True
    )
    assert stream.read() == b"".join(FRAMES)
    assert (
        make_seekable_file()[-9:]
        == struct.pack("<IB", len(FRAMES) + 1, 0x80) + b"\xb1\xea\x92\x8f"
    )


def test_corruption_is_detected_and_isolated_to_affected_frame():
    reader = SeekableReader(
        pa.BufferReader(make_seekable_file().replace(FRAMES[2][100:104], b"oops")),
        "file",
    )
    assert (*reader.frames([0, 1]), reader.notes()) == (*FRAMES[:2], b"notes")
    with pytest.raises(OSError, match="frame 2 of file is damaged"):
        list(reader.frames([2]))
    for corrupted in (
        b"",
        make_seekable_file()[:-1],
        make_seekable_file()[1:],
        make_seekable_file().replace(b"notes", b"votes"),
    ):
        with pytest.raises(OSError, match="damaged"):
            SeekableReader(pa.BufferReader(corrupted), "file").notes()


@pytest.mark.parametrize("size", [20, 50, 10_000])
def test_word_cache_returns_correct_results_and_recomputes_only_on_overflow(size):
    def encode_uppercase(words):
        computed.extend(words)
        return [word.upper().encode() for word in words]

    cache, computed = WordCache(size), []
    for texts in [
        [""],
        *(["", generate_text(seed % 3, 30), "x" * 99] for seed in range(9)),
    ]:
        expected = [text.upper().replace(" ", "").encode() for text in texts]
        assert cache.joined(pa.array(texts), encode_uppercase).to_pylist() == expected
    assert (len(computed) == len(set(computed))) == (size == 10_000)


def test_query_token_ids_match_tokenizers_library_in_doc_id_order(spark, tmp_path):
    rng = random.Random(0)
    fragments = [*"aZ'é́ßİΣ9.-\x01 \n 　", "'s", "'LL", "<|endoftext|>", "the"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40_000),
        *("".join(rng.choices(fragments, k=30)) for _ in range(400)),
    ]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    session = session_with(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    expected = expected_rows(rows, resolve_tokenizer_path(WORD_TOKENIZER), 1)
    checksums = [
        (*row[:3], zlib.crc32(struct.pack(f"<{row[2]}I", *row[3]))) for row in expected
    ]
    assert_same_rows(
        token_files(session, write_corpus(tmp_path, documents=rows)), checksums
    )


def test_reading_by_doc_id_skips_unrelated_files(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "again"), (3, "again"), (None, "no id")]
    folder = tmp_path / "with space"
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    documents = make_dataframe(spark, "documents", rows)
    manifest = write_token_files(
        documents, str(folder), tokenizer_path, end_id=70_000, file_documents=4
    ).collect()
    (folder / "tokens-of-a-lost-attempt.zst").write_bytes(b"half")
    expected = expected_rows(rows, tokenizer_path, 70_000)
    assert_same_rows(read_token_files(spark, str(folder)), expected)

    (folder / max(row.file for row in manifest)).write_bytes(b"not to be opened")
    assert_same_rows(
        read_token_files(spark, str(folder), [3, 8, -5]),
        [row for row in expected if row[0] in (3, 8)],
    )
    with pytest.raises(InputError, match="already"):
        write_token_files(documents, str(folder), tokenizer_path, end_id=1)

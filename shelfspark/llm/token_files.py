"""Binary token files that give training jobs random access to individual documents.

A directory contains seekable Zstandard files with one frame per document, and a ``manifest`` table that lists them.
Each frame stores little-endian 16-bit token ids, or 32-bit ids for larger vocabularies. Each file's metadata stores
that width in bytes followed by its document ids, all as 64-bit integers.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Collection, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring
from tokenizers import Tokenizer

from shelfspark.errors import InputError
from shelfspark.frames import scratch_table
from shelfspark.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
)
from shelfspark.llm.batches import BATCH_SIZE, Batches, map_text_batches, sanitize_text
from shelfspark.llm.seekable import SeekableReader, SeekableWriter
from shelfspark.llm.word_cache import WordCache
from shelfspark.operators.ordering import with_running_total
from shelfspark.session import broadcast_value, get_shuffle_partitions
from shelfspark.sources.tables import has_table, read_table, table_path
from shelfspark.storage import to_qualified_uri

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)
_WORDS_PER_CALL = 256
# Delimiter between words encoded in one tokenizer call, chosen because it rarely occurs in text.
_SEPARATOR = "\x01"


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    *,
    wordwise: bool = False,
    file_bytes: int = 256 << 20,
    file_documents: int = 500_000,
) -> DataFrame:
    """Write each document's token ids followed by ``end_id``, in ascending ``doc_id`` order, and return the manifest.

    ``tokenizer_file`` is a Hugging Face tokenizers file. Set ``wordwise`` to cache token ids per word; this requires a
    tokenizer that drops whitespace and encodes each word independently. Null text is treated as empty. Rows with the
    same id are all written, ordered by text. Rows with a null id can't be looked up and are dropped. Other columns are
    ignored.

    Each task attempt writes its own files, and the manifest lists only those from committed attempts, so readers never
    see partial files from a lost executor. Raises ``InputError`` if the directory already has a manifest.
    """
    spark = documents.sparkSession
    if has_table(spark, output_dir, "manifest"):
        raise InputError(f"{output_dir} holds token files already.")
    uri = to_qualified_uri(spark, output_dir)
    encoder = broadcast_value(
        spark, _Encoder(Path(tokenizer_file).read_text("utf-8"), end_id, wordwise)
    )

    def write_partition(batches: Batches) -> Batches:
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path)
        encoded_docs = encoder.value.encoded(batches)
        for file_index, first_doc in enumerate(encoded_docs):
            file_name = f"tokens-{TaskContext.get().partitionId():07d}-{file_index:07d}-{uuid.uuid4().hex}.zst"
            with fs.open_output_stream(
                f"{path}/{file_name}", compression=None, buffer_size=BATCH_SIZE
            ) as sink:
                entry = _write_documents(
                    sink,
                    chain([first_doc], encoded_docs),
                    encoder.value.width,
                    file_bytes,
                    file_documents,
                )
            yield pa.RecordBatch.from_pylist([{"file": file_name, **entry}])

    texts_df = documents.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).dropna(subset="doc_id")
    # Range partitioning collects a sample of the keys on the driver, so use a prefix instead of the full text.
    sorted_df = texts_df.repartitionByRange(
        "doc_id", substring("text", 1, 8)
    ).sortWithinPartitions("doc_id", "text")
    files_df = scratch_table(
        map_text_batches(sorted_df, write_partition, _MANIFEST_SCHEMA)
    )
    manifest_df = with_running_total(files_df, ["file"], "n_tokens", "start")
    manifest_df.withColumn("start", col("start") - col("n_tokens")).write.parquet(
        table_path(output_dir, "manifest")
    )
    return read_table(spark, output_dir, "manifest")


def read_token_files(
    spark: SparkSession,
    input_dir: str,
    doc_ids: Collection[int] | None = None,
    *,
    as_bytes: bool = False,
) -> DataFrame:
    """Read doc_id, ``start`` (global token offset), n_tokens and token_ids for ``doc_ids``, or for all documents.

    Only files that may contain ``doc_ids`` are opened, and only matching frames are decompressed and verified. With
    ``as_bytes``, token ids are returned as packed little-endian unsigned 32-bit integers instead of an array.
    """
    uri = to_qualified_uri(spark, input_dir)
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def read_partition(batches: Batches) -> Batches:
        fs, path = FileSystem.from_uri(uri)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            if requested_ids is None or np.any(
                (requested_ids >= entry["first_doc_id"])
                & (requested_ids <= entry["last_doc_id"])
            ):
                with fs.open_input_file(f"{path}/{entry['file']}") as source:
                    yield from _read_documents(
                        SeekableReader(source, entry["file"]),
                        entry["start"],
                        requested_ids,
                        as_bytes,
                    )

    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if as_bytes else 'array<int>'}"
    return (
        read_table(spark, input_dir, "manifest")
        .repartition(get_shuffle_partitions(spark), "file")
        .mapInArrow(read_partition, schema)
    )


def _write_documents(
    sink: pa.NativeFile,
    encoded_docs: Iterator[tuple[int, bytes]],
    bytes_per_token: int,
    max_bytes: int,
    max_documents: int,
) -> dict[str, int]:
    """Write documents until the uncompressed size or document limit is reached. Return the file's manifest entry."""
    writer = SeekableWriter(sink)
    doc_ids = []
    total_bytes = 0
    for doc_id, content in encoded_docs:
        writer.add(content)
        doc_ids.append(doc_id)
        total_bytes += len(content)
        if total_bytes >= max_bytes or len(doc_ids) >= max_documents:
            break
    writer.finish(np.array([bytes_per_token, *doc_ids], "<i8").tobytes())
    return {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_documents": len(doc_ids),
        "n_tokens": total_bytes // bytes_per_token,
    }


def _read_documents(
    reader: SeekableReader,
    base_offset: int,
    requested_ids: np.ndarray | None,
    as_bytes: bool,
) -> Batches:
    metadata = np.frombuffer(reader.notes(), "<i8")
    bytes_per_token = metadata[0]
    doc_ids = metadata[1:]
    lengths = reader.sizes // bytes_per_token
    starts = base_offset + lengths_to_offsets(lengths)
    frame_indices = (
        np.arange(len(doc_ids))
        if requested_ids is None
        else np.flatnonzero(np.isin(doc_ids, requested_ids))
    )
    batch_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(lengths[frame_indices])[:-1] // BATCH_SIZE)
    )
    for batch_indices in np.split(frame_indices, batch_starts)[1:]:
        tokens = np.frombuffer(
            b"".join(reader.frames(batch_indices)), f"<u{bytes_per_token}"
        ).astype("<i4")
        offsets = lengths_to_offsets(lengths[batch_indices])
        token_ids = (
            to_binary_array(tokens, offsets).cast(pa.binary())
            if as_bytes
            else to_list_array(tokens, offsets)
        )
        columns = {
            "doc_id": doc_ids[batch_indices],
            "start": starts[batch_indices],
            "n_tokens": lengths[batch_indices],
            "token_ids": token_ids,
        }
        yield pa.record_batch(columns)


class _Encoder:
    def __init__(self, tokenizer_json: str, end_id: int, wordwise: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.width = (
            2 if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16 else 4
        )
        self._end = end_id.to_bytes(self.width, "little")
        self._separator_ids = self._tokenizer.encode(
            _SEPARATOR, add_special_tokens=False
        ).ids
        self._cache = WordCache() if wordwise else None

    def encoded(self, batches: Batches) -> Iterator[tuple[int, bytes]]:
        """Yield each document's id and its packed token ids, including the end token."""
        # Spark already runs one task per core, so disable the tokenizer's own parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batches:
            if self._cache:
                contents = self._cache.joined(batch["text"], self._of_words).to_pylist()
            else:
                contents = self._of_texts(batch["text"].to_pylist())
            yield from zip(
                batch["doc_id"].to_pylist(),
                (content + self._end for content in contents),
            )

    def _of_texts(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            np.array(encoding.ids, f"<u{self.width}").tobytes()
            for encoding in encodings
        ]

    def _of_words(self, words: list[str]) -> list[bytes]:
        """Encode each batch of words as one delimited string and split the result. Twice as fast as ``_of_texts``."""
        encoded_words = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            (encoded_batch,) = self._of_texts([f" {_SEPARATOR} ".join([*batch, ""])])
            ids = np.frombuffer(encoded_batch, f"<u{self.width}")
            word_ends = (
                np.flatnonzero(np.isin(ids, self._separator_ids)) * self.width
            ).tolist()
            if len(word_ends) == len(batch):
                encoded_words += [
                    encoded_batch[prev_end + self.width : end]
                    for prev_end, end in zip([-self.width, *word_ends], word_ends)
                ]
            else:
                encoded_words += self._of_texts(batch)
        return encoded_words

"""Zstandard seekable format: independent frames followed by a seek table of their sizes and checksums.

The seek table and metadata are stored in skippable frames, so any Zstandard decoder can read the file sequentially.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from shelfspark.llm.arrays import lengths_to_offsets

# The format's magic numbers and seek table checksum flag. Metadata uses the first skippable-frame magic number.
_NOTES_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
# Layouts: skippable frame header (magic, size), entry (compressed size, size, checksum), footer (count, flags, magic).
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(content)) + content


class SeekableWriter:
    """Streams frames to a sink, keeping only their seek table entries in memory."""

    def __init__(self, sink: pa.NativeFile):
        self._sink = sink
        self._compressor = zstandard.ZstdCompressor()
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> None:
        """Append one frame."""
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Finalize the file by writing the checksummed ``metadata`` and the seek table."""
        self._write(
            _build_skippable_frame(
                _NOTES_MAGIC, metadata + struct.pack("<I", _checksum(metadata))
            ),
            b"",
        )
        footer = struct.pack(
            _FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._sink.write(
            _build_skippable_frame(_TABLE_MAGIC, b"".join(self._entries) + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._sink.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )


class SeekableReader:
    """Loads the seek table eagerly and reads frames on demand. Raises ``OSError`` on corrupt data."""

    def __init__(self, source: pa.NativeFile, name: str):
        self._source, self._name = source, name
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = source.size() - struct.calcsize(_FOOTER)
        self._require(table_end >= 0, "footer")
        num_entries, flags, magic = struct.unpack(
            _FOOTER, self._read(table_end, source.size())
        )
        table_start = table_end - num_entries * struct.calcsize(_ENTRY)
        self._require(
            (magic, flags) == (_SEEKABLE_MAGIC, _HAS_CHECKSUMS) and table_start >= 0,
            "footer",
        )
        compressed_sizes, sizes, self._checksums = (
            np.frombuffer(self._read(table_start, table_end), "<u4").reshape(-1, 3).T
        )
        self._offsets = lengths_to_offsets(compressed_sizes)
        self._require(
            self._offsets[-1] + struct.calcsize(_HEADER) == table_start, "seek table"
        )
        self.sizes = sizes[:-1].astype(np.int64)

    def notes(self) -> bytes:
        """Return the file's metadata after verifying its checksum."""
        frame = self._read(*self._offsets[-2:])
        metadata = frame[struct.calcsize(_HEADER) : -4]
        self._require(frame[-4:] == struct.pack("<I", _checksum(metadata)), "index")
        return metadata

    def frames(self, indices: np.ndarray) -> Iterator[bytes]:
        """Yield the decompressed frames at ``indices``. Consecutive frames are fetched in a single read."""
        for run in np.split(indices, np.flatnonzero(np.diff(indices) != 1) + 1):
            buffer = io.BytesIO(
                self._read(self._offsets[run[0]], self._offsets[run[-1] + 1])
            )
            for index in run:
                yield self._unpacked(
                    buffer.read(self._offsets[index + 1] - self._offsets[index]), index
                )

    def _unpacked(self, frame: bytes, index: int) -> bytes:
        try:
            content = self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise OSError(f"The frame {index} of {self._name} is damaged.") from error
        is_valid = (
            len(content) == self.sizes[index]
            and _checksum(content) == self._checksums[index]
        )
        self._require(is_valid, f"frame {index}")
        return content

    def _read(self, start: int, end: int) -> bytes:
        return self._source.read_at(int(end - start), int(start))

    def _require(self, is_valid: bool, section: str) -> None:
        if not is_valid:
            raise OSError(f"The {section} of {self._name} is damaged.")

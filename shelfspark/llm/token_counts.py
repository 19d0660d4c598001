"""Count WordPiece tokens per document without materializing the tokens."""

from __future__ import annotations

import struct
from collections import deque
from collections.abc import Iterable

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from shelfspark.llm.arrays import flatten_to_bytes, to_struct_array, segment_sums
from shelfspark.llm.batches import apply_batched_udf, sanitize_text
from shelfspark.llm.rows import expand_struct
from shelfspark.llm.word_cache import WordCache
from shelfspark.session import broadcast_value

# WordPiece prefix for a piece that continues a word.
CONTINUATION_PREFIX = "##"
# Each punctuation mark and ASCII symbol counts as a separate word.
_WORD_PATTERN = r"[^\p{White_Space}\p{P}!-/:-@\[-`{-~]+|\P{White_Space}"
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
_NO_NODE, _WORD_START, _PIECE_START = -1, 0, 1


def count_tokens(documents: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns, using greedy longest-match tokenization.

    A word that can't be tokenized counts as one token and adds to ``n_unknown``. Word length is unlimited. Null text
    has no words. Rows are counted independently, and existing columns with the same names are replaced.
    """
    counter = broadcast_value(documents.sparkSession, _TokenCounter(vocabulary))
    result_schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    counts = apply_batched_udf(
        documents,
        lambda texts: counter.value.counts(texts),
        result_schema,
        sanitize_text(),
    )
    return expand_struct(documents, counts)


def aggregate_token_counts(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Count documents and sum the ``count_tokens`` columns by ``keys``, or over the whole corpus if none are given."""
    sums = (coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS)
    return counts_df.groupBy(*keys).agg(F.count("*").alias("documents"), *sums)


class LongestMatchAutomaton:
    """The trie from "Fast WordPiece Tokenization" (Song et al., 2021), storing piece counts instead of piece lists.

    When a node has no edge for the next character, greedy matching would emit pieces from the start of the node's
    string and continue with the suffix. The failure link points directly to that suffix, so no character is read twice.
    """

    def __init__(self, vocabulary: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._failure = [_NO_NODE] * len(self._edges)
        self._popped = [0] * len(self._edges)
        bfs_queue = deque([_WORD_START, _PIECE_START])
        while bfs_queue:
            parent = bfs_queue.popleft()
            for character, node in self._edges[parent].items():
                link = (
                    (_PIECE_START, 1)
                    if node in terminal_nodes
                    else self._after_failing(parent, character)
                )
                self._failure[node], self._popped[node] = link
                bfs_queue.append(node)

    def count(self, word: str) -> int | None:
        """Return the number of pieces in ``word``, or None if it can't be tokenized."""
        edges = self._edges
        node = _WORD_START
        num_pieces = 0
        for character in word:
            if character in edges[node]:
                node = edges[node][character]
                continue
            node, num_popped = self._after_failing(node, character)
            if node == _NO_NODE:
                return None
            num_pieces += num_popped
        while node > _PIECE_START:
            node, num_pieces = self._failure[node], num_pieces + self._popped[node]
        return None if node == _NO_NODE else num_pieces

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _PIECE_START if is_continuation else _WORD_START
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _after_failing(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until ``character`` matches. Return the next node and the number of pieces popped."""
        num_popped = 0
        while self._failure[node] != _NO_NODE:
            node, num_popped = self._failure[node], num_popped + self._popped[node]
            if character in self._edges[node]:
                return self._edges[node][character], num_popped
        return _NO_NODE, 0


class _TokenCounter:
    def __init__(self, vocabulary: Iterable[str]):
        self._automaton = LongestMatchAutomaton(vocabulary)
        self._word = regex.compile(_WORD_PATTERN)
        self._cache = WordCache()

    def counts(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(self._cache.joined(texts, self._packed_counts))
        columns = data.view("<i4").reshape(-1, len(_COUNT_COLUMNS)).T
        sums = (
            segment_sums(column, offsets // (4 * len(_COUNT_COLUMNS)))
            for column in columns
        )
        return to_struct_array(**dict(zip(_COUNT_COLUMNS, sums)))

    def _packed_counts(self, chunks: list[str]) -> list[bytes]:
        packed = []
        for chunk in chunks:
            piece_counts = list(
                map(
                    self._automaton.count,
                    [chunk] if chunk.isalnum() else self._word.findall(chunk),
                )
            )
            num_unknown = piece_counts.count(None)
            packed.append(
                struct.pack(
                    "<3i",
                    len(piece_counts),
                    sum(filter(None, piece_counts)) + num_unknown,
                    num_unknown,
                )
            )
        return packed

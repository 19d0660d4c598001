"""Detect evaluation benchmark contamination in training documents."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from shelfspark.frames import scratch_table
from shelfspark.functions.keys import sha256_digest
from shelfspark.llm.arrays import (
    TokenizedTexts,
    build_byte_mask,
    to_list_array,
    find_true_runs,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    to_struct_array,
)
from shelfspark.llm.batches import apply_batched_udf, sanitize_text
from shelfspark.llm.rows import join_aggregate, unique_column_name, expand_struct
from shelfspark.llm.wu_manber import WuManber
from shelfspark.operators.ordering import with_running_total
from shelfspark.session import broadcast_value

# Word bytes after lowercasing: ASCII letters and digits, and all non-ASCII characters.
_WORD_BYTE_MASK = build_byte_mask(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_MATCH_SCHEMA = (
    "n_words long, passages array<struct<start long, end long>>, item_ids array<string>"
)
_BENCHMARK_CHUNK_BYTES = 8 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    percent: int = 5,
    part_bytes: int = _BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Add n_words, n_hit, matched ``passages`` (word offsets, end exclusive), their ``item_ids`` and ``contaminated``.

    A word matches if it is part of a ``window``-word n-gram from ``benchmark`` (item_id, text), or of a whole item
    shorter than that. ASCII case and punctuation are ignored. A document is contaminated if at least one word and at
    least ``percent`` percent of its words match. Item IDs are returned as sorted distinct strings, with null as ''.
    Null texts in either input have no words. Rows are evaluated independently, and same-named columns are replaced.

    The benchmark is broadcast in chunks of about ``part_bytes``, with one pass over the documents per chunk.
    """
    return expand_struct(
        *_searched(documents, benchmark, window, percent, part_bytes)
    ).drop(unique_column_name(documents))


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    percent: int = 5,
    part_bytes: int = _BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags, leaving the columns unchanged."""
    with_matches, result = _searched(documents, benchmark, window, percent, part_bytes)
    return with_matches.filter(~result["contaminated"]).drop(
        unique_column_name(documents)
    )


def _searched(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    percent: int,
    part_bytes: int,
) -> tuple[DataFrame, Column]:
    """Return the documents with an added column of per-chunk matches, and the result struct derived from it."""
    matches_column, (*earlier_chunks, last_chunk) = unique_column_name(
        documents
    ), _split_benchmark(benchmark, part_bytes)
    chunk_matches = array(_search(documents, last_chunk, window))
    if earlier_chunks:
        documents = _accumulate_chunk_matches(
            documents, earlier_chunks, window, matches_column
        )
        chunk_matches = concat(chunk_matches, matches_column)
    documents = documents.withColumn(matches_column, chunk_matches)

    matches = col(matches_column)
    passages = (
        _merge_passages(flatten(matches["passages"]))
        if earlier_chunks
        else matches[0]["passages"]
    )
    n_words = matches[0]["n_words"]
    n_hit = aggregate(
        passages,
        lit(0).cast("long"),
        lambda acc, passage: acc + passage.end - passage.start,
    )
    return documents, struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        passages.alias("passages"),
        sort_array(array_distinct(flatten(matches["item_ids"]))).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= percent * n_words)).alias("contaminated"),
    )


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Split the benchmark into one or more chunks, each exceeding ``part_bytes`` by at most one item."""
    items = benchmark.select(
        sanitize_text("item_id").alias("item_id"), sanitize_text().alias("text")
    )
    items = items.withColumn(
        "bytes", octet_length("text") + octet_length("item_id") + 1
    )
    total_bytes = items.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= part_bytes:
        return [items]
    with_offsets = with_running_total(items, ["item_id"], "bytes", "reached")
    end_offset = col("reached")
    return [
        with_offsets.filter(end_offset.between(start + 1, start + part_bytes))
        for start in range(0, total_bytes, part_bytes)
    ]


def _search(documents: DataFrame, chunk: DataFrame, window: int) -> Column:
    broadcast_index = broadcast_value(
        documents.sparkSession, _WindowIndex(chunk.toArrow(), window)
    )
    return apply_batched_udf(
        documents,
        lambda texts: broadcast_index.value.found_in(texts),
        _MATCH_SCHEMA,
        sanitize_text(),
    )


def _accumulate_chunk_matches(
    documents: DataFrame, chunks: list[DataFrame], window: int, matches_column: str
) -> DataFrame:
    """Search one chunk at a time so that no task holds two, materialising only the matches."""
    join_key = sha256_digest(sanitize_text()).alias("key")
    chunk_results = (
        documents.select(join_key, _search(documents, chunk, window).alias("found"))
        for chunk in chunks
    )
    chunk_matches = [
        scratch_table(df.filter(size("found.passages") > 0).distinct())
        for df in chunk_results
    ]
    matches = (
        reduce(lambda left, right: left.union(right), chunk_matches)
        .groupBy("key")
        .agg(collect_list("found"))
    )
    joined = join_aggregate(
        documents.select(join_key, struct("*").alias("row")),
        matches.toDF("key", "all"),
        "key",
        "left",
    )
    return joined.select("row.*", coalesce("all", array()).alias(matches_column))


def _merge_passages(passages: Column) -> Column:
    """Sort passages and merge those that overlap or are adjacent."""

    def merge_or_append(acc: Column, passage: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = struct(
            last.start.alias("start"), greatest(last.end, passage.end).alias("end")
        )
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(last.end >= passage.start, merged).otherwise(
            array_append(acc, passage)
        )

    return aggregate(sort_array(passages), F.slice(passages, 1, 0), merge_or_append)


class _WindowIndex:
    """Search index over the distinct word n-grams of a set of benchmark items."""

    def __init__(self, items: pa.Table, window: int):
        self._item_ids = items["item_id"].combine_chunks()
        words = TokenizedTexts.of(
            pc.ascii_lower(items["text"].combine_chunks()), _WORD_BYTE_MASK
        )
        tokens = words.column()
        hashes = words.hashes()
        word_counts = np.diff(words.offsets)
        window_counts = np.where(
            word_counts > 0, np.maximum(word_counts - window + 1, 1), 0
        )
        item_indices = offsets_to_segment_ids(lengths_to_offsets(window_counts))
        starts, lengths = (
            concat_ranges(words.offsets[:-1], window_counts),
            np.minimum(word_counts, window)[item_indices],
        )

        # Assign the same pattern ID to identical n-grams.
        token_ids = tokens.dictionary_encode().indices.to_numpy() + 1
        pattern_ids = np.zeros(len(starts), np.int64)
        for position in range(window):
            next_token_ids = token_ids.take(starts + position, mode="clip") * (
                position < lengths
            )
            pattern_ids = np.unique(
                pattern_ids << 32 | next_token_ids, return_inverse=True
            )[1]
        pattern_order = np.argsort(pattern_ids, kind="stable")
        self._items = item_indices[pattern_order]
        self._item_offsets = lengths_to_offsets(np.bincount(pattern_ids))
        first_occurrences = pattern_order[self._item_offsets[:-1]]
        starts, self._lengths = starts[first_occurrences], lengths[first_occurrences]

        # The shortest pattern caps the Wu-Manber shift, so short items get separate tables per power-of-two length.
        length_buckets = np.where(
            self._lengths == window, -1, np.log2(self._lengths).astype(int)
        )
        pattern_groups = [
            np.flatnonzero(length_buckets == bucket)
            for bucket in np.unique(length_buckets)
        ]
        self._searches = [
            (group, WuManber(tokens, hashes, starts[group], self._lengths[group]))
            for group in pattern_groups
        ]

    def found_in(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, matched passages and matching benchmark item IDs."""
        words = TokenizedTexts.of(pc.ascii_lower(texts), _WORD_BYTE_MASK)
        tokens, hashes = words.column(), words.hashes()
        positions = pattern_ids = np.zeros(0, np.int64)
        for group, matcher in self._searches:
            group_positions, group_patterns = matcher.occurrences(
                tokens, hashes, words.offsets
            )
            positions = np.append(positions, group_positions)
            pattern_ids = np.append(pattern_ids, group[group_patterns])

        match_mask = np.zeros(len(words), bool)
        match_mask[concat_ranges(positions, self._lengths[pattern_ids])] = True
        starts, ends = find_true_runs(match_mask, words.offsets)
        passage_offsets = np.searchsorted(starts, words.offsets)
        text_starts = words.offsets[offsets_to_segment_ids(passage_offsets)]
        passages = to_list_array(
            to_struct_array(start=starts - text_starts, end=ends - text_starts),
            passage_offsets,
        )

        text_indices, pattern_ids = np.unique(
            [np.searchsorted(words.offsets, positions, "right") - 1, pattern_ids],
            axis=1,
        )
        item_counts = np.diff(self._item_offsets)[pattern_ids]
        item_indices = self._items[
            concat_ranges(self._item_offsets[pattern_ids], item_counts)
        ]
        text_indices, item_indices = np.unique(
            [np.repeat(text_indices, item_counts), item_indices], axis=1
        )
        item_ids = to_list_array(
            self._item_ids.take(item_indices),
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        )
        return to_struct_array(
            n_words=np.diff(words.offsets), passages=passages, item_ids=item_ids
        )

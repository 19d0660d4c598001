"""Trigram model counts, stored as one compressed packet of trigrams per shard.

Each entry holds an n-gram, its language and a count: the occurrence count for a trigram, or the continuation count
(number of distinct preceding tokens) for a bigram or unigram. A unigram sets only the ``previous`` token. Most bigram
and unigram counts can be derived from the trigrams in the same shard, so only those needed across shards are stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfspark.frames import settled_table
from shelfspark.llm.arrays import concat_ranges
from shelfspark.llm.batches import BATCH_SIZE, Batches
from shelfspark.llm.ngrams import (
    NO_WORD,
    Codebook,
    HashLookup,
    group_by_shard,
    is_first_trigram,
    sum_by_ngram,
)
from shelfspark.session import broadcast_value

PACKET_SCHEMA = "shard int, packet binary, doc_ids array<long>"

_COUNT_COLUMNS = ("previous", "earlier", "word", "language", "count")
# A token frequent enough to exceed this fraction of a shard is a hot key and is split across several shards.
_HOT_SHARD_SHARE = 0.25
# A prefilter on these low bits rules out nearly all tokens that are not hot.
_LOW_BITS_MASK = 0xFFFF


class ShardLayout:
    """Partitioning and encoding scheme for n-grams. It affects load balancing only, never the results.

    N-grams are partitioned by their ``previous`` token. To limit skew, the trigrams of hot tokens (a few tokens per
    shard) are salted across consecutive shards by their ``earlier`` token. A hot token's bigrams and unigram are
    replicated to all of those shards.

    ``token_counts`` holds the occurrence counts of the most frequent tokens, out of ``total_words``.
    """

    def __init__(self, token_counts: pd.Series, total_words: int, num_shards: int):
        token_counts = token_counts.sort_values(ascending=False, kind="stable")
        tokens = token_counts.index.to_numpy()
        fanouts = np.ceil(
            token_counts.to_numpy()
            / max(_HOT_SHARD_SHARE * total_words / num_shards, 1)
        ).astype(np.int64)
        self.shards = num_shards
        self.codebook = Codebook(tokens)
        self._further = HashLookup(
            tokens[fanouts > 1], np.minimum(fanouts[fanouts > 1], num_shards) - 1
        )
        self._may_be_hot = np.isin(
            np.arange(_LOW_BITS_MASK + 1), tokens[fanouts > 1] & _LOW_BITS_MASK
        )

    def is_hot(self, tokens: np.ndarray) -> np.ndarray:
        """Return a mask of the ``previous`` tokens whose trigrams span multiple shards."""
        return self._further.of(tokens) > 0

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the shard ID of each n-gram, or its first shard ID if it is replicated."""
        shard_ids = self._first_shards(ngrams[0])
        candidates = np.flatnonzero(self._may_be_hot.take(ngrams[0] & _LOW_BITS_MASK))
        previous, earlier = ngrams[:2].take(candidates, axis=1)
        shard_ids[candidates] = (
            shard_ids[candidates] + earlier % (1 + self._further.of(previous))
        ) % self.shards
        return shard_ids

    def holders(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (token index, shard ID) arrays covering every shard with trigrams for these ``previous`` tokens."""
        fanouts = 1 + self._further.of(tokens)
        return (
            np.repeat(np.arange(len(fanouts)), fanouts),
            concat_ranges(self._first_shards(tokens), fanouts) % self.shards,
        )

    def dealt(self, shard_ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """Partition ``counts`` by ``shard_ids`` and encode one packet per shard."""
        return packets(
            (shard_id, self.codebook.packed(group), None)
            for shard_id, group in group_by_shard(shard_ids, counts)
        )

    def _first_shards(self, tokens: np.ndarray) -> np.ndarray:
        # Range-partition on the high bits so that a batch of sorted counts goes to few shards, in full packets.
        return ((tokens >> 32) + (1 << 31)) * self.shards >> 32


@dataclass(frozen=True)
class CountTable:
    """The ``packets`` of all shards, plus the metadata that ``load_shard_counts`` needs to decode them."""

    packets: DataFrame
    shards: int
    layout: Broadcast[ShardLayout]
    # The unigram counts of the tokens in the codebook.
    common_counts: Broadcast[HashLookup]

    def map_shards(
        self, func: Callable[[np.ndarray], Iterable[np.ndarray]], *names: str
    ) -> DataFrame:
        """Apply ``func`` to each shard's counts and return its output as long columns. Each n-gram is visited once."""
        layout_bc = self.layout
        common_counts_bc = self.common_counts

        def map_partition(batches: Batches) -> Batches:
            rows = [row for batch in batches for row in batch.to_pylist()]
            layout = layout_bc.value
            if rows:
                counts = load_shard_counts(
                    [row["packet"] for row in rows], layout, common_counts_bc.value
                )
                yield from _to_record_batches(
                    func(
                        _filter_ngrams(
                            counts, layout.shard_of(counts) == rows[0]["shard"]
                        )
                    ),
                    names,
                )

        return self.packets.repartitionById(self.shards, "shard").mapInArrow(
            map_partition, _build_long_schema(names)
        )

    def rows(self) -> DataFrame:
        """Return one (previous, earlier, word, language, count, word_count) row per n-gram."""
        return self.map_shards(list, *_COUNT_COLUMNS, "word_count")


def build_count_table(
    packets_df: DataFrame, num_shards: int, layout_bc: Broadcast[ShardLayout]
) -> CountTable:
    """Aggregate and materialize the partial trigram counts encoded by ``ShardLayout.dealt``."""

    def merge_counts(batches: Batches) -> Batches:
        layout = layout_bc.value
        chunks = [_empty_counts()]
        num_pending = 0
        for packet in (packet for batch in batches for packet in batch["packet"]):
            chunks.append(layout.codebook.unpacked(packet.as_py()))
            num_pending += chunks[-1].shape[1]
            if num_pending > BATCH_SIZE:
                chunks = [sum_by_ngram(np.hstack(chunks))]
                num_pending = 0
        chunks, trigrams = [], sum_by_ngram(np.hstack(chunks))
        # Sort by bigram so that consecutive trigrams often repeat tokens, which compresses well.
        trigrams = trigrams.take(
            np.argsort((trigrams[0] << 32) + (trigrams[2] >> 32)), axis=1
        )
        yield layout.dealt(layout.shard_of(trigrams), trigrams)

    def emit_cross_shard_counts(batches: Batches) -> Batches:
        layout = layout_bc.value
        for packet in (packet for batch in batches for packet in batch["packet"]):
            yield from _to_record_batches(
                _cross_shard_counts(layout.codebook.unpacked(packet.as_py()), layout),
                names,
            )

    def replicate_counts(batches: Batches) -> Batches:
        layout = layout_bc.value
        for batch in batches:
            routing_keys, *counts = (column.to_numpy() for column in batch.columns)
            row_idx, shard_ids = layout.holders(routing_keys)
            yield layout.dealt(shard_ids, np.stack(counts).take(row_idx, axis=1))

    names = ("beside", *_COUNT_COLUMNS)
    trigrams_df = settled_table(
        packets_df.repartitionById(num_shards, "shard").mapInArrow(
            merge_counts, PACKET_SCHEMA
        )
    )
    cross_shard_df = (
        trigrams_df.mapInArrow(emit_cross_shard_counts, _build_long_schema(names))
        .groupBy(*names[:-1])
        .agg(F.sum("count").alias("count"))
    )
    cross_shard_df = settled_table(cross_shard_df.sortWithinPartitions("beside"))
    unigrams_df = cross_shard_df.where(
        (col("word") == NO_WORD) & (col("beside") == col("previous"))
    )
    common_counts = HashLookup(
        *(
            column.to_numpy()
            for column in unigrams_df.select("previous", "count").toArrow().columns
        )
    )
    all_packets_df = trigrams_df.union(
        cross_shard_df.mapInArrow(replicate_counts, PACKET_SCHEMA)
    )
    return CountTable(
        all_packets_df,
        num_shards,
        layout_bc,
        broadcast_value(packets_df.sparkSession, common_counts),
    )


def load_shard_counts(
    shard_packets: Iterable[bytes], layout: ShardLayout, common_counts: HashLookup
) -> np.ndarray:
    """Decode a shard's packets and derive all its counts. An extra row holds the unigram count of each bigram's word."""
    stored = np.hstack([_empty_counts(), *map(layout.codebook.unpacked, shard_packets)])
    trigrams = _filter_ngrams(stored, stored[1] != NO_WORD)
    stored = _filter_ngrams(stored, stored[1] == NO_WORD)
    bigrams = _bigrams(_filter_ngrams(trigrams, ~layout.is_hot(trigrams[0])))
    bigrams = np.hstack([bigrams, _filter_ngrams(stored, stored[2] != NO_WORD)])
    unigrams = _continuation_counts(
        _distinct_contexts(_filter_ngrams(trigrams, ~layout.codebook.has(trigrams[0])))
    )
    unigrams = np.hstack([unigrams, _filter_ngrams(stored, stored[2] == NO_WORD)])
    unigrams = unigrams.take(np.unique(unigrams[0], return_index=True)[1], axis=1)

    counts = np.zeros(
        (
            len(_COUNT_COLUMNS) + 1,
            bigrams.shape[1] + trigrams.shape[1] + unigrams.shape[1],
        ),
        np.int64,
    )
    np.concatenate([bigrams, trigrams, unigrams], axis=1, out=counts[:-1])
    word_counts = np.maximum(
        common_counts.of(bigrams[2]),
        HashLookup(unigrams[0], unigrams[-1]).of(bigrams[2]),
    )
    counts[-1, : len(word_counts)] = np.maximum(word_counts, 1)
    return counts


def packets(rows: Iterable[tuple]) -> pa.RecordBatch:
    """Build a record batch from rows that match ``PACKET_SCHEMA``."""
    row_type = pa.struct(
        [
            ("shard", pa.int32()),
            ("packet", pa.binary()),
            ("doc_ids", pa.list_(pa.int64())),
        ]
    )
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), row_type))


def _cross_shard_counts(trigrams: np.ndarray, layout: ShardLayout) -> np.ndarray:
    """Return the counts that other shards need, each prefixed with a routing key: the token whose shards receive it.

    These include this shard's partial counts for hot-token bigrams and codebook unigrams. Any other unigram is routed
    to the tokens that precede it, unless its count is 1, which is the implicit default.
    """
    contexts = _distinct_contexts(trigrams)
    unigrams = _continuation_counts(contexts)
    rare = _filter_ngrams(contexts, ~layout.codebook.has(contexts[0]))
    bigrams = _bigrams(_filter_ngrams(trigrams, layout.is_hot(trigrams[0])))
    partials = np.hstack(
        [bigrams, _filter_ngrams(unigrams, layout.codebook.has(unigrams[0]))]
    )
    predecessors = rare[1].copy()
    rare[1], rare[-1] = NO_WORD, HashLookup(unigrams[0], unigrams[-1]).of(rare[0])
    is_needed = (rare[-1] > 1) & (predecessors != rare[0])
    return np.hstack(
        [
            np.vstack([partials[0], partials]),
            _filter_ngrams(np.vstack([predecessors, rare]), is_needed),
        ]
    )


def _bigrams(trigrams: np.ndarray) -> np.ndarray:
    return _continuation_counts(_filter_ngrams(trigrams, trigrams[2] != NO_WORD))


def _distinct_contexts(trigrams: np.ndarray) -> np.ndarray:
    """Return the distinct (previous, earlier) pairs. The end-of-text trigram covers the last word of each text."""
    contexts = _filter_ngrams(trigrams, ~is_first_trigram(trigrams, trigrams[3]))
    contexts[2] = NO_WORD
    return sum_by_ngram(contexts)


def _continuation_counts(ngrams: np.ndarray) -> np.ndarray:
    """Count the ``earlier`` tokens that precede each lower-order n-gram. The input n-grams must be distinct."""
    lower_order = ngrams.copy()
    lower_order[1], lower_order[-1] = NO_WORD, 1
    return sum_by_ngram(lower_order)


def _filter_ngrams(ngrams: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return ngrams.compress(mask, axis=1)


def _empty_counts() -> np.ndarray:
    return np.zeros((len(_COUNT_COLUMNS), 0), np.int64)


def _to_record_batches(
    columns: Iterable[np.ndarray], names: tuple[str, ...]
) -> Batches:
    yield from pa.table(list(columns), names=names).to_batches(
        BATCH_SIZE // (8 * len(names))
    )


def _build_long_schema(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} long" for name in names)

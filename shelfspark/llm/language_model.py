"""Per-language trigram models backed by a count table, with perplexity computed by a sharded join against that table.

A join with one row per word would shuffle many times the size of the corpus. Instead, each batch of texts sends one
compressed packet of trigram queries to each shard, and each shard returns packets of per-document sums. For a large
corpus, the shards are processed in multiple passes so that only a subset of the packets is on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from shelfspark.frames import scratch_table, settled_table
from shelfspark.llm.arrays import (
    TokenizedTexts,
    flatten_to_bytes,
    mix64,
    run_start_mask,
)
from shelfspark.llm.batches import BATCH_SIZE, Batches, map_text_batches, sanitize_text
from shelfspark.llm.count_table import (
    PACKET_SCHEMA,
    CountTable,
    ShardLayout,
    build_count_table,
    packets,
    load_shard_counts,
)
from shelfspark.llm.kneser_ney import CountShard, SmoothingParams
from shelfspark.llm.ngrams import (
    NO_WORD,
    Codebook,
    group_by_shard,
    compress_rows,
    decompress_rows,
    rebatch_matrices,
    is_first_trigram,
    sum_by_ngram,
    words_to_tokens,
    extract_trigrams,
)
from shelfspark.llm.rows import add_membership_flag
from shelfspark.llm.word_spelling import (
    SpellingModel,
    extract_byte_ngrams,
    uniform_surprisal,
)
from shelfspark.session import broadcast_value

_MIN_SHARDS = 16
# Most words in a text add a new trigram, and about half add a new bigram.
_NGRAMS_PER_WORD = 1.5
# Integer sums are order-independent, so identical texts get identical perplexities.
_FIXED_POINT_SCALE = 1 << 24
# Larger batches produce larger packets, which compress better.
_TEXT_BYTES_PER_BATCH = 2 * BATCH_SIZE
# Target scoring workload per task, expressed in bytes of input text.
_TEXT_BYTES_PER_TASK = 32 << 20
# Each pass rescans all texts. At this many passes, the packets of one pass are about the size of the model.
_MAX_PASSES = 4
_SCORED_AT_ONCE, _SUMS_AT_ONCE = 10_000, 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, as returned by ``train_language_model``."""

    languages: pa.Array
    spelling: SpellingModel
    smoothing: SmoothingParams
    table: CountTable
    # The ``text_hash`` of each training text.
    texts: DataFrame

    @property
    def counts(self) -> DataFrame:
        """The count table, decoded to one row per n-gram."""
        return self.table.rows()


def train_language_model(
    train_df: DataFrame, *, shard_grams: int = 1_000_000, coded_words: int = 500_000
) -> LanguageModel:
    """Train a trigram model on the (lang, text) rows of ``train_df``. Null is treated as a separate language.

    Text is split on ASCII whitespace, with no minimum word frequency. Out-of-vocabulary words share the discounted
    unigram mass according to their probability under the spelling model. Each task holds about ``shard_grams`` counts,
    and up to ``coded_words`` frequent words are dictionary-encoded for storage and shuffles. Neither affects results.
    """
    texts_df = train_df.select(
        sanitize_text("lang").alias("lang"), sanitize_text().alias("text")
    )
    vocab_df = _build_vocabulary(texts_df)
    languages, spelling, total_words = _spelling(vocab_df)
    num_shards = max(
        math.ceil(_NGRAMS_PER_WORD * total_words / shard_grams), _MIN_SHARDS
    )
    table = _count_ngrams(
        texts_df,
        languages,
        ShardLayout(
            _top_token_counts(vocab_df, languages, coded_words), total_words, num_shards
        ),
    )
    hashes_df = scratch_table(texts_df.select(_text_hash()).distinct())
    return LanguageModel(
        languages, spelling, _smoothing(len(languages), table), table, hashes_df
    )


def compute_perplexities(
    documents: DataFrame, model: LanguageModel, *, turn_bytes: int = 64 << 20
) -> DataFrame:
    """Return (doc_id, n_words, perplexity) for each document with an ID, at least one word, and a known language.

    Training texts are scored leave-one-out so that they are comparable with unseen texts. Rows that share an ID are
    scored as one document. Input larger than ``turn_bytes`` is scored in multiple passes, with identical results.
    """
    spark = documents.sparkSession
    texts_df = documents.select(
        col("doc_id").cast("long"),
        sanitize_text("lang").alias("lang"),
        sanitize_text().alias("text"),
    )
    texts_df = _filter_known_languages(
        texts_df.dropna(subset="doc_id"), model.languages
    )
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_passes = min(math.ceil(total_bytes / turn_bytes), _MAX_PASSES)
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        total_bytes // num_passes // _TEXT_BYTES_PER_TASK,
    )

    texts_df = add_membership_flag(
        texts_df.select("*", _text_hash()), model.texts, "counted"
    )
    params_bc = broadcast_value(
        spark, (model.languages, model.spelling, model.smoothing)
    )
    pass_dfs = (
        settled_table(
            _score_pass(
                texts_df, model.table, params_bc, pass_idx, num_passes, num_tasks
            )
        )
        for pass_idx in range(num_passes)
    )
    cross_entropy = F.sum("surprise") / F.sum("n_words") / _FIXED_POINT_SCALE
    by_document = reduce(DataFrame.union, pass_dfs).groupBy("doc_id")
    return by_document.agg(
        F.sum("n_words").alias("n_words"), exp(cross_entropy).alias("perplexity")
    )


def _score_pass(
    texts_df: DataFrame,
    table: CountTable,
    params_bc: Broadcast,
    pass_idx: int,
    num_passes: int,
    num_tasks: int,
) -> DataFrame:
    """Sum word counts and surprisal per document over this pass's shards, using about ``num_tasks`` tasks or more."""
    layout_bc = table.layout
    common_counts_bc = table.common_counts
    is_active = np.arange(table.shards) % num_passes == pass_idx

    def emit_queries(batches: Batches) -> Batches:
        (languages, spelling, _), codebook = params_bc.value, layout_bc.value.codebook
        for batch in batches:
            ids, in_training = batch["doc_id"].to_numpy(), batch["counted"].to_numpy(
                zero_copy_only=False
            )
            by_shard = group_by_shard(
                *_build_trigram_queries(
                    batch, languages, spelling, layout_bc.value, is_active
                )
            )
            yield packets(
                (shard_id, *_encode_query_packet(queries, ids, in_training, codebook))
                for shard_id, queries in by_shard
            )

    def score_queries(batches: Batches) -> Iterator[np.ndarray]:
        packet_rows = (
            row for batch in batches for row in zip(batch["packet"], batch["doc_ids"])
        )
        count_packets = []
        for is_query, rows in groupby(packet_rows, lambda row: row[1].is_valid):
            if not is_query:
                count_packets = [packet.as_py() for packet, _ in rows]
                continue
            shard = CountShard(
                load_shard_counts(
                    count_packets, layout_bc.value, common_counts_bc.value
                ),
                params_bc.value[2],
            )
            decoded = (
                _decode_query_packet(
                    packet.as_py(), ids.values.to_numpy(), layout_bc.value.codebook
                )
                for packet, ids in rows
            )
            yield from (
                _compute_surprisal(shard, queries)
                for queries in rebatch_matrices(decoded, _SCORED_AT_ONCE)
            )

    def score_partition(batches: Batches) -> Batches:
        for sums in _sum_by_document(score_queries(batches)):
            by_partition = group_by_shard(
                mix64(sums[0].view(np.uint64)) % num_tasks, sums.view(np.uint64)
            )
            yield packets(
                (partition_id, compress_rows(*group), None)
                for partition_id, group in by_partition
            )

    def merge_scores(batches: Batches) -> Batches:
        partials = (
            np.stack([*decompress_rows(packet.as_py())])
            for batch in batches
            for packet in batch["packet"]
        )
        return (
            pa.record_batch(list(sums), names=["doc_id", "n_words", "surprise"])
            for sums in _sum_by_document(partials)
        )

    # Replicate shards to keep the cluster fully utilized. This also reduces skew from hot contexts.
    num_replicas = max(num_tasks // int(is_active.sum()), 1)
    replica_id = explode(sequence(lit(1), lit(num_replicas)))
    counts_df = table.packets.where(col("shard") % num_passes == pass_idx).withColumn(
        "copy", replica_id
    )
    # A retried task may split its packets differently, but still routes each trigram to the same partition.
    queries_df = map_text_batches(
        texts_df, emit_queries, PACKET_SCHEMA, _TEXT_BYTES_PER_BATCH
    ).withColumn("copy", spark_partition_id())
    target_partition = (col("shard") / num_passes).cast("int") * num_replicas + pmod(
        "copy", lit(num_replicas)
    )
    colocated_df = queries_df.union(counts_df).repartitionById(
        int(is_active.sum()) * num_replicas, target_partition
    )
    scores_df = colocated_df.sortWithinPartitions(isnotnull("doc_ids")).mapInArrow(
        score_partition, PACKET_SCHEMA
    )
    return scores_df.repartitionById(num_tasks, "shard").mapInArrow(
        merge_scores, "doc_id long, n_words long, surprise long"
    )


def _sum_by_document(partials: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Aggregate (doc_id, n_words, surprise) columns by document in bounded chunks. An ID may recur across chunks."""
    for chunk in rebatch_matrices(partials, _SUMS_AT_ONCE):
        yield np.ascontiguousarray(
            pd.DataFrame(chunk.T).groupby(0, as_index=False).sum().to_numpy().T
        )


def _build_vocabulary(texts_df: DataFrame) -> DataFrame:
    """Return one (lang, text, count) row for each distinct word in each language."""

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            words = TokenizedTexts.of(batch["text"])
            languages = batch["lang"].dictionary_encode()
            encoded_words = words.column().dictionary_encode()
            lang_ids = np.repeat(
                languages.indices.to_numpy().astype(np.int64), np.diff(words.offsets)
            )
            keys, counts = np.unique(
                lang_ids << 32 | encoded_words.indices.to_numpy(), return_counts=True
            )
            columns = (
                languages.dictionary.take(keys >> 32),
                encoded_words.dictionary.take(keys & 0xFFFFFFFF),
                counts,
            )
            yield pa.record_batch(
                list(columns), schema=batch.schema.append(pa.field("count", pa.int64()))
            )

    counts_df = map_text_batches(
        texts_df,
        count_words,
        "lang string, text string, count long",
        _TEXT_BYTES_PER_BATCH,
    )
    return settled_table(
        counts_df.groupBy("lang", "text").agg(F.sum("count").alias("count"))
    )


def _spelling(vocab_df: DataFrame) -> tuple[pa.Array, SpellingModel, int]:
    """Return the vocabulary's languages, a spelling model fitted on its distinct words, and the total word count."""
    totals = (
        vocab_df.groupBy("lang")
        .agg(F.sum("count").alias("total"))
        .toArrow()
        .sort_by("lang")
    )
    languages = totals["lang"].combine_chunks()

    def count_byte_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            data, offsets = flatten_to_bytes(batch["text"])
            ngrams = extract_byte_ngrams(
                data,
                offsets[:-1],
                np.diff(offsets),
                _encode_languages(batch, languages),
            )
            yield pa.record_batch(
                list(np.unique(ngrams, return_counts=True)), names=["gram", "count"]
            )

    ngram_counts = (
        map_text_batches(
            vocab_df.drop("count"), count_byte_ngrams, "gram long, count long"
        )
        .groupBy("gram")
        .sum("count")
        .toArrow()
    )
    spelling = SpellingModel(*(column.to_numpy() for column in ngram_counts.columns))
    return languages, spelling, sum(totals["total"].to_pylist())


def _top_token_counts(
    vocab_df: DataFrame, languages: pa.Array, max_words: int
) -> pd.Series:
    """Return counts by token for up to ``max_words`` top words, excluding singletons and ties that span the cutoff."""
    histogram = (
        vocab_df.groupBy("count")
        .agg(F.count("*"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    counts, num_words = (column.to_numpy() for column in histogram.columns)
    cutoff = int(counts[np.cumsum(num_words) > max_words].max(initial=1))

    def hash_words(batches: Batches) -> Batches:
        for batch in batches:
            tokens, _ = words_to_tokens(
                TokenizedTexts.of(batch["text"]), _encode_languages(batch, languages)
            )
            yield pa.record_batch({"token": tokens, "count": batch["count"]})

    top_tokens = map_text_batches(
        vocab_df.where(col("count") > cutoff), hash_words, "token long, count long"
    ).toArrow()
    return (
        pd.Series(top_tokens["count"].to_numpy())
        .groupby(top_tokens["token"].to_numpy())
        .sum()
    )


def _count_ngrams(
    texts_df: DataFrame, languages: pa.Array, layout: ShardLayout
) -> CountTable:
    layout_bc = broadcast_value(texts_df.sparkSession, layout)

    def count_trigrams(batches: Batches) -> Batches:
        for batch in batches:
            words = TokenizedTexts.of(batch["text"])
            lang_ids = _encode_languages(batch, languages)
            trigrams, text_idx = extract_trigrams(
                words_to_tokens(words, lang_ids)[0], words.offsets, lang_ids
            )
            trigrams = sum_by_ngram(
                np.vstack([trigrams, lang_ids[text_idx], np.ones_like(text_idx)])
            )
            yield layout_bc.value.dealt(layout_bc.value.shard_of(trigrams), trigrams)

    packets_df = map_text_batches(
        _filter_known_languages(texts_df, languages),
        count_trigrams,
        PACKET_SCHEMA,
        _TEXT_BYTES_PER_BATCH,
    )
    return build_count_table(packets_df, layout.shards, layout_bc)


def _smoothing(num_languages: int, table: CountTable) -> SmoothingParams:
    shape = num_languages, 3, 5

    def build_histogram(counts: np.ndarray) -> tuple[np.ndarray, ...]:
        is_end_of_text = (counts[1] != NO_WORD) & (counts[2] == NO_WORD)
        earlier, word, lang_ids, count = counts[1:5].compress(~is_end_of_text, axis=1)
        order = np.add(earlier != NO_WORD, word != NO_WORD, dtype=np.int64)
        bin_ids = np.ravel_multi_index(
            (lang_ids, order, np.minimum(count, 5) - 1), shape
        )
        num_ngrams = np.bincount(bin_ids)
        total = np.bincount(bin_ids, count).astype(np.int64)
        return (
            np.flatnonzero(num_ngrams),
            num_ngrams[num_ngrams > 0],
            total[num_ngrams > 0],
        )

    counts_of_counts, totals = np.zeros((2, *shape), np.int64)
    by_bin = table.map_shards(build_histogram, "cell", "grams", "total").groupBy("cell")
    for bin_id, num_ngrams, total in settled_table(
        by_bin.sum("grams", "total").toDF("cell", "grams", "total")
    ).collect():
        counts_of_counts.flat[bin_id], totals.flat[bin_id] = num_ngrams, total
    return SmoothingParams(counts_of_counts, totals[:, 0].sum(axis=1))


def _filter_known_languages(texts_df: DataFrame, languages: pa.Array) -> DataFrame:
    return texts_df.where(col("lang").isin(languages.to_pylist()))


def _encode_languages(batch: pa.RecordBatch, languages: pa.Array) -> np.ndarray:
    return pc.index_in(batch["lang"], languages).to_numpy().astype(np.int64)


def _text_hash() -> Column:
    return xxhash64("lang", "text").alias("text_hash")


def _build_trigram_queries(
    batch: pa.RecordBatch,
    languages: pa.Array,
    spelling: SpellingModel,
    layout: ShardLayout,
    is_active: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard IDs and queries for the trigrams whose shard is active in this pass.

    A query holds a trigram, its language ID, the fixed-point spelling surprisal of its previous word, and its text
    index. Codebook words stay in the vocabulary even under leave-one-out, so they skip the spelling model.
    """
    words = TokenizedTexts.of(batch["text"])
    lang_ids = _encode_languages(batch, languages)
    tokens, is_repeat = words_to_tokens(words, lang_ids, stutters=True)
    trigrams, text_idx = extract_trigrams(tokens, words.offsets, lang_ids)
    shard_ids = layout.shard_of(trigrams)
    has_prev_word = ~run_start_mask(text_idx)
    active_idx = np.flatnonzero(is_active[shard_ids])
    trigrams = trigrams.take(active_idx, axis=1)
    text_idx = text_idx[active_idx]

    may_be_oov = has_prev_word[active_idx] & ~layout.codebook.has(trigrams[0])
    word_idx = np.cumsum(has_prev_word)[active_idx[may_be_oov]] - 1
    lengths = words.ends[word_idx] - words.starts[word_idx]
    spelling_surprisal = np.zeros_like(text_idx)
    nats = spelling.surprise(
        words.data, words.starts[word_idx], lengths, lang_ids[text_idx[may_be_oov]]
    )
    spelling_surprisal[may_be_oov] = np.rint(
        np.where(is_repeat[word_idx], uniform_surprisal(lengths), nats)
        * _FIXED_POINT_SCALE
    )
    return shard_ids[active_idx], np.vstack(
        [trigrams, lang_ids[text_idx], spelling_surprisal, text_idx]
    )


def _encode_query_packet(
    queries: np.ndarray, ids: np.ndarray, in_training: np.ndarray, codebook: Codebook
) -> tuple:
    """Encode ``queries`` as a packet and return it with the IDs of the documents it references.

    Each query is tagged with ``2 * document index + in_training``. Tags are non-decreasing, so they are delta-encoded.
    """
    has_queries = np.bincount(queries[-1], minlength=len(ids)) > 0
    tags = (2 * (np.cumsum(has_queries) - 1) + in_training)[queries[-1]]
    return (
        codebook.packed(np.vstack([queries[:-1], np.diff(tags, prepend=0)])),
        ids[has_queries],
    )


def _decode_query_packet(
    packet: bytes, ids: np.ndarray, codebook: Codebook
) -> np.ndarray:
    """Decode a packet of queries, expanding each tag into its ``in_training`` flag and doc_id."""
    queries = codebook.unpacked(packet)
    tags = np.cumsum(queries[-1])
    return np.vstack([queries[:-1], tags & 1, ids[tags >> 1]])


def _compute_surprisal(shard: CountShard, queries: np.ndarray) -> np.ndarray:
    """Return the ID, word count and fixed-point surprisal (negative log probability) of each document's ``queries``."""
    trigrams, (lang_ids, spelling_surprisal, in_training, ids) = (
        queries[:3],
        queries[3:],
    )
    unigram_probs, is_oov = shard.chances_alone(trigrams, lang_ids, in_training > 0)
    factors = shard.lifts(trigrams, lang_ids, in_training > 0) * np.where(
        is_first_trigram(trigrams, lang_ids), 1, unigram_probs
    )
    surprisal = (
        np.rint(-np.log(factors) * _FIXED_POINT_SCALE).astype(np.int64)
        + is_oov * spelling_surprisal
    )
    doc_starts = np.flatnonzero(run_start_mask(ids))
    return np.vstack(
        [
            ids[doc_starts],
            np.add.reduceat([trigrams[2] != NO_WORD, surprisal], doc_starts, axis=1),
        ]
    )

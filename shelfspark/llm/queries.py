"""Queries that run each operator on the tables in a directory and project the result to easily compared columns."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from shelfspark.errors import InputError
from shelfspark.frames import scratch_table
from shelfspark.llm import sentence_pieces
from shelfspark.llm.contamination import find_contamination
from shelfspark.llm.hilbert_shards import assign_shards
from shelfspark.llm.language_model import train_language_model
from shelfspark.llm.near_duplicates import SimilarityConfig, find_duplicate_groups
from shelfspark.llm.personal_data import PATTERN_KINDS, find_personal_data, fit_tagger
from shelfspark.llm.personal_data_examples import generate_synthetic_examples
from shelfspark.llm.quality import evaluate_quality, select_trusted_documents
from shelfspark.llm.token_counts import count_tokens
from shelfspark.llm.token_files import read_token_files, write_token_files
from shelfspark.llm.top_k import quantize_embeddings, top_inner_products
from shelfspark.llm.toxicity import fit_toxicity, score_toxicity
from shelfspark.sources.tables import read_table
from shelfspark.storage import resolve_output_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of ``name`` in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def get_reference_sql(name: str) -> str:
    """Return the DuckDB equivalent of the query ``name``. Only available for queries expressible in SQL."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards with equal row counts, clustered by language, source and size."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    text_stats = (length(text_bytes).cast("long") + 1).alias("size"), crc32(
        text_bytes
    ).alias("text_crc32")
    metadata_df = scratch_table(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "lang", "source", *text_stats
        )
    )
    sharded_df = assign_shards(
        metadata_df, ["lang", "source", "size"], 16, tie_break=["text_crc32", "doc_id"]
    )
    law_col = lit("rows").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        law_col,
        "shard",
        "slot",
        grown_shard_col,
        "curve_index",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using three-word shingles and an 85% similarity threshold."""
    return find_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    pii_df = find_personal_data(
        read_table(spark, data_dir, "documents"),
        fit_tagger(generate_synthetic_examples(spark)),
    )
    return pii_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(serialize_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark passages, with a count and digest of the matched items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    items_sha256 = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", n_items, items_sha256, "contaminated"
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's offset, length and checksum."""
    output_path = resolve_output_folder(spark, output_dir)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_path,
        tokenizer_path,
        end_id=1,
        wordwise=True,
    )
    tokens_df = read_token_files(spark, output_path, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    encoded_df = sentence_pieces.round_trip(
        documents, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return encoded_df.select("doc_id", *round_trip_digests())


def round_trip_digests() -> list[Column]:
    """Build the n_tokens, ids_sha256 and decoded_sha256 columns from ``token_ids`` and ``decoded``."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, quantized to steps of 1/64."""
    vectors_df = quantize_embeddings(read_table(spark, data_dir, "embeddings"), 64)
    return top_inner_products(
        vectors_df.filter(col("vec_id") % 20 == 0), vectors_df, 20
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and whether it is typical."""
    documents = read_table(spark, data_dir, "documents")
    trusted_df = select_trusted_documents(
        documents, read_table(spark, data_dir, "labels")
    )
    return evaluate_quality(documents, train_language_model(trusted_df))


def word_piece_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy WordPiece tokens and out-of-vocabulary words in each document."""
    vocabulary = sentence_pieces.build_word_piece_vocabulary(
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")

"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes (spark, docs, sf_dir), where ``docs`` is the previous stage's output and ``sf_dir`` contains the
``labels`` and ``benchmark`` tables. All stages but the last preserve the columns of ``docs``, including any extra ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from shelfspark.frames import scratch_table
from shelfspark.llm.contamination import remove_contaminated
from shelfspark.llm.language_model import train_language_model
from shelfspark.llm.near_duplicates import remove_near_duplicates
from shelfspark.llm.personal_data import fit_tagger, mask_personal_data
from shelfspark.llm.personal_data_examples import generate_synthetic_examples
from shelfspark.llm.quality import select_trusted_documents, remove_low_quality
from shelfspark.llm.queries import (
    PIECE_MODEL,
    round_trip_digests,
    resolve_tokenizer_path,
)
from shelfspark.llm.sentence_pieces import round_trip
from shelfspark.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or whose perplexity is an outlier for their language."""
    model = train_language_model(
        select_trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    )
    return remove_low_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle overlap), keeping the first of each group."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Empty and null texts are kept."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_private_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and update ``n_chars``. No rows are dropped, and null text stays null."""
    masked = mask_personal_data(docs, fit_tagger(generate_synthetic_examples(spark)))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return doc_id, token count, round-trip digests and token_ids. Null text has no ids."""
    return round_trip(docs, resolve_tokenizer_path(PIECE_MODEL)).select(
        "doc_id", *round_trip_digests(), "token_ids"
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_private_details),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs

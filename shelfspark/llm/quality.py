"""Document quality filtering by perplexity under a language model trained on trusted text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    btrim,
    coalesce,
    col,
    exp,
    lit,
    log,
    percentile,
)

from shelfspark.frames import scratch_table
from shelfspark.functions.keys import sha256_digest
from shelfspark.llm.batches import sanitize_text
from shelfspark.llm.language_model import LanguageModel, compute_perplexities
from shelfspark.llm.rows import join_aggregate, filter_by_ids, exclude_by_ids


@dataclass(frozen=True)
class PerplexityThreshold:
    """The maximum accepted perplexity: ``slack`` times a ``quantile`` of the perplexities in the document's language.

    A cutoff at the quantile itself would reject a fixed fraction of any corpus, however clean. The quantile must fall
    among the good documents, so lower it for a corpus that is mostly low quality.
    """

    quantile: float = 0.6
    slack: float = 4.0
    # One unusual word can dominate a short text. Slack is applied twice at this word count, and less for longer texts.
    short_words: int = 6


def select_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents whose ``quality`` is 1 in ``labels``, deduplicated by text since copies skew n-gram counts."""
    trusted = filter_by_ids(documents, labels.filter(col("quality").cast("int") == 1))
    return filter_by_ids(
        documents,
        trusted.groupBy("lang", sha256_digest(sanitize_text())).agg(
            F.min("doc_id").alias("doc_id")
        ),
    )


def evaluate_quality(
    documents: DataFrame,
    model: LanguageModel,
    threshold: PerplexityThreshold = PerplexityThreshold(),
) -> DataFrame:
    """Return doc_id, lang, perplexity, the applicable ``threshold`` and a ``kept`` flag for each row.

    Quantiles are computed over all documents of a language, counting duplicates once. A null or blank text has a null
    perplexity and is rejected. A document that can't be scored, because it has no id or its language has no trusted
    text, has a null perplexity and is kept. Rows with the same id share a perplexity. Other columns are ignored.
    """
    language_cols = col("lang").cast("string"), sanitize_text("lang").alias("language")
    rows = documents.select(
        col("doc_id").cast("long"), *language_cols, _has_words().alias("has_words")
    )
    scored = scratch_table(
        join_aggregate(
            scratch_table(rows),
            compute_perplexities(documents, model),
            "doc_id",
            "left",
        )
    )
    # Rounding leaves only a few thousand distinct values, so partial aggregation keeps the exact quantiles cheap.
    baseline = exp(percentile(F.round(log("perplexity"), 3), threshold.quantile))
    quantiles = (
        scored.select("language", "perplexity")
        .distinct()
        .groupBy("language")
        .agg(baseline.alias("usual"))
    )
    max_perplexity = col("usual") * threshold.slack ** (
        1 + threshold.short_words / col("n_words")
    )
    within_limit = coalesce(col("perplexity") <= col("threshold"), lit(True))
    result = join_aggregate(scored, quantiles, "language").withColumn(
        "threshold", max_perplexity
    )
    return result.select(
        "doc_id",
        "lang",
        "perplexity",
        "threshold",
        (col("has_words") & within_limit).alias("kept"),
    )


def remove_low_quality(
    documents: DataFrame,
    model: LanguageModel,
    threshold: PerplexityThreshold = PerplexityThreshold(),
) -> DataFrame:
    """Return the documents kept by ``evaluate_quality``, with all their columns."""
    doc_status = (
        evaluate_quality(documents, model, threshold)
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"))
    )
    return exclude_by_ids(
        documents.filter(_has_words()), doc_status.filter(~col("kept"))
    )


def _has_words() -> Column:
    return btrim(coalesce(col("text"), lit("")), lit(" \t\n\v\f\r")) != ""

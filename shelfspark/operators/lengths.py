"""Review length statistics.

Lengths are computed before the first shuffle to avoid shuffling the review text. Every report is then built from
``count_by_length``, which returns one row per distinct length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfspark.functions.text import (
    length_category,
    review_length,
    normalize_whitespace,
    normalized_word_count,
)
from shelfspark.functions.values import round_half_up
from shelfspark.operators.cleaning import (
    deduplicate_books,
    deduplicate_reviews,
    join_full_reviews,
)
from shelfspark.operators.skew import HotKeys, join_dimension


def review_length_column() -> Column:
    """Return the ``review_length`` column, computed from the review text."""
    return review_length("review_text").alias("review_length")


def measured_reviews(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the ``review_length`` and ``rating`` of each distinct review whose book is in the catalogue."""
    deduplicated = deduplicate_reviews(reviews, "book_id", review_length_column()).drop(
        "copies"
    )
    return join_dimension(
        deduplicated,
        deduplicate_books(books),
        "book_id",
        "left_semi",
        HotKeys(reviews, "book_id"),
    )


def review_lengths(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return reviews of catalogue books with their whitespace-normalized text, length and length category."""
    return join_full_reviews(reviews, deduplicate_books(books)).select(
        "user_id",
        "book_id",
        "date_added",
        normalize_whitespace("review_text").alias("review_text_clean"),
        normalized_word_count("review_text_clean").alias("review_length"),
        length_category("review_length").alias("review_length_category"),
    )


def count_by_length(review_lengths: DataFrame, *keys: str) -> DataFrame:
    """Count reviews grouped by ``keys`` and ``review_length``."""
    return review_lengths.groupBy(*keys, "review_length").agg(
        count("*").alias("review_count")
    )


def summarize_lengths(counts: DataFrame) -> DataFrame:
    """Return one row with the mean, minimum, maximum and sample standard deviation of review length."""
    length = col("review_length").cast("double")
    weight = col("review_count")
    total_reviews = F.sum(weight)
    total_words = F.sum(length * weight)
    sum_squares = F.sum(length * length * weight)
    variance = try_divide(
        F.abs(sum_squares - total_words * total_words / total_reviews),
        total_reviews - 1,
    )
    return counts.agg(
        round_half_up(total_words / total_reviews, 2).alias("avg_review_length"),
        F.min("review_length").alias("min_review_length"),
        F.max("review_length").alias("max_review_length"),
        round_half_up(sqrt(variance), 2).alias("stddev_review_length"),
    )


def count_by_length_category(counts: DataFrame) -> DataFrame:
    """Count the Short, Medium and Long reviews."""
    category = length_category("review_length").alias("review_length_category")
    return counts.groupBy(category).agg(F.sum("review_count").alias("review_count"))


def compute_length_histogram(counts: DataFrame, bins: int = 30) -> DataFrame:
    """Compute an equal-width histogram from the minimum to the maximum length, including empty bins.

    Bins are left-closed and right-open, except the last, which is closed on both sides. If all lengths are equal, the
    range is padded by 0.5 on each side. ``counts`` is read twice.
    """
    min_length = F.min("review_length")
    max_length = F.max("review_length")
    padding = when(min_length == max_length, 0.5).otherwise(0.0)
    span = struct(
        (min_length - padding).alias("low"),
        (max_length - min_length + 2 * padding).alias("width"),
    )
    counts_with_span = counts.withColumn("span", counts.agg(span).scalar())
    low = col("span.low")
    width = col("span.width")

    bin_index = least(floor((col("review_length") - low) * bins / width), lit(bins - 1))
    # Pair every length with every bin so that empty bins also get a row.
    exploded = counts_with_span.withColumn(
        "bin", explode(sequence(lit(0), lit(bins - 1)))
    )
    return exploded.groupBy(
        "bin",
        (low + col("bin") * width / bins).alias("lower_bound"),
        (low + (col("bin") + 1) * width / bins).alias("upper_bound"),
    ).agg(
        F.sum(when(col("bin") == bin_index, col("review_count")).otherwise(0)).alias(
            "review_count"
        )
    )


def compute_length_percentiles(
    counts: DataFrame, key: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank percentiles of review length for each key.

    The per-length counts are smaller than a quantile sketch would be, and give exact results.
    """
    window = Window.partitionBy(key)
    cumulative = counts.select(
        key,
        "review_length",
        F.sum("review_count").over(window.orderBy("review_length")).alias("so_far"),
        F.sum("review_count").over(window).alias("review_count"),
    )
    return (
        cumulative.withColumn("percentile", explode(lit(list(percentiles))))
        .filter(col("so_far") * 100 >= col("review_count") * col("percentile"))
        .groupBy(key, "percentile", "review_count")
        .agg(F.min("review_length").alias("approx_length"))
    )

"""Data quality audits: raw data profiling and row counts per cleaning outcome."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    trim,
    when,
)

from shelfspark.frames import create_literal_df
from shelfspark.functions.keys import sha256_digest, review_key
from shelfspark.functions.text import has_control_characters
from shelfspark.operators import cleaning
from shelfspark.operators.skew import join_dimension

# Values up to this many characters are compared directly; longer values are compared by hash.
_SHORT_VALUE_LENGTH = 32


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Compute row, null, blank and exact distinct counts and the maximum length per string column in one scan."""
    columns = [name for name, dtype in df.dtypes if dtype == "string"]
    value = col("value")
    length = col("length")
    occurrences = col("count")
    value_counts = (
        df.select(*columns)
        .unpivot([], columns, "column_name", "value")
        .withColumn("length", F.length(value))
        .groupBy(
            "column_name",
            "length",
            (trim(value) == "").alias("is_blank"),
            when(length > _SHORT_VALUE_LENGTH, sha256_digest(value))
            .otherwise(value.cast("binary"))
            .alias("identity"),
        )
        .count()
    )
    zero_counts = create_literal_df(
        df.sparkSession,
        [(name, 0) for name in columns],
        "column_name string, count long",
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(occurrences).alias("row_count"),
            _sum_if(occurrences, length.isNull()).alias("null_count"),
            _sum_if(occurrences, col("is_blank")).alias("blank_count"),
            F.count(length).alias("distinct_count"),
            F.max(length).alias("max_length"),
        )
    )


def _sum_if(value: Column, condition: Column) -> Column:
    return coalesce(F.sum(when(condition, value)), lit(0))


def control_character_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each value in ``columns`` that contains a control character (below U+0020)."""
    values = df.select(*columns).unpivot([], list(columns), "column_name", "value")
    flagged_values = values.filter(has_control_characters("value"))
    return flagged_values.groupBy("column_name", "value").agg(
        F.count("*").alias("row_count")
    )


def count_book_cleaning_outcomes(raw_books: DataFrame) -> DataFrame:
    """Count the raw books dropped by each cleaning rule, and those ``kept``."""
    rules = {
        "null_key": col("book_id").isNull() | col("title").isNull(),
        "blank_key": ~cleaning.has_book_keys(),
    }
    book_counts = raw_books.groupBy(_first_failed_rule(rules), "book_id").count()
    is_valid = col("broken").isNull()
    return _count_outcomes(
        book_counts,
        rules,
        duplicate=_sum_if(col("count") - 1, is_valid),
        kept=count_if(is_valid),
    )


def count_review_cleaning_outcomes(
    raw_reviews: DataFrame, books: DataFrame
) -> DataFrame:
    """Count the raw reviews dropped by each cleaning rule, and those ``kept``."""
    rules = {
        "null_key": col("user_id").isNull() | col("book_id").isNull(),
        "unreadable_rating": col("rating").isNull(),
        "rating_out_of_range": ~cleaning.is_star_rating(),
        "blank_key": ~cleaning.has_review_keys(),
    }
    validated_reviews = cleaning.cast_review_columns(raw_reviews).select(
        "*", _first_failed_rule(rules)
    )
    is_valid = col("broken").isNull()
    counts_per_book = (
        validated_reviews.groupBy("broken", "book_id", when(is_valid, review_key()))
        .count()
        .groupBy("broken", "book_id")
        .agg(F.sum("count").alias("count"), F.count("*").alias("reviews"))
        .join(
            cleaning.deduplicate_books(books).withColumn("listed", lit(True)),
            "book_id",
            "left",
        )
    )
    unique_review_count = col("reviews")
    return _count_outcomes(
        counts_per_book,
        rules,
        duplicate=_sum_if(col("count") - unique_review_count, is_valid),
        no_book=_sum_if(unique_review_count, is_valid & col("listed").isNull()),
        kept=_sum_if(unique_review_count, is_valid & col("listed")),
    )


def _first_failed_rule(rules: dict[str, Column]) -> Column:
    return coalesce(
        *(when(is_violated, name) for name, is_violated in rules.items())
    ).alias("broken")


def _count_outcomes(
    group_counts: DataFrame, rules: dict[str, Column], **extra_counts: Column
) -> DataFrame:
    counts = {
        name: _sum_if(col("count"), col("broken") == name) for name in rules
    } | extra_counts
    totals = group_counts.agg(*(count.alias(name) for name, count in counts.items()))
    return totals.unpivot([], list(counts), "outcome", "row_count")


def find_orphan_reviews(raw_books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count orphan reviews per book. The ``reason`` is 'untitled' if the ID is in ``raw_books``, else 'missing'."""
    review_keys = reviews.filter(cleaning.has_review_keys()).select(
        "book_id", "user_id", review_key().alias("review")
    )
    # Orphans are rare, so anti-join first to reduce the data that needs deduplicating.
    orphan_counts = (
        join_dimension(
            review_keys, cleaning.deduplicate_books(raw_books), "book_id", "left_anti"
        )
        .groupBy("book_id")
        .agg(
            count_distinct("review").alias("review_count"),
            count_distinct("user_id").alias("reviewer_count"),
        )
    )
    raw_book_ids = raw_books.select(
        "book_id", lit("untitled").alias("reason")
    ).distinct()
    return orphan_counts.join(raw_book_ids, "book_id", "left").fillna(
        "missing", "reason"
    )

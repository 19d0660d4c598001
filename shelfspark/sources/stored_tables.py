"""Definitions of the tables that delivery and streaming jobs update incrementally."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, when

from shelfspark.functions.dates import review_instant, utc_month
from shelfspark.operators.deliveries import line_precedence, rating_precedence
from shelfspark.operators.ordering import first_per_key
from shelfspark.sources.table_set import Table

Merge = Callable[[DataFrame], DataFrame]


def _newest_first() -> Column:
    return -col("batch")


def deduplicate_by(
    *key_cols: str, precedence: Callable[[], Column] = _newest_first
) -> Merge:
    """Return a merge function that keeps the lowest-``precedence`` row per key, breaking ties by earliest batch."""
    return lambda rows: first_per_key(
        rows, key_cols, [precedence(), "batch"], rows.drop(*key_cols).columns
    )


def sum_by(key_col: str) -> Merge:
    """Return a merge function that sums the per-batch deltas for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in rows.drop(key_col, "batch").columns
        )
        return rows.groupBy(key_col).agg(*sum_exprs, F.max("batch").alias("batch"))

    return merge


def _get_latest_books(rows: DataFrame) -> DataFrame:
    value_cols = rows.drop("book_id", "first_batch").columns
    return first_per_key(
        rows,
        ["book_id"],
        [_newest_first()],
        value_cols,
        F.min("first_batch").alias("first_batch"),
    )


def _review_month_partition() -> Column:
    """Partition by review month. The date is part of the review key, so duplicates always share a partition."""
    month = utc_month(review_instant("date_added"))
    return when(month.between("1990", "2100"), month).otherwise("undated")


def _profile_id_partition() -> Column:
    """Map profile ID ranges to 1,024 partitions. IDs are sequential, so each batch touches only a few."""
    return pmod(shiftright("profile_id", 20), lit(1024)).cast("string")


_REVIEW_DDL = "user_id string, book_id string, review_text string, date_added string, rating double"
_BOOK_DDL = """book_id string, line_id bigint, title string, average_rating double, ratings_count int,
    text_reviews_count int, publication_year int, description string,
    author_list array<struct<author_id string, role string>>, genres array<string>"""

QUARANTINE = Table(
    "quarantine",
    "file_name string, line_id bigint, reason string, line string",
    deduplicate_by("file_name", "line_id", "line", precedence=lambda: col("reason")),
)
PROCESSED_FILES = Table("done_files", "file_name string")

CATALOGUE = Table("catalogue", f"{_BOOK_DDL}, first_batch bigint", _get_latest_books)
STREAMED_CATALOGUE = Table(
    "catalogue", _BOOK_DDL, deduplicate_by("book_id", precedence=line_precedence)
)

REVIEWS = Table(
    "reviews", f"review_key binary, {_REVIEW_DDL}", section=_review_month_partition
)
UNDATED_REVIEWS = Table("undated_reviews", _REVIEW_DDL)
DISPUTED_RATINGS = Table(
    "disputed_ratings",
    "review_key binary, date_added string, rating double",
    deduplicate_by("review_key"),
    _review_month_partition,
)
CURRENT_RATINGS = Table(
    "current_ratings",
    "user_id string, book_id string, rating double, rated_at timestamp",
    deduplicate_by("user_id", "book_id", precedence=rating_precedence),
)

BOOK_TOTALS = Table(
    "book_totals",
    "book_id string, review_count bigint, rating_sum double, added_count bigint",
    sum_by("book_id"),
)
DAILY_COUNTS = Table("daily_counts", "day date, review_count bigint", sum_by("day"))
MONTHLY_ERROR = Table(
    "monthly_error",
    "month string, rating_count bigint, scored_count bigint, squared_error double",
    sum_by("month"),
)

ANSWERS = Table(
    "answers",
    "request_id bigint, rank int, user_id string, book_id string, predicted_rating double",
)
PROFILE_LISTS = Table(
    "profile_lists",
    """profile_id bigint, picks array<struct<pick_no int, title string, rating double>>,
    books array<struct<rank int, book_id string, score double>>""",
    deduplicate_by("profile_id"),
    _profile_id_partition,
)

"""Validation and change detection for incoming JSON Lines deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    lit,
    struct,
    unix_seconds,
    when,
)

from shelfspark import schemas
from shelfspark.frames import scratch_table
from shelfspark.functions.dates import review_instant
from shelfspark.functions.keys import review_key
from shelfspark.operators import cleaning
from shelfspark.operators.json_records import parse_lines
from shelfspark.operators.ordering import first_per_key
from shelfspark.operators.sieve import bloom_prefilter
from shelfspark.operators.skew import join_dimension

CATALOGUE_COLUMNS = (
    "title",
    *cleaning.BOOK_NUMERIC_COLUMNS,
    "description",
    "author_list",
    "genres",
)


def judge_book_lines(lines: DataFrame, allow_blank_keys: bool = False) -> DataFrame:
    """Parse and validate book lines, setting ``status`` to 'kept' or the rejection reason."""
    rules = {"dropped": col("book_id").isNull() | col("title").isNull()}
    if not allow_blank_keys:
        rules["blank_key"] = ~cleaning.has_book_keys()
    return _apply_validation_rules(
        cleaning.cast_book_columns(parse_lines(lines, schemas.RAW_BOOKS)), rules
    )


def judge_review_lines(lines: DataFrame, allow_blank_keys: bool = False) -> DataFrame:
    """Parse and validate review lines, setting ``status`` to 'kept' or the rejection reason."""
    rules = {
        "missing_key": col("user_id").isNull() | col("book_id").isNull(),
        "bad_rating": ~coalesce(cleaning.is_star_rating(), lit(False)),
    }
    if not allow_blank_keys:
        rules["blank_key"] = ~cleaning.has_review_keys()
    return _apply_validation_rules(
        cleaning.cast_review_columns(parse_lines(lines, schemas.RAW_REVIEWS)), rules
    )


def _apply_validation_rules(records: DataFrame, rules: dict[str, Column]) -> DataFrame:
    status = when(~col("is_object"), "malformed")
    for reason, is_violated in rules.items():
        status = status.when(is_violated, reason)
    validated_lines = records.withColumn("status", status.otherwise("kept")).drop(
        "is_object"
    )
    # The raw line is only needed for quarantined records.
    return validated_lines.withColumn("line", when(~is_valid_line(), col("line")))


def is_valid_line() -> Column:
    """Check whether a line passed validation."""
    return col("status") == "kept"


def kept(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return validated_lines.filter(is_valid_line())


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their source file and rejection ``reason``."""
    return (
        validated_lines.filter(~is_valid_line())
        .select("file_name", "line_id", col("status").alias("reason"), "line")
        .distinct()
    )


def filter_new_ratings(ratings: DataFrame, existing_reviews: DataFrame) -> DataFrame:
    """Return the ``ratings`` whose (user_id, book_id) is not in ``existing_reviews``."""
    ratings = scratch_table(ratings, "zstd")
    join_key = struct("user_id", "book_id").alias("pair")
    existing_keys = (
        bloom_prefilter(existing_reviews, ratings, "user_id", "book_id")
        .select(join_key)
        .distinct()
    )
    return join_dimension(
        ratings.select("*", join_key), existing_keys, "pair", "left_anti"
    ).drop("pair")


def get_latest_book_versions(validated_lines: DataFrame) -> DataFrame:
    """Return the last valid line for each book."""
    return first_per_key(
        kept(validated_lines),
        ["book_id"],
        [line_precedence()],
        ["line_id", *CATALOGUE_COLUMNS],
    )


def line_precedence() -> Column:
    """Return an ascending sort key that orders the latest line first."""
    return bitwise_not("line_id")


def get_first_review_versions(validated_lines: DataFrame) -> DataFrame:
    """Return the first valid line for each ``review_key``."""
    keyed_reviews = kept(validated_lines).withColumn("review_key", review_key())
    return first_per_key(
        keyed_reviews, ["review_key"], ["line_id"], cleaning.REVIEW_COLUMNS
    )


def get_timestamped_ratings(reviews: DataFrame) -> DataFrame:
    """Select ratings from cleaned reviews, with ``rated_at`` from ``date_updated``, falling back to ``date_added``."""
    rated_at = coalesce(
        review_instant("date_updated"), review_instant("date_added")
    ).alias("rated_at")
    return reviews.filter(cleaning.has_review_keys()).select(
        "user_id", "book_id", "rating", rated_at
    )


def get_latest_ratings(timestamped_ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and book. Null timestamps sort last, and ties go to the lowest rating."""
    return first_per_key(
        timestamped_ratings,
        ["user_id", "book_id"],
        [rating_precedence()],
        ["rating", "rated_at"],
    )


def rating_precedence() -> Column:
    """Return an ascending sort key that orders the latest rating first."""
    age = coalesce(-unix_seconds("rated_at"), lit(2**62))
    return struct(age.alias("age"), "rating")

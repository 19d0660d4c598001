"""Read books and reviews from the raw dumps, falling back to the cleaning job's output if there are none."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import cleaning, deliveries
from shelfspark.schemas import RAW_REVIEWS
from shelfspark.sources.json_lines import read_lines
from shelfspark.sources.tables import has_table, read_table, table_path


def _has_only_clean_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return not has_table(spark, data_dir, f"raw_{name}") and has_table(
        spark, data_dir, f"{name}_clean"
    )


def read_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean ``raw_books``, falling back to ``books_clean``."""
    if _has_only_clean_table(spark, data_dir, "books"):
        return read_table(spark, data_dir, "books_clean").select(
            *cleaning.CLEAN_BOOK_COLUMNS
        )
    return cleaning.clean_books(read_table(spark, data_dir, "raw_books"))


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean ``raw_reviews``, falling back to ``reviews_clean``."""
    if _has_only_clean_table(spark, data_dir, "reviews"):
        return read_table(spark, data_dir, "reviews_clean").select(RAW_REVIEWS.names)
    return cleaning.clean_reviews(read_table(spark, data_dir, "raw_reviews"))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read (user_id, book_id, rating) from the cleaned reviews, including duplicates."""
    return cleaning.select_ratings(read_reviews(spark, data_dir))


def read_reviewed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the (user_id, book_id) of every review, including those without a valid rating."""
    key_cols = ["user_id", "book_id"]
    if not _has_only_clean_table(spark, data_dir, "reviews"):
        return read_table(spark, data_dir, "raw_reviews").select(key_cols)
    pairs = read_table(spark, data_dir, "reviews_clean").select(key_cols)
    if has_table(spark, data_dir, "reviews_quarantine"):
        return pairs.union(
            read_table(spark, data_dir, "reviews_quarantine").select(key_cols)
        )
    return pairs


def read_later_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ratings from the ``review_lines`` delivery for user-book pairs with no prior review, including duplicates.

    They are unseen by any model or recommendations built from the existing reviews, so they form a leak-free test set.
    """
    validated_lines = deliveries.judge_review_lines(
        read_lines(spark, data_dir, "review_lines")
    )
    return deliveries.filter_new_ratings(
        cleaning.select_ratings(deliveries.kept(validated_lines)),
        read_reviewed_pairs(spark, data_dir),
    )


def review_paths(data_dir: str) -> list[str]:
    """Return the table paths that reviews may be read from."""
    return [table_path(data_dir, name) for name in ("reviews_clean", "raw_reviews")]

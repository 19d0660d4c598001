"""Review and user activity analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.frames import checkpoint
from shelfspark.operators import analytics, lengths, sketches
from shelfspark.operators.cleaning import deduplicate_reviews
from shelfspark.sources.inputs import read_books, read_ratings, read_reviews

PERCENTILES = (25, 50, 75, 90, 99)


def _load_length_counts(spark: SparkSession, data_dir: str, *key: str) -> DataFrame:
    books = read_books(spark, data_dir)
    reviews = read_reviews(spark, data_dir)
    return lengths.count_by_length(lengths.measured_reviews(books, reviews), *key)


def review_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews of catalogue books with normalized whitespace, a word count and a Short/Medium/Long category."""
    return lengths.review_lengths(
        read_books(spark, data_dir), read_reviews(spark, data_dir)
    )


def review_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min, max and standard deviation of word counts for reviews of catalogue books."""
    return lengths.summarize_lengths(_load_length_counts(spark, data_dir))


def review_length_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Short, Medium and Long reviews of catalogue books."""
    return lengths.count_by_length_category(_load_length_counts(spark, data_dir))


def review_length_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 30
) -> DataFrame:
    """Compute a length histogram with equal-width bins over all reviews of catalogue books."""
    return lengths.compute_length_histogram(
        checkpoint(_load_length_counts(spark, data_dir)), bins
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles and upper percentiles of review length per rating."""
    return lengths.compute_length_percentiles(
        _load_length_counts(spark, data_dir, "rating"), "rating", PERCENTILES
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of reviews per rating."""
    return analytics.rating_distribution(
        deduplicate_reviews(read_reviews(spark, data_dir))
    )


def monthly_review_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review count, active users, new users and mean rating per month."""
    return analytics.monthly_review_activity(read_reviews(spark, data_dir))


def most_active_users(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the top users by review count."""
    return analytics.most_active_users(
        deduplicate_reviews(read_reviews(spark, data_dir), "user_id"), count
    )


def user_activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of reviews per user, from one-time reviewers to the most active."""
    return analytics.user_activity_distribution(
        deduplicate_reviews(read_reviews(spark, data_dir), "user_id")
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find the books and users that account for at least ``share`` of all ratings, with estimated counts."""
    return sketches.find_heavy_hitters(read_ratings(spark, data_dir), share)

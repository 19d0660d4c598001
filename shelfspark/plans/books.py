"""Book and author analytics. Reviews are deduplicated and restricted to books in the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.frames import checkpoint
from shelfspark.operators import analytics, sketches
from shelfspark.operators.analytics import RATEABILITY_INPUTS
from shelfspark.operators.cleaning import deduplicate_books, deduplicate_reviews
from shelfspark.sources.inputs import read_books, read_ratings, read_reviews

_LISTING_COLUMNS = (
    "title",
    "authors",
    "publication_year",
    "average_rating",
    "ratings_count",
)


def _load_reviewed_books(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    unique_reviews = deduplicate_reviews(read_reviews(spark, data_dir), "book_id")
    return analytics.get_reviewed_books(
        deduplicate_books(read_books(spark, data_dir), *columns), unique_reviews
    )


def joined_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to its book's catalogue details, producing the base table for further analysis."""
    return analytics.joined_reviews(
        read_books(spark, data_dir), read_reviews(spark, data_dir)
    )


def most_reviewed_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewed book's details, review count and mean rating, sorted by review count descending."""
    return analytics.most_reviewed_books(
        _load_reviewed_books(spark, data_dir, *_LISTING_COLUMNS)
    )


def top_reviewed_books(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the top books by review count."""
    return analytics.top_reviewed_books(
        _load_reviewed_books(spark, data_dir, *_LISTING_COLUMNS), count
    )


def review_count_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewed book's review count and mean rating, for comparing popularity with ratings."""
    return analytics.review_count_vs_rating(
        _load_reviewed_books(spark, data_dir, "title")
    )


def popularity_scatter_series(
    spark: SparkSession, data_dir: str, *, points: int = 1000
) -> DataFrame:
    """Return scatter plot data of review count against mean rating for the most reviewed books."""
    return analytics.popularity_scatter_series(
        _load_reviewed_books(spark, data_dir), points
    )


def popularity_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations between books' review counts and ratings."""
    return analytics.popularity_rating_correlation(
        _load_reviewed_books(spark, data_dir)
    )


def publication_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review counts and ratings by publication year."""
    return analytics.publication_year_trends(
        _load_reviewed_books(spark, data_dir, "publication_year")
    )


def books_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalogue books per publication year, including books with no reviews."""
    return analytics.books_by_year(read_books(spark, data_dir))


def rateability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each reviewed book is to attract ratings, based on its rating and normalised popularity."""
    scores = analytics.rateability_scores(
        checkpoint(_load_reviewed_books(spark, data_dir, *RATEABILITY_INPUTS))
    )
    normalized_cols = [f"norm_{name}" for name in analytics.COUNT_WEIGHTS]
    return scores.select(
        "book_id",
        *RATEABILITY_INPUTS,
        "review_count",
        *normalized_cols,
        "weighted_rateability_score",
    )


def top_rateable_books(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the books most likely to attract ratings."""
    reviewed_books = checkpoint(
        _load_reviewed_books(spark, data_dir, "title", *RATEABILITY_INPUTS)
    )
    return analytics.top_rateable_books(reviewed_books, count)


def top_books_per_genre(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the most reviewed books in each genre."""
    return analytics.top_books_per_genre(
        _load_reviewed_books(spark, data_dir, "title", "genres"), count
    )


def author_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's book count, review count, distinct reader count and mean rating."""
    return analytics.author_review_stats(
        read_books(spark, data_dir), read_reviews(spark, data_dir)
    )


def approx_distinct_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct reader count per publication year and across all years."""
    return sketches.estimate_readers_per_year(
        read_books(spark, data_dir), read_ratings(spark, data_dir)
    )

"""Recommendations for known users, ranking metrics, and book and author similarity from the saved model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfspark.operators import recommending
from shelfspark.operators.hybrid import Blend, HybridWeights
from shelfspark.operators.recommending import LIST_LENGTH
from shelfspark.operators.topics import TopicSettings
from shelfspark.sources.inputs import (
    read_books,
    read_ratings,
    read_reviewed_pairs,
    read_reviews,
)
from shelfspark.sources.model_store import load_book_factors, load_model
from shelfspark.sources.tables import read_table


def stored_recommendations(
    spark: SparkSession, data_dir: str, *, user_index: int = 0
) -> DataFrame:
    """Read one user's ``recommend_job`` output. The table is sorted by user, so the scan skips most of it."""
    recommendations = read_table(spark, data_dir, "final_recommendations")
    return recommendations.filter(col("user_index") == user_index).orderBy("rank")


def recommend_for_selected_users(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    count: int = LIST_LENGTH,
) -> DataFrame:
    """Return the top recommendations, with book details, for the users in ``user_requests``."""
    model = load_model(spark, model_dir or data_dir)
    filtered_model = replace(
        model,
        users=recommending.filter_requested_users(
            model.users, read_table(spark, data_dir, "user_requests")
        ),
    )
    recommendations = recommending.recommend_with_book_details(
        filtered_model, read_books(spark, data_dir), count
    )
    return recommendations.drop("user_index", "book_index")


def approx_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    count: int = LIST_LENGTH,
    slack: float = 0.03,
) -> DataFrame:
    """Return approximate top-k books for every known user, for catalogues where exact search is too expensive.

    For each user and rank, the prediction is at most a fraction ``slack`` below the exact result. The pruning
    bounds are conservative, so nearly all recommendations match the exact ones at the default tolerance.
    """
    return recommending.approx_best_books(
        load_model(spark, model_dir or data_dir), count, slack
    )


def hybrid_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    count: int = LIST_LENGTH,
    weights: HybridWeights = HybridWeights(),
    settings: TopicSettings = TopicSettings(),
) -> DataFrame:
    """Recommend books that each user hasn't reviewed by blending model, description and popularity scores.

    Unlike the model alone, this covers cold-start users and books that were added after training.
    """
    model = load_model(spark, model_dir or data_dir)
    recommender = Blend(
        read_books(spark, data_dir), read_reviews(spark, data_dir), model, settings
    )
    return recommender.lists(
        recommender.readers, read_reviewed_pairs(spark, data_dir), count, weights
    )


def recommendation_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    count: int = LIST_LENGTH,
) -> DataFrame:
    """Measure popularity bias by comparing how many users each book is recommended to with its rating count."""
    return recommending.compute_exposure(
        load_model(spark, model_dir or data_dir), read_ratings(spark, data_dir), count
    )


def ranking_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    count: int = LIST_LENGTH,
) -> DataFrame:
    """Compute ranking metrics for the model's recommendations, treating books rated 4 or higher as relevant."""
    model = load_model(spark, model_dir or data_dir)
    return recommending.compute_ranking_metrics(
        model, read_ratings(spark, data_dir), count
    )


def similar_books(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    count: int = LIST_LENGTH,
) -> DataFrame:
    """Find each book's nearest neighbours by cosine similarity of their factor vectors."""
    book_factors = load_book_factors(spark, model_dir or data_dir)
    return recommending.find_nearest_neighbours(
        book_factors, "book_index", "book_id", count
    )


def similar_authors(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    count: int = LIST_LENGTH,
) -> DataFrame:
    """Find each author's nearest neighbours by cosine similarity of their mean book vectors."""
    book_factors = load_book_factors(spark, model_dir or data_dir)
    author_vectors = recommending.build_author_vectors(
        book_factors, read_books(spark, data_dir)
    )
    return recommending.find_nearest_neighbours(
        author_vectors, "author_id", "author_id", count
    )

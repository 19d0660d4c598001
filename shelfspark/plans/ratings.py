"""Sampling, splitting, indexing and scoring of ratings for the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfspark.operators import als, factors, indexing, sampling
from shelfspark.operators.als import AlsSettings
from shelfspark.operators.sampling import SEED, TEST_FRACTION
from shelfspark.sources.inputs import read_ratings
from shelfspark.sources.model_store import load_model


def sample_ratings(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Return a reproducible sample of the ratings for cheap training runs."""
    ratings = sampling.with_tickets(read_ratings(spark, data_dir))
    return ratings.filter(sampling.in_sample(fraction, seed)).drop("ticket")


def split_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split the ratings into 'train' and 'test', keeping all ratings of a user-book pair in the same split.

    This matches ``train_job`` when it splits by 'pair'. Otherwise, the two differ only for duplicate rows.
    """
    return sampling.held_out(
        read_ratings(spark, data_dir), seed, "pair", test_fraction
    ).drop("ticket")


def apply_served_indexes(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Index the ratings with the saved model's ID mappings, dropping those with an unknown user or book."""
    model = load_model(spark, model_dir or data_dir)
    return indexing.to_rating_triples(
        indexing.apply_id_mappings(
            read_ratings(spark, data_dir), model.users, model.books
        )
    )


def score_ratings(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return the ratings that the saved model can score, with their predictions."""
    return factors.predict(
        read_ratings(spark, data_dir), load_model(spark, model_dir or data_dir)
    )


def als_holdout_predictions(
    spark: SparkSession, data_dir: str, *, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Fit ALS on the training split and return all ratings, with predictions for the 20% holdout."""
    matrix = als.rating_matrix(
        sampling.held_out(read_ratings(spark, data_dir), settings.seed).drop("ticket")
    )
    model = als.fit(matrix.filter(col("split") == "train"), settings)
    return factors.predict_held_out(
        matrix.by_id.select("user_id", "book_id", "rating", "split"), model
    )

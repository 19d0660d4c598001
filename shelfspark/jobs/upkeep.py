"""Evaluate and update a saved model using ratings received since it was trained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from shelfspark.errors import InputError
from shelfspark.frames import scratch_table
from shelfspark.operators import factors, indexing, least_squares
from shelfspark.operators.als import AlsSettings
from shelfspark.operators.factors import FactorModel
from shelfspark.operators.rating_blocks import RatingBlocks
from shelfspark.operators.skew import join_dimension
from shelfspark.schemas import FACTORS
from shelfspark.sources.inputs import read_ratings, review_paths
from shelfspark.sources.model_store import (
    load_book_factors,
    load_model,
    model_paths,
    save_model,
)
from shelfspark.sources.tables import read_table, table_path, write_table
from shelfspark.storage import AtomicMarker, fingerprint, resolve_output_folder


def served_model_rmse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Write the saved model's coverage and error on current ratings, overall and per rating, to ``served_metrics``."""
    model = load_model(spark, model_dir or input_dir)
    predictions = factors.predict(
        read_ratings(spark, input_dir), model, keep_unknown=True
    )
    return write_table(
        factors.compute_error_by_rating(predictions),
        resolve_output_folder(spark, output_dir),
        "served_metrics",
    )


def fold_in_users(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    regularisation: float = AlsSettings.regularisation,
) -> DataFrame:
    """Compute factors for users who joined after training and write them to ``new_user_factors``.

    Book factors are held fixed, so this takes one pass over the ratings instead of a full training run.
    """
    model = load_model(spark, model_dir or input_dir)
    user_factors = least_squares.fold_in_users(
        read_ratings(spark, input_dir), model, regularisation
    )
    return write_table(
        user_factors, resolve_output_folder(spark, output_dir), "new_user_factors"
    )


def als_warm_start(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    iterations: int = AlsSettings.iterations,
    regularisation: float = AlsSettings.regularisation,
) -> DataFrame:
    """Warm-start ALS from the saved book factors, train on current ratings and return the loss per iteration.

    Book factors are checkpointed every iteration, so a rerun on the same inputs resumes after the last completed one.
    The final factors are saved in the ``model`` subdirectory. Books keep their index; unrated ones keep their factors.
    """
    if iterations < 1:
        raise InputError("At least one iteration is needed.")
    output_dir = resolve_output_folder(spark, output_dir)
    model_dir = model_dir or input_dir
    served_books = load_book_factors(spark, model_dir)
    input_paths = [*review_paths(input_dir), *model_paths(spark, model_dir)]
    work_dir = f"{output_dir}/iterations/{fingerprint(spark, input_paths, regularisation, 'numbered ids')}"
    progress = AtomicMarker(spark, f"{work_dir}/_finished")

    initial_factors = factors.filter_trained(served_books).select("book_id", "features")
    if progress.read() is None:
        training_ratings = join_dimension(
            read_ratings(spark, input_dir),
            initial_factors.select("book_id"),
            "book_id",
            "left_semi",
        )
        _write_indexed_ratings(scratch_table(training_ratings), work_dir)
        progress.write(0)
    blocks = RatingBlocks(read_table(spark, work_dir, "ratings"))
    last_completed = int(progress.read())
    user_ids, book_ids = (
        read_table(spark, work_dir, f"{kind}_ids") for kind in indexing.ENTITY_TYPES
    )

    def get_book_factors(iteration: int) -> DataFrame:
        if iteration:
            return read_table(spark, work_dir, f"books-{iteration}")
        indexed_factors = initial_factors.join(book_ids, "book_id").select(
            col("book_index").alias("book_id"), "features"
        )
        return blocks.addressed(indexed_factors, "book_id")

    # User factors derive from the previous book factors, so recompute them even if the last iteration is checkpointed.
    for iteration in range(min(last_completed + 1, iterations), iterations + 1):
        with least_squares.best_vectors(
            blocks, get_book_factors(iteration - 1), "user_id", regularisation
        ) as user_factors:
            if iteration > last_completed:
                with least_squares.best_vectors(
                    blocks, user_factors, "book_id", regularisation
                ) as book_factors:
                    write_table(
                        book_factors.withColumn("iteration", lit(iteration)),
                        work_dir,
                        f"books-{iteration}",
                    )
                progress.write(iteration)
            if iteration == iterations:
                final_factors = _join_factors_to_ids(
                    user_ids, user_factors, "user"
                ), _join_factors_to_ids(book_ids, get_book_factors(iteration), "book")
                save_model(
                    _build_retrained_model(served_books, *final_factors),
                    f"{output_dir}/model",
                )

    history = spark.read.parquet(
        *(table_path(work_dir, f"books-{i}") for i in range(1, iterations + 1))
    )
    return least_squares.loss_per(history, "iteration")


def _write_indexed_ratings(ratings: DataFrame, work_dir: str) -> None:
    """Write the user and book ID mappings, and the ratings with IDs replaced by their indices."""
    mappings = zip(indexing.ENTITY_TYPES, indexing.build_id_mappings(ratings))
    saved_mappings = (
        write_table(mapping, work_dir, f"{kind}_ids") for kind, mapping in mappings
    )
    indexed_ratings = indexing.apply_id_mappings(ratings, *saved_mappings).select(
        "user_index", "book_index", "rating"
    )
    write_table(
        indexed_ratings.toDF("user_id", "book_id", "rating"), work_dir, "ratings"
    )


def _join_factors_to_ids(
    id_mapping: DataFrame, fitted_factors: DataFrame, kind: str
) -> DataFrame:
    vectors = fitted_factors.select(
        col(f"{kind}_id").alias(f"{kind}_index"), col("features").cast(FACTORS)
    )
    return id_mapping.join(vectors, f"{kind}_index").select(
        *id_mapping.columns, "features"
    )


def _build_retrained_model(
    served_books: DataFrame, users: DataFrame, books: DataFrame
) -> FactorModel:
    refitted = served_books.join(
        books.select("book_id", col("features").alias("refitted")), "book_id", "left"
    )
    return FactorModel(
        users,
        refitted.select(
            "book_index", "book_id", coalesce("refitted", "features").alias("features")
        ),
        factors.get_rank(served_books),
    )

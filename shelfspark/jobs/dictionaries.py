"""Jobs that build id-to-index mappings and indexed ratings without a training run."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfspark.frames import union_with_label
from shelfspark.operators import indexing
from shelfspark.operators.indexing import ENTITY_TYPES
from shelfspark.session import run_together
from shelfspark.sources.inputs import read_books, read_ratings
from shelfspark.sources.model_store import load_model, save_model
from shelfspark.sources.tables import write_table, write_tables
from shelfspark.storage import resolve_output_folder


def user_index(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign zero-based indexes to users, most active first, and write the mapping to ``user_index``."""
    mapping = indexing.id_dictionary(read_ratings(spark, input_dir), "user")
    return write_table(mapping, resolve_output_folder(spark, output_dir), "user_index")


def book_index_map(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the rated books, and write the mapping to ``book_index`` and, with book details, to ``book_index_map``."""
    mapping = indexing.id_dictionary(read_ratings(spark, input_dir), "book")
    enriched = indexing.with_book_details(mapping, read_books(spark, input_dir))
    tables = write_tables(
        {"book_index": mapping, "book_index_map": enriched},
        resolve_output_folder(spark, output_dir),
    )
    return tables["book_index_map"]


def indexed_ratings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every rating with its user and book indexes to ``indexed_ratings``."""
    ratings = read_ratings(spark, input_dir)
    indexed = indexing.apply_id_mappings(ratings, *indexing.build_id_mappings(ratings))
    return write_table(
        indexing.to_rating_triples(indexed),
        resolve_output_folder(spark, output_dir),
        "indexed_ratings",
    )


def extend_id_indexes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Add new users and books to the saved id mappings, preserving existing indexes.

    The updated model is saved in the ``model`` subfolder. New ids have no factor vectors yet.
    """
    model = load_model(spark, model_dir or input_dir)
    ratings = read_ratings(spark, input_dir)
    entity_factors = zip(ENTITY_TYPES, (model.users, model.books))
    tasks = [
        partial(indexing.extend_dictionary, factors, ratings, entity)
        for entity, factors in entity_factors
    ]
    users, books = run_together(spark, tasks)
    saved = save_model(
        replace(model, users=users, books=books),
        f"{resolve_output_folder(spark, output_dir)}/model",
    )
    mappings = {
        entity: factors.select(
            col(f"{entity}_id").alias("id"),
            col(f"{entity}_index").alias("id_index"),
            "is_new",
        )
        for entity, factors in zip(ENTITY_TYPES, (saved.users, saved.books))
    }
    return union_with_label("kind", mappings)

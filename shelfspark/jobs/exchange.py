"""Import and export jobs for exchanging CSV files and models with external systems."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfspark.frames import union_with_label, scratch_table
from shelfspark.operators import cleaning
from shelfspark.operators.cleaning import REVIEW_COLUMNS
from shelfspark.operators.factors import FactorModel, get_rank, filter_trained
from shelfspark.operators.indexing import with_book_details
from shelfspark.session import run_together
from shelfspark.sources import mllib_files
from shelfspark.sources.csv_files import (
    write_and_reload_csv,
    parse_csv_archive,
    read_csv,
)
from shelfspark.sources.inputs import read_books, read_reviews
from shelfspark.sources.model_store import load_book_factors, save_model
from shelfspark.sources.tables import read_table, write_table
from shelfspark.storage import exists, resolve_output_folder


def import_review_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load exported review CSV files into ``imported_reviews``, skipping unrelated files and malformed records.

    Files are read from the ``review_csv_files`` subfolder, or from the archive table of the same name. A valid
    record has five fields, both ids and a numeric rating.
    """
    name = "review_csv_files"
    if exists(spark, f"{input_dir}/{name}"):
        records = read_csv(spark, f"{input_dir}/{name}", REVIEW_COLUMNS)
    else:
        records = parse_csv_archive(read_table(spark, input_dir, name), REVIEW_COLUMNS)
    reviews = cleaning.cast_review_columns(records).filter(
        cleaning.has_review_keys() & col("rating").isNotNull()
    )
    return write_table(
        reviews, resolve_output_folder(spark, output_dir), "imported_reviews"
    )


def export_reviews_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the clean reviews to the ``reviews_csv`` folder and return the reloaded data.

    Text round-trips unchanged, including line breaks, except that CSV can't distinguish empty strings from null.
    """
    reviews = read_reviews(spark, input_dir).select(*REVIEW_COLUMNS)
    return write_and_reload_csv(
        reviews, f"{resolve_output_folder(spark, output_dir)}/reviews_csv"
    )


def export_books_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the clean books to the ``books_csv`` folder and return the reloaded data.

    Numbers and text round-trip unchanged, including line breaks, except that CSV can't distinguish empty strings
    from null.
    """
    books = read_books(spark, input_dir).drop("author_list", "genres", "raw_figures")
    return write_and_reload_csv(
        books, f"{resolve_output_folder(spark, output_dir)}/books_csv"
    )


def export_book_factors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the model's book factors losslessly as text to ``book_factors_csv`` and return the reloaded data."""
    return _export_book_factors(
        load_book_factors(spark, input_dir), resolve_output_folder(spark, output_dir)
    )


def export_served_index_map(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Export the model's book index mapping, with book details, to ``book_index_map_csv`` alongside its factors.

    The model is loaded once, so the two exports are consistent. Returns the reloaded mapping, with ``has_features``
    flagging the books found in the reloaded factors.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    served_books = load_book_factors(spark, model_dir or input_dir)
    enriched = with_book_details(
        served_books.select("book_id", "book_index"), read_books(spark, input_dir)
    )
    index_map = write_and_reload_csv(enriched, f"{output_dir}/book_index_map_csv")
    feature_flags = _export_book_factors(served_books, output_dir).select(
        "book_index", lit(True).alias("has_features")
    )
    joined = index_map.join(feature_flags, "book_index", "left").fillna(
        False, "has_features"
    )
    return joined.select(*index_map.columns, "has_features")


def import_mllib_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import ALS models saved with MLlib, so that they can be served without retraining.

    Each subfolder of the input, or of its ``saved_model_files`` archive, is a model with ``als_model``,
    ``user_indexer_model`` and ``book_indexer_model``. Each model keeps its original indexes and is saved to
    ``imported_models/NAME``, which can be passed as ``model_dir``. Returns all ids and factors as reloaded.
    """
    files = mllib_files.read_model_files(spark, input_dir)
    names, output_dir = mllib_files.list_model_names(files), resolve_output_folder(
        spark, output_dir
    )
    entries = scratch_table(mllib_files.parse_model_entries(files))

    def import_model(name: str) -> DataFrame:
        def get_factors(entity: str) -> DataFrame:
            entity_rows = entries.filter(
                (col("model") == name) & (col("kind") == entity)
            )
            return entity_rows.select("id_index", "id", "features").toDF(
                f"{entity}_index", f"{entity}_id", "features"
            )

        model = FactorModel(
            get_factors("user"), get_factors("book"), get_rank(get_factors("book"))
        )
        saved = save_model(model, f"{output_dir}/imported_models/{name}")
        factors = {
            "user": saved.users.toDF(*entries.columns[2:]),
            "book": saved.books.toDF(*entries.columns[2:]),
        }
        return union_with_label("kind", factors)

    models = dict(
        zip(names, run_together(spark, [partial(import_model, name) for name in names]))
    )
    return union_with_label("model", models) if models else entries


def _export_book_factors(served_books: DataFrame, output_dir: str) -> DataFrame:
    return write_and_reload_csv(
        filter_trained(served_books).select("book_index", "features"),
        f"{output_dir}/book_factors_csv",
    )

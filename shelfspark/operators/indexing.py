"""Mappings from user and book IDs to the contiguous integer indices used by the model.

``kind`` is 'user' or 'book' and determines the column names ``<kind>_id`` and ``<kind>_index``. Mappings are
DataFrames indexed with a distributed sort, so they don't need to fit in a single machine's memory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from shelfspark.operators.cleaning import deduplicate_books
from shelfspark.operators.ordering import with_row_number
from shelfspark.operators.skew import HotKeys, join_dimension
from shelfspark.session import run_together

ENTITY_TYPES = ("user", "book")
# Book columns included in recommendation output.
BOOK_DETAIL_COLUMNS = ("title", "average_rating", "ratings_count", "publication_year")


def count_ratings(ratings: DataFrame, kind: str) -> DataFrame:
    """Compute the ``rating_count`` for each ID."""
    return ratings.groupBy(f"{kind}_id").agg(count("*").alias("rating_count"))


def index_by_frequency(
    rating_counts: DataFrame, kind: str, start: int = 0
) -> DataFrame:
    """Assign consecutive indices from ``start``, ordered by descending ``rating_count`` and then by ID."""
    indexed = with_row_number(
        rating_counts, [desc("rating_count"), f"{kind}_id"], f"{kind}_index", start
    )
    return indexed.select(
        f"{kind}_id", f"{kind}_index", *rating_counts.drop(f"{kind}_id").columns
    )


def id_dictionary(ratings: DataFrame, kind: str) -> DataFrame:
    """Map the IDs in ``ratings`` to zero-based indices, most frequent first."""
    return index_by_frequency(count_ratings(ratings, kind), kind)


def build_id_mappings(ratings: DataFrame) -> list[DataFrame]:
    """Build the user and book ID mappings."""
    return run_together(
        ratings.sparkSession,
        [partial(id_dictionary, ratings, kind) for kind in ENTITY_TYPES],
    )


def extend_dictionary(stored: DataFrame, ratings: DataFrame, kind: str) -> DataFrame:
    """Append unseen IDs from ``ratings`` to ``stored``, indexed after its maximum index and flagged ``is_new``."""
    max_index = stored.agg(F.max(f"{kind}_index")).first()[0]
    new_id_counts = count_ratings(ratings, kind).join(
        stored.select(f"{kind}_id"), f"{kind}_id", "left_anti"
    )
    new_entries = index_by_frequency(
        new_id_counts, kind, 0 if max_index is None else max_index + 1
    ).drop("rating_count")
    return stored.withColumn("is_new", lit(False)).unionByName(
        new_entries.withColumn("is_new", lit(True)), allowMissingColumns=True
    )


def apply_id_mappings(
    ratings: DataFrame,
    user_mapping: DataFrame,
    book_mapping: DataFrame,
    keep_ids: bool = True,
) -> DataFrame:
    """Add ``user_index`` and ``book_index`` to ratings, dropping rows with an unmapped user or book ID.

    If ``keep_ids`` is false, each ID column is dropped right after its join to keep it out of later shuffles.
    """
    indexed_ratings = ratings
    hot_keys = HotKeys(ratings, "user_id", "book_id")
    for kind, mapping in zip(ENTITY_TYPES, (user_mapping, book_mapping)):
        index_lookup = mapping.select(f"{kind}_id", f"{kind}_index")
        indexed_ratings = join_dimension(
            indexed_ratings, index_lookup, f"{kind}_id", hot=hot_keys
        )
        if not keep_ids:
            indexed_ratings = indexed_ratings.drop(f"{kind}_id")
    return indexed_ratings


def to_rating_triples(indexed_ratings: DataFrame) -> DataFrame:
    """Convert indexed ratings to their storage schema."""
    return indexed_ratings.select(
        "user_id", "book_id", "user_index", "book_index", col("rating").cast("float")
    )


def with_book_details(df: DataFrame, books: DataFrame) -> DataFrame:
    """Left join book details to ``df``, which has one row per book. Books not in the catalogue get nulls."""
    return df.join(deduplicate_books(books, *BOOK_DETAIL_COLUMNS), "book_id", "left")

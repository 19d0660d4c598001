"""Title matching, profile vectors and recommendations for the titles that new readers pick on the form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from shelfspark.frames import scratch_table
from shelfspark.operators import content, profiles, spelling, title_search
from shelfspark.operators.cleaning import deduplicate_books
from shelfspark.operators.content import ContentSettings
from shelfspark.operators.factors import get_rank
from shelfspark.operators.recommending import LIST_LENGTH
from shelfspark.operators.skew import HotKeys
from shelfspark.sources.inputs import read_books
from shelfspark.sources.model_store import load_book_factors
from shelfspark.sources.tables import read_table


def _load_resolved_picks(
    spark: SparkSession, data_dir: str, served_books: DataFrame
) -> DataFrame:
    titles = scratch_table(
        profiles.build_title_lookup(
            served_books, read_books(spark, data_dir), "features"
        )
    )
    picks = read_table(spark, data_dir, "reader_profiles")
    return profiles.resolve_picks(
        profiles.get_accepted_picks(picks), titles, HotKeys(picks, "title")
    )


def title_catalog(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return the sorted titles available on the form, each with the book it maps to."""
    return profiles.build_title_catalog(
        load_book_factors(spark, model_dir or data_dir), read_books(spark, data_dir)
    )


def search_titles(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    count: int = LIST_LENGTH,
) -> DataFrame:
    """Return the first matching available titles and the total match count for each entry in the form's title field.

    Every query word must be a prefix of a title word, in any case or order: 'sea OLD' finds 'The Old Man and the Sea'.
    """
    titles = profiles.build_title_lookup(
        load_book_factors(spark, model_dir or data_dir), read_books(spark, data_dir)
    )
    return title_search.search_titles(
        read_table(spark, data_dir, "typed_titles"), titles, count
    )


def resolve_profiles(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return the accepted picks whose title is in the model, each resolved to that title's lowest-indexed book."""
    resolved_picks = _load_resolved_picks(
        spark, data_dir, load_book_factors(spark, model_dir or data_dir)
    )
    has_features = col("features").isNotNull().alias("has_features")
    return resolved_picks.select(
        *profiles.PICK_COLUMNS, "book_id", "book_index", has_features
    )


def suggest_titles(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return the unmatched picked titles, each with a suggested title within one edit, if any.

    Recommendations ignore these picks, so this shows what the form should correct. ``reason`` is 'misspelt',
    'not_in_model' (in the catalogue but not in the model) or 'unknown'.
    """
    books = read_books(spark, data_dir)
    titles = profiles.build_title_lookup(
        load_book_factors(spark, model_dir or data_dir), books
    )
    picks = profiles.get_accepted_picks(read_table(spark, data_dir, "reader_profiles"))
    return spelling.suggest_titles(
        picks, scratch_table(titles), deduplicate_books(books, "title")
    )


def profile_vectors(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return each new reader's profile vector (the rating-weighted mean of their book vectors), one row per element."""
    served_books = load_book_factors(spark, model_dir or data_dir)
    vectors = profiles.build_profile_vectors(
        _load_resolved_picks(spark, data_dir, served_books), get_rank(served_books)
    )
    return vectors.select(
        "profile_id",
        posexplode("vector").alias("position", "value"),
        "weight_sum",
        "book_count",
    )


def content_based_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = LIST_LENGTH,
    settings: ContentSettings = ContentSettings(),
) -> DataFrame:
    """Recommend works similar to each new reader's highly rated picks and dissimilar to their other picks.

    Similarity uses description, genres and authors. No reviews or model are needed, so cold-start books are included.
    """
    accepted_picks = profiles.get_accepted_picks(
        read_table(spark, data_dir, "reader_profiles")
    )
    book_features = content.describe_books(read_books(spark, data_dir), settings)
    return content.content_recommendations(
        accepted_picks, book_features, count, settings
    )

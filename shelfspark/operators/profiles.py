"""Cold-start profiles for new readers, built from the few titles they picked and rated on a form.

Picks are limited to five per profile before any step collects them, so an oversized submission can't cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, greatest, lit, when

from shelfspark.functions.vectors import divide_vector, vector_sum
from shelfspark.operators.cleaning import MAX_RATING, MIN_RATING, deduplicate_books
from shelfspark.operators.ordering import (
    first_per_key,
    with_row_number,
    top_rows_per_key,
)
from shelfspark.operators.skew import HotKeys, join_dimension

MAX_PICKS = 5
NEW_READER_LIST_LENGTH = 5
PICK_COLUMNS = ("profile_id", "pick_no", "title", "rating")

_VALID_FORM_RATINGS = [
    half_stars / 2 for half_stars in range(2 * MIN_RATING, 2 * MAX_RATING + 1)
]


def _has_valid_form_rating() -> Column:
    return col("rating").isin(_VALID_FORM_RATINGS)


def _deduplicate_valid_picks(picks: DataFrame) -> DataFrame:
    valid = picks.filter(col("title").isNotNull() & _has_valid_form_rating())
    return first_per_key(
        valid, ["profile_id", "title"], ["pick_no"], ["pick_no", "rating"]
    )


def get_accepted_picks(picks: DataFrame) -> DataFrame:
    """Return each profile's first five distinct titles with a valid rating (in range, in half-star increments)."""
    return top_rows_per_key(
        _deduplicate_valid_picks(picks), ["profile_id"], ["pick_no"], MAX_PICKS
    ).select(*PICK_COLUMNS)


def validate_picks(picks: DataFrame) -> DataFrame:
    """Return each distinct pick with its ``status``: 'accepted', or the first validation rule it fails."""
    submitted, deduplicated, accepted = (
        df.select(*PICK_COLUMNS, lit(step).alias("reached"))
        for step, df in enumerate(
            (picks, _deduplicate_valid_picks(picks), get_accepted_picks(picks))
        )
    )
    last_step = (
        submitted.union(deduplicated)
        .union(accepted)
        .groupBy(*PICK_COLUMNS)
        .agg(F.max("reached").alias("reached"))
    )
    status = (
        when(col("reached") == 2, "accepted")
        .when(col("reached") == 1, "over_limit")
        .when(col("title").isNull(), "no_title")
        .when(_has_valid_form_rating(), "repeated_title")
        .otherwise("bad_rating")
    )
    return last_step.select(*PICK_COLUMNS, status.alias("status"))


def build_title_lookup(
    served_books: DataFrame, books: DataFrame, *columns: str
) -> DataFrame:
    """Map each catalogue title in the model to its ``edition_count`` and its lowest-indexed edition's ``columns``."""
    books_with_titles = served_books.join(deduplicate_books(books, "title"), "book_id")
    edition_count = count("*").alias("edition_count")
    return first_per_key(
        books_with_titles,
        ["title"],
        ["book_index"],
        ["book_index", "book_id", *columns],
        edition_count,
    )


def build_title_catalog(served_books: DataFrame, books: DataFrame) -> DataFrame:
    """Return the titles a new reader can pick from, with their ``position`` in alphabetical order."""
    titles = with_row_number(
        build_title_lookup(served_books, books), ["title"], "position", start=1
    )
    return titles.select("title", "position", "book_index", "book_id", "edition_count")


def resolve_picks(
    accepted: DataFrame, title_lookup: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Join accepted picks to their books using the output of ``build_title_lookup``, dropping unmatched titles."""
    return join_dimension(
        accepted, title_lookup.drop("edition_count"), "title", hot=hot
    )


def build_profile_vectors(resolved: DataFrame, rank: int) -> DataFrame:
    """Compute each profile's ``vector`` as the rating-weighted mean of its picks' features.

    All picked books are listed in ``excluded``. A profile is dropped if none of its picks has features.
    """
    weight = when(col("features").isNotNull(), col("rating"))
    sums = resolved.groupBy("profile_id").agg(
        vector_sum("features", rank, weight="rating").alias("total"),
        F.sum(weight).alias("weight_sum"),
        count(weight).cast("int").alias("book_count"),
        collect_list("book_index").alias("excluded"),
    )
    mean = divide_vector("total", greatest("weight_sum", lit(1.0))).alias("vector")
    return sums.filter(col("book_count") > 0).select(
        "profile_id", mean, "weight_sum", "book_count", "excluded"
    )


def build_profile_queries(resolved: DataFrame, rank: int) -> DataFrame:
    """Return the output of ``build_profile_vectors`` as vector search queries."""
    return build_profile_vectors(resolved, rank).select(
        "profile_id", "vector", "excluded"
    )


def unserved_profiles(
    picks: DataFrame, accepted: DataFrame, resolved: DataFrame, recs: DataFrame
) -> DataFrame:
    """Return the profiles without recommendations, with a ``reason`` identifying the step that dropped them."""
    steps = {
        "no_valid_pick": picks,
        "no_known_title": accepted,
        "no_trained_book": resolved,
        "no_other_book": resolved.filter(col("features").isNotNull()),
    }
    profile_steps = recs.select("profile_id", lit(len(steps)).alias("step"))
    for step, df in enumerate(steps.values()):
        profile_steps = profile_steps.union(df.select("profile_id", lit(step)))
    unserved = (
        profile_steps.groupBy("profile_id")
        .agg(F.max("step").alias("step"))
        .filter(col("step") < len(steps))
    )
    return unserved.select("profile_id", lit(list(steps))[col("step")].alias("reason"))

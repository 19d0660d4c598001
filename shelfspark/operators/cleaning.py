"""Type casting, filtering and deduplication of raw books and reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct, transform, xxhash64

from shelfspark.frames import fits_broadcast
from shelfspark.functions.keys import REVIEW_KEY_COLUMNS, nulls_last, review_key
from shelfspark.functions.reuse import built_once
from shelfspark.functions.text import distinct_labels, plain_word_count, plain_words
from shelfspark.functions.values import decimal_value, integer_value, is_filled
from shelfspark.operators.ordering import first_per_key
from shelfspark.operators.skew import HotKeys

# Valid star rating range. A rating of 0 means the user did not rate the book.
MIN_RATING = 1
MAX_RATING = 5

BOOK_NUMERIC_COLUMNS = (
    "average_rating",
    "ratings_count",
    "text_reviews_count",
    "publication_year",
)
REVIEW_COLUMNS = ("user_id", "book_id", "rating", "review_text", "date_added")
CLEAN_BOOK_COLUMNS = (
    "book_id",
    "title",
    "authors",
    *BOOK_NUMERIC_COLUMNS,
    "description",
    "description_clean",
    "description_word_count",
    "author_list",
    "genres",
    "raw_figures",
)


@built_once
def is_star_rating() -> Column:
    """Check whether ``rating`` is within the valid star rating range."""
    return col("rating").between(MIN_RATING, MAX_RATING)


def has_book_keys() -> Column:
    """Check whether ``book_id`` and ``title`` are both non-blank."""
    return is_filled("book_id") & is_filled("title")


def has_review_keys() -> Column:
    """Check whether ``user_id`` and ``book_id`` are both non-blank."""
    return is_filled("user_id") & is_filled("book_id")


def author_ids() -> Column:
    """Return a book's distinct author IDs, regardless of role."""
    return distinct_labels(col("author_list.author_id"))


def cast_book_columns(raw: DataFrame) -> DataFrame:
    """Cast the numeric book columns and derive the text columns. Unparseable numbers become null.

    ``raw_figures`` preserves the original numeric strings, which ``deduplicate_books`` uses as tie-breakers.
    """
    return raw.withColumns(
        {
            "author_list": col("authors"),
            "authors": col("authors").cast("string"),
            "raw_figures": struct(*BOOK_NUMERIC_COLUMNS),
            "average_rating": decimal_value("average_rating"),
            "ratings_count": integer_value("ratings_count"),
            "text_reviews_count": integer_value("text_reviews_count"),
            "publication_year": integer_value("publication_year"),
            "description_clean": plain_words("description"),
        }
    ).withColumn("description_word_count", plain_word_count("description_clean"))


def cast_review_columns(raw: DataFrame) -> DataFrame:
    """Cast ``rating`` to a number. Unparseable values become null."""
    return raw.withColumn("rating", decimal_value("rating"))


def clean_books(raw: DataFrame) -> DataFrame:
    """Cast book columns and drop rows with a null ID or title. Blank values and duplicates are kept."""
    return cast_book_columns(raw.dropna(subset=["book_id", "title"])).select(
        *CLEAN_BOOK_COLUMNS
    )


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Cast ratings and drop rows with a null user or book ID or an invalid rating. Blanks and duplicates are kept."""
    return cast_review_columns(raw.dropna(subset=["user_id", "book_id"])).filter(
        is_star_rating()
    )


def select_ratings(reviews: DataFrame) -> DataFrame:
    """Select (user_id, book_id, rating) from cleaned reviews for model training, keeping duplicates."""
    return reviews.filter(has_review_keys()).select("user_id", "book_id", "rating")


@built_once
def _deduplication_sort_keys() -> list[tuple[Column, set[str]]]:
    """Return the sort keys for rows sharing a book_id, each paired with the columns whose values it determines."""

    def author_sort_key(author: Column) -> Column:
        return struct(
            author.isNull(), nulls_last(author.author_id), nulls_last(author.role)
        )

    return [
        (-col("ratings_count").cast("bigint"), {"ratings_count"}),
        (col("title"), {"title"}),
        (transform("author_list", author_sort_key), {"authors", "author_list"}),
        *((col("raw_figures")[name], {name}) for name in BOOK_NUMERIC_COLUMNS),
        (
            col("description"),
            {"description", "description_clean", "description_word_count"},
        ),
        (transform("genres", nulls_last), {"genres"}),
    ]


def deduplicate_books(
    books: DataFrame, *columns: str, count_copies: bool = False
) -> DataFrame:
    """Deduplicate cleaned books by book_id and return the requested columns.

    The row with the most ratings is kept, with ties broken by the raw columns. Trailing sort keys that cannot
    affect the requested columns are pruned, so most callers never read the descriptions.
    """
    valid_books = books.filter(has_book_keys())
    if not columns:
        return valid_books.select("book_id").distinct()
    sort_keys, remaining_columns = [], set(columns)
    for key, determined_columns in _deduplication_sort_keys():
        if remaining_columns:
            sort_keys.append(nulls_last(key))
            remaining_columns -= determined_columns
    extra_aggregates = [count("*").alias("copies")] if count_copies else []
    return first_per_key(
        valid_books, ["book_id"], sort_keys, columns, *extra_aggregates
    )


def deduplicate_reviews(reviews: DataFrame, *columns: str | Column) -> DataFrame:
    """Deduplicate cleaned reviews, returning ``columns``, the minimum ``rating`` and the row count as ``copies``.

    The columns must be functionally dependent on the review key. Only the output columns and a hash are shuffled.
    """
    valid_reviews = reviews.filter(has_review_keys())
    aggregates = F.min("rating").alias("rating"), count("*").alias("copies")
    if set(REVIEW_KEY_COLUMNS) <= {
        column for column in columns if isinstance(column, str)
    }:
        return valid_reviews.groupBy(*columns).agg(*aggregates)
    projected = valid_reviews.select(review_key().alias("_review"), *columns, "rating")
    return projected.groupBy(projected.columns[:-1]).agg(*aggregates).drop("_review")


def join_full_reviews(reviews: DataFrame, book_dimension: DataFrame) -> DataFrame:
    """Deduplicate reviews, keeping the text and minimum ``rating``, and join to a table with one row per book.

    Review text dominates the data size, so both steps share one shuffle on book_id. Hot books are salted by review
    key, which keeps duplicates co-located. Only heavily duplicated rows, which would overload a task, are pre-aggregated.
    """

    def deduplicate(df: DataFrame, *extra_keys: str) -> DataFrame:
        return df.groupBy(*REVIEW_KEY_COLUMNS, *extra_keys).agg(
            F.min("rating").alias("rating")
        )

    valid_reviews = reviews.filter(has_review_keys()).select(
        *REVIEW_COLUMNS, xxhash64("user_id", "book_id").alias("pair")
    )
    if fits_broadcast(book_dimension):
        return deduplicate(valid_reviews).join(broadcast(book_dimension), "book_id")
    hot_keys = HotKeys(valid_reviews, "book_id", "pair")
    if hot_keys.exist("pair"):
        skewed, non_skewed = (
            valid_reviews.join(hot_keys.of("pair"), "pair", how).drop("pair")
            for how in ("left_semi", "left_anti")
        )
        valid_reviews = non_skewed.unionByName(deduplicate(skewed))
    if not hot_keys.exist("book_id"):
        return deduplicate(valid_reviews.repartition("book_id")).join(
            book_dimension, "book_id"
        )
    salted = hot_keys.scatter(
        valid_reviews, "book_id", xxhash64(*REVIEW_KEY_COLUMNS)
    ).repartition("book_id", "_salt")
    return (
        deduplicate(salted, "_salt")
        .join(hot_keys.repeat(book_dimension, "book_id"), ["book_id", "_salt"])
        .drop("_salt")
    )

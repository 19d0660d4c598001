"""Book, user and author analytics.

Wherever possible, reviews are aggregated to one row per book before being joined to the catalogue. The join
is then one-to-one, so popular books do not cause data skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfspark.frames import checkpoint
from shelfspark.functions.dates import review_instant, utc_month
from shelfspark.functions.keys import REVIEW_KEY_COLUMNS
from shelfspark.functions.text import distinct_labels
from shelfspark.functions.values import mean_rating, round_half_up
from shelfspark.operators.cleaning import (
    BOOK_NUMERIC_COLUMNS,
    author_ids,
    deduplicate_books,
    deduplicate_reviews,
    join_full_reviews,
)
from shelfspark.operators.ordering import top_rows, top_rows_per_key, with_running_total
from shelfspark.operators.skew import HotKeys, join_dimension

# Publication years outside this range are treated as data entry errors.
FIRST_YEAR = 1800
LAST_YEAR = 2025

# Rateability score weights: the catalogue rating is unscaled, and the three counts are min-max scaled to [0, 1].
RATING_WEIGHT = 0.4
COUNT_WEIGHTS = {"ratings_count": 0.25, "text_reviews_count": 0.2, "review_count": 0.15}
RATEABILITY_INPUTS = ("average_rating", "ratings_count", "text_reviews_count")

_BOOK_PREFIXED = {
    "title": "book_title",
    "authors": "book_authors",
    "description": "book_description",
}


def has_plausible_year() -> Column:
    """Check whether ``publication_year`` is within the valid range."""
    return col("publication_year").between(FIRST_YEAR, LAST_YEAR)


def _review_count_ordering() -> list[Column]:
    return [desc("review_count"), asc("book_id")]


def aggregate_review_totals(reviews: DataFrame, *key: str) -> DataFrame:
    """Aggregate deduplicated reviews into ``review_count`` and ``rating_sum`` per key."""
    return reviews.groupBy(*key).agg(
        F.count("*").alias("review_count"), F.sum("rating").alias("rating_sum")
    )


def joined_reviews(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews and inner join them to their book details."""
    detail_columns = ("title", "authors", *BOOK_NUMERIC_COLUMNS, "description")
    joined = join_full_reviews(reviews, deduplicate_books(books, *detail_columns))
    return joined.select(
        *REVIEW_KEY_COLUMNS, "rating", *detail_columns
    ).withColumnsRenamed(_BOOK_PREFIXED)


def get_reviewed_books(unique_books: DataFrame, unique_reviews: DataFrame) -> DataFrame:
    """Return the books that have reviews, with their ``review_count`` and ``rating_sum``."""
    return (
        aggregate_review_totals(unique_reviews, "book_id")
        .join(unique_books, "book_id")
        .withColumnsRenamed(_BOOK_PREFIXED)
    )


def get_listed_book_stats(
    book_totals: DataFrame, books: DataFrame, *columns: str
) -> DataFrame:
    """Return the review count, mean rating and ``columns`` from ``book_totals`` for books in the catalogue."""
    matched_totals = book_totals.join(deduplicate_books(books), "book_id", "left_semi")
    return matched_totals.select(
        "book_id", "review_count", mean_rating().alias("average_rating"), *columns
    )


def most_reviewed_books(reviewed_books: DataFrame) -> DataFrame:
    """Return book details and the unrounded mean rating, sorted by descending review count."""
    return reviewed_books.select(
        "book_id",
        "book_title",
        "book_authors",
        "publication_year",
        "average_rating",
        "ratings_count",
        "review_count",
        (col("rating_sum") / col("review_count")).alias("avg_user_rating"),
    ).orderBy(*_review_count_ordering())


def top_reviewed_books(reviewed_books: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` books by review count, with their rank."""
    return top_rows(
        most_reviewed_books(reviewed_books), _review_count_ordering(), count
    )


def review_count_vs_rating(reviewed_books: DataFrame) -> DataFrame:
    """Return the review count and mean rating of each reviewed book."""
    return reviewed_books.select(
        "book_id", "book_title", "review_count", mean_rating().alias("average_rating")
    )


def popularity_scatter_series(
    reviewed_books: DataFrame, max_points: int = 1000
) -> DataFrame:
    """Return the review count and mean rating of the ``max_points`` most reviewed books."""
    return top_rows(reviewed_books, _review_count_ordering(), max_points).select(
        "rank", "book_id", "review_count", mean_rating().alias("average_rating")
    )


def publication_year_trends(reviewed_books: DataFrame) -> DataFrame:
    """Compute the review count and mean rating per valid publication year."""
    yearly_totals = (
        reviewed_books.filter(has_plausible_year())
        .groupBy("publication_year")
        .agg(
            F.sum("review_count").alias("review_count"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )
    return yearly_totals.select(
        "publication_year", "review_count", mean_rating().alias("average_rating")
    )


def books_by_year(books: DataFrame) -> DataFrame:
    """Count distinct books per valid publication year."""
    books_with_valid_year = deduplicate_books(books, "publication_year").filter(
        has_plausible_year()
    )
    return books_with_valid_year.groupBy("publication_year").agg(
        F.count("*").alias("book_count")
    )


def top_books_per_genre(reviewed_books: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` most reviewed books in each genre."""
    output_columns = review_count_vs_rating(reviewed_books).columns
    book_genres = reviewed_books.withColumns(
        {
            "average_rating": mean_rating(),
            "genre": explode(distinct_labels(col("genres"))),
        }
    )
    ranked = top_rows_per_key(
        book_genres.select("genre", *output_columns),
        ["genre"],
        _review_count_ordering(),
        count,
    )
    return ranked.select("genre", "rank", *output_columns)


def min_max_scale(df: DataFrame, *columns: str) -> DataFrame:
    """Add ``norm_<column>`` for each column, min-max scaled to [0, 1]. Constant columns scale to 0.

    ``df`` is read twice.
    """
    ranges = [
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in columns
    ]
    with_bounds = df.withColumn("_bounds", df.agg(struct(*ranges)).scalar())

    def scale_column(name: str) -> Column:
        low, high = (
            col("_bounds")[name][bound].cast("double") for bound in ("low", "high")
        )
        return when(high > low, (col(name) - low) / (high - low)).otherwise(0.0)

    return with_bounds.withColumns(
        {f"norm_{name}": scale_column(name) for name in columns}
    ).drop("_bounds")


def rateability_scores(reviewed_books: DataFrame) -> DataFrame:
    """Add a weighted score for how likely each book is to attract ratings. Null inputs are treated as 0.

    ``reviewed_books`` is read twice.
    """
    scaled = min_max_scale(
        reviewed_books.fillna(0, list(RATEABILITY_INPUTS)), *COUNT_WEIGHTS
    )
    score = col("average_rating") * RATING_WEIGHT
    for name, weight in COUNT_WEIGHTS.items():
        score += col(f"norm_{name}") * weight
    return scaled.withColumn(
        "weighted_rateability_score", round_half_up(score, 4)
    ).drop("rating_sum")


def top_rateable_books(reviewed_books: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` books by rateability score."""
    sort_keys = [desc("weighted_rateability_score"), asc("book_id")]
    return top_rows(rateability_scores(reviewed_books), sort_keys, count).select(
        "rank",
        "book_id",
        "book_title",
        *RATEABILITY_INPUTS,
        "review_count",
        "weighted_rateability_score",
    )


def popularity_rating_correlation(reviewed_books: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations between per-book review count and mean rating."""
    # Group books with identical values into one weighted point, so single-review books don't create a hot key.
    avg_rating = F.round(col("rating_sum") / col("review_count"), 12)
    points = checkpoint(
        reviewed_books.groupBy(
            col("review_count").cast("double").alias("x"), avg_rating.alias("y")
        ).agg(F.count("*").alias("books"))
    )
    # Rank both axes in one sort. This offsets the y ranks by a constant, which doesn't affect the correlation.
    value_groups = points.unpivot("books", ["x", "y"], "axis", "value").groupBy(
        "axis", "value"
    )
    ranked = with_running_total(
        value_groups.agg(F.sum("books").alias("ties")),
        ["axis", "value"],
        "ties",
        "last",
    )
    average_rank = col("last") - (col("ties") - 1) / 2
    for axis in ("x", "y"):
        ranks = ranked.filter(col("axis") == axis)
        points = points.join(
            ranks.select(col("value").alias(axis), average_rank.alias(f"{axis}_rank")),
            axis,
        )
    return _mean_center(
        checkpoint(points), ["x", "y", "x_rank", "y_rank"], "books"
    ).agg(
        coalesce(F.sum("books"), lit(0)).alias("book_count"),
        _weighted_correlation("x", "y", "books").alias("pearson"),
        _weighted_correlation("x_rank", "y_rank", "books").alias("spearman"),
    )


def _mean_center(df: DataFrame, columns: list[str], weight: str) -> DataFrame:
    """Subtract the weighted mean from each of ``columns`` to avoid catastrophic cancellation in the covariance."""
    means = df.agg(
        struct(
            *(
                (F.sum(col(name) * col(weight)) / F.sum(weight)).alias(name)
                for name in columns
            )
        )
    )
    centered_columns = {name: col(name) - col("_means")[name] for name in columns}
    return (
        df.withColumn("_means", means.scalar())
        .withColumns(centered_columns)
        .drop("_means")
    )


def _weighted_correlation(first: str, second: str, weight: str) -> Column:
    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col(weight)) / F.sum(weight)

    def covariance(a: Column, b: Column) -> Column:
        return weighted_mean(a * b) - weighted_mean(a) * weighted_mean(b)

    x, y = col(first), col(second)
    both_have_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        both_have_variance,
        try_divide(covariance(x, y), sqrt(covariance(x, x) * covariance(y, y))),
    )


def most_active_users(unique_reviews: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` users by number of deduplicated reviews."""
    sort_keys = [desc("review_count"), asc("user_id")]
    return top_rows(
        aggregate_review_totals(unique_reviews, "user_id"), sort_keys, count
    ).select(
        "rank",
        "user_id",
        col("review_count").alias("total_reviews"),
        mean_rating().alias("average_rating"),
    )


def user_activity_distribution(unique_reviews: DataFrame) -> DataFrame:
    """Compute a histogram of reviews per user, with each bucket's mean rating and cumulative share of reviews."""
    histogram = checkpoint(
        aggregate_review_totals(unique_reviews, "user_id")
        .groupBy(col("review_count").alias("total_reviews"))
        .agg(
            F.count("*").alias("user_count"),
            F.sum("review_count").alias("review_count"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )
    total_review_count = histogram.agg(F.sum("review_count")).scalar()
    return with_running_total(
        histogram, ["total_reviews"], "review_count", "so_far"
    ).select(
        "total_reviews",
        "user_count",
        mean_rating().alias("average_rating"),
        (col("so_far") / total_review_count).alias("cumulative_review_share"),
    )


def rating_distribution(unique_reviews: DataFrame) -> DataFrame:
    """Compute the count and share of deduplicated reviews per rating."""
    counts = checkpoint(
        unique_reviews.groupBy("rating").agg(F.count("*").alias("review_count"))
    )
    return counts.withColumn(
        "share", col("review_count") / counts.agg(F.sum("review_count")).scalar()
    )


def monthly_review_activity(reviews: DataFrame) -> DataFrame:
    """Count reviews, reviewers and new reviewers per UTC month. Undated reviews are grouped under a null month."""
    unique_reviews = deduplicate_reviews(
        reviews, "user_id", utc_month(review_instant("date_added")).alias("month")
    )
    # Pre-aggregate to one row per user and month, so very active users don't skew the window partitions.
    user_month_totals = aggregate_review_totals(unique_reviews, "user_id", "month")
    is_first_month = col("month") == F.min("month").over(Window.partitionBy("user_id"))
    monthly_totals = (
        user_month_totals.withColumn("is_first", is_first_month)
        .groupBy("month")
        .agg(
            F.sum("review_count").alias("review_count"),
            F.count("*").alias("reviewer_count"),
            F.sum(col("is_first").cast("bigint")).alias("new_reviewer_count"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )
    return monthly_totals.withColumn("average_rating", mean_rating()).drop("rating_sum")


def author_review_stats(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute book, review and distinct reviewer counts and mean rating per author. Reviews count for each co-author."""
    book_authors = deduplicate_books(books, "author_list").select(
        "book_id", author_ids().alias("author_ids")
    )
    author_id = explode("author_ids").alias("author_id")
    unique_reviews = deduplicate_reviews(reviews, "user_id", "book_id").drop("copies")
    reviews_with_authors = join_dimension(
        unique_reviews, book_authors, "book_id", hot=HotKeys(reviews, "book_id")
    )
    author_user_totals = aggregate_review_totals(
        reviews_with_authors.select(author_id, "user_id", "rating"),
        "author_id",
        "user_id",
    )
    author_totals = (
        author_user_totals.unionByName(
            book_authors.select(author_id, "book_id"), allowMissingColumns=True
        )
        .groupBy("author_id")
        .agg(
            F.count("book_id").alias("book_count"),
            coalesce(F.sum("review_count"), lit(0)).alias("review_count"),
            F.count("user_id").alias("reviewer_count"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )
    return author_totals.withColumn("average_rating", mean_rating()).drop("rating_sum")

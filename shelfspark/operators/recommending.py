"""Top-k recommendations from the rating model, and metrics to evaluate them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    least,
    lit,
    log2,
)

from shelfspark.errors import InputError
from shelfspark.frames import scratch_table
from shelfspark.functions.vectors import l2_normalize, vector_sum
from shelfspark.operators.cleaning import author_ids, deduplicate_books
from shelfspark.operators.factors import FactorModel, get_rank, filter_trained
from shelfspark.operators.indexing import (
    BOOK_DETAIL_COLUMNS,
    count_ratings,
    with_book_details,
)
from shelfspark.operators.skew import HotKeys, join_dimension
from shelfspark.operators.vector_search import VectorIndex, index_vectors

LIST_LENGTH = 10
# Minimum rating for a book to count as liked by a reader.
MIN_LIKED_RATING = 4


def to_search_vectors(factors: DataFrame) -> DataFrame:
    """Return the trained user or book factors as vector search items or queries."""
    return filter_trained(factors).withColumnRenamed("features", "vector")


def index_books(served_books: DataFrame, books: DataFrame | None = None) -> VectorIndex:
    """Build a vector index of the model's books, with details from the ``books`` catalogue if given.

    Details are stored in the index because joining them after the search would make every popular book a hot key.
    """
    items = to_search_vectors(served_books)
    return index_vectors(
        items if books is None else with_book_details(items, books), "book_index"
    )


def best_books(
    users: DataFrame, index: VectorIndex, k: int, seen: DataFrame | None = None
) -> DataFrame:
    """Return each trained user's top ``k`` books by ``predicted_rating``, excluding those in ``seen``."""
    recs = index.search(to_search_vectors(users), "user_id", k, seen)
    return recs.withColumnRenamed("score", "predicted_rating")


def filter_requested_users(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the users that appear in ``requests``."""
    return users.join(requests.select("user_id").distinct(), "user_id", "left_semi")


def recommend_with_book_details(
    model: FactorModel, books: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` books with their details, sorted by user and rank.

    Books missing from the catalogue are dropped after ranking, which leaves gaps in the ranks.
    """
    recs = index_books(model.books, books).search_in_order(
        to_search_vectors(model.users), "user_index", k
    )
    return recs.filter(col("title").isNotNull()).select(
        "user_index",
        "user_id",
        "rank",
        "book_index",
        "book_id",
        col("score").alias("predicted_rating"),
        *BOOK_DETAIL_COLUMNS,
    )


def get_indexed_pairs(interactions: DataFrame, index: VectorIndex) -> DataFrame:
    """Return the distinct (user_id, item id) pairs in ``interactions`` whose book is in the index."""
    pairs = interactions.select("user_id", "book_id").dropna()
    items = index.items.select(*sorted({"book_id", index.item_id}))
    return (
        join_dimension(pairs, items, "book_id")
        .select("user_id", index.item_id)
        .distinct()
    )


def get_liked_pairs(
    ratings: DataFrame, users: DataFrame, books: DataFrame
) -> DataFrame:
    """Return the distinct liked (user_id, book_id) pairs, restricted to ``users`` and ``books``."""
    liked = ratings.filter(col("rating") >= MIN_LIKED_RATING)
    hot_keys = HotKeys(ratings, "user_id", "book_id")
    for key, dimension in (("user_id", users), ("book_id", books)):
        liked = join_dimension(
            liked.select("user_id", "book_id"),
            dimension.select(key),
            key,
            "left_semi",
            hot_keys,
        )
    return liked.select("user_id", "book_id").distinct()


def unseen_books(model: FactorModel, reviews: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` books, excluding any they have reviewed, regardless of rating."""
    index = index_books(model.books)
    recs = best_books(
        model.users.drop("user_index"), index, k, get_indexed_pairs(reviews, index)
    )
    return recs.select("user_id", "rank", "book_id", "predicted_rating")


def approx_best_books(model: FactorModel, k: int, slack: float) -> DataFrame:
    """Approximate ``best_books`` by pruning candidates that can't improve the top ``k`` by the fraction ``slack``."""
    if not 0 <= slack < 1:
        raise InputError(f"The slack must be at least 0 and below 1, not {slack}.")
    users = model.users.drop("user_index").withColumn("slack", lit(float(slack)))
    return best_books(users, index_books(model.books), k).select(
        "user_id", "rank", "book_id", "predicted_rating"
    )


def compute_exposure(model: FactorModel, ratings: DataFrame, k: int) -> DataFrame:
    """Count how often each trained book is recommended, ranked first and rated."""
    exposure = (
        best_books(model.users.drop("user_index"), index_books(model.books), k)
        .groupBy("book_id")
        .agg(
            count("*").alias("list_count"),
            count_if(col("rank") == 1).alias("first_count"),
        )
    )
    books = filter_trained(model.books).select("book_id")
    return (
        books.join(exposure, "book_id", "left")
        .join(count_ratings(ratings, "book"), "book_id", "left")
        .fillna(0)
    )


def compute_ranking_metrics(
    model: FactorModel, ratings: DataFrame, k: int
) -> DataFrame:
    """Compute mean precision, recall, hit rate and NDCG at ``k`` over users who like at least one trained book."""
    index = index_books(model.books)
    liked = scratch_table(
        get_indexed_pairs(ratings.filter(col("rating") >= MIN_LIKED_RATING), index)
    )
    users = model.users.drop("user_index").join(
        liked.groupBy("user_id").agg(count("*").alias("liked")), "user_id"
    )
    hit = col("hit")
    rank = col("rank")
    liked_count = col("liked")
    discount = 1 / log2(rank + 1)
    per_user = (
        best_books(users, index, k)
        .join(liked.withColumn("hit", lit(1)), ["user_id", "book_index"], "left")
        .groupBy("user_id", "liked")
        .agg(
            count(hit).alias("hits"),
            coalesce(F.sum(hit * discount), lit(0.0)).alias("gain"),
        )
    )
    ideal_dcgs = [
        sum(1 / math.log2(position + 2) for position in range(cutoff + 1))
        for cutoff in range(k)
    ]
    ideal_dcg = element_at(lit(ideal_dcgs), least(liked_count, lit(k)).cast("int"))
    hits = col("hits")
    return per_user.agg(
        count("*").alias("user_count"),
        avg(hits / k).alias(f"precision_at_{k}"),
        avg(hits / liked_count).alias(f"recall_at_{k}"),
        avg((hits > 0).cast("int")).alias("hit_rate"),
        avg(col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
    )


def find_nearest_neighbours(
    df: DataFrame, index_col: str, id_col: str, k: int
) -> DataFrame:
    """Find each row's ``k`` nearest other rows by cosine similarity of ``features``. Zero vectors are excluded."""
    normalized = df.withColumn("vector", l2_normalize("features")).dropna(
        subset="vector"
    )
    index = index_vectors(
        normalized.select(*sorted({index_col, id_col}), "vector"), index_col
    )
    queries = index.items.select(
        col(id_col).alias("asker"), "vector", array(index_col).alias("excluded")
    )
    return index.search(queries, "asker", k).select(
        col("asker").alias(id_col),
        "rank",
        col(id_col).alias(f"similar_{id_col}"),
        least("score", lit(1.0)).alias("similarity"),
    )


def build_author_vectors(served_books: DataFrame, books: DataFrame) -> DataFrame:
    """Sum each author's trained book vectors into ``features``. The sum has the same direction as the mean."""
    books_with_authors = filter_trained(served_books).join(
        deduplicate_books(books, "author_list"), "book_id"
    )
    by_author = books_with_authors.select(
        explode(author_ids()).alias("author_id"), "features"
    ).groupBy("author_id")
    return by_author.agg(
        vector_sum("features", get_rank(served_books)).alias("features")
    )

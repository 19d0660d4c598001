"""Apply incremental updates to stored tables.

The first run on an output directory does an initial load from the dumps; every run then applies the incoming data
in its input directory. Only incoming rows are written, commits are atomic, and applying the same data again is
idempotent. Invalid lines are appended to the ``quarantine`` table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shelfspark.frames import scratch_table
from shelfspark.functions.keys import REVIEW_KEY_COLUMNS, review_key
from shelfspark.operators import analytics, cleaning, deliveries
from shelfspark.sources.inputs import read_books, read_reviews
from shelfspark.sources.json_lines import in_arrival_order, read_lines, read_new_lines
from shelfspark.sources.stored_tables import (
    BOOK_TOTALS,
    CATALOGUE,
    CURRENT_RATINGS,
    PROCESSED_FILES,
    QUARANTINE,
    REVIEWS,
)
from shelfspark.sources.table_set import TableSet, open_job_tables


def upsert_books(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the incoming books and return the catalogue with the action this run took for each book."""
    store = open_job_tables(spark, output_dir, "upsert_books", CATALOGUE, QUARANTINE)
    validated = _validate_lines(
        read_lines(spark, input_dir, "book_lines"), deliveries.judge_book_lines
    )
    if store.next_batch() == 0:
        initial_books = cleaning.deduplicate_books(
            read_books(spark, input_dir), *deliveries.CATALOGUE_COLUMNS
        )
        store.commit({CATALOGUE: initial_books.withColumn("first_batch", lit(0))})

    batch_id = store.next_batch()
    incoming = deliveries.get_latest_book_versions(validated).withColumn(
        "first_batch", lit(batch_id)
    )
    store.commit(
        {CATALOGUE: incoming, QUARANTINE: deliveries.get_rejected_lines(validated)}
    )
    action = when(col("first_batch") == batch_id, "inserted").when(
        col("batch") == batch_id, "updated"
    )
    catalogue = store.read(CATALOGUE).withColumn("action", action.otherwise("kept"))
    return catalogue.select(
        "book_id", "title", *cleaning.BOOK_NUMERIC_COLUMNS, "action"
    )


def merge_reviews(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert incoming reviews that aren't stored yet and return all reviews, flagging those this run inserted.

    Reviews are partitioned by review month, and only months present in the incoming data are scanned.
    """
    store = open_job_tables(spark, output_dir, "merge_reviews", REVIEWS, QUARANTINE)
    validated = _validate_lines(
        read_lines(spark, input_dir, "review_lines"), deliveries.judge_review_lines
    )
    if store.next_batch() == 0:
        store.commit(
            {REVIEWS: _deduplicate_and_key_reviews(read_reviews(spark, input_dir))}
        )

    batch_id = store.next_batch()
    store.commit(
        {
            REVIEWS: _find_new_reviews(store, validated),
            QUARANTINE: deliveries.get_rejected_lines(validated),
        }
    )
    action = (
        when(col("batch") == batch_id, "inserted").otherwise("kept").alias("action")
    )
    return store.read(REVIEWS).select(*REVIEW_KEY_COLUMNS, "rating", action)


def upsert_latest_ratings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest rating per user and book. A late-arriving older rating never overwrites a newer one."""
    store = open_job_tables(
        spark, output_dir, "upsert_latest_ratings", CURRENT_RATINGS, QUARANTINE
    )
    validated = _validate_lines(
        read_lines(spark, input_dir, "review_lines"), deliveries.judge_review_lines
    )
    if store.next_batch() == 0:
        initial_ratings = deliveries.get_timestamped_ratings(
            read_reviews(spark, input_dir)
        )
        store.commit({CURRENT_RATINGS: deliveries.get_latest_ratings(initial_ratings)})

    latest_ratings = deliveries.get_latest_ratings(
        deliveries.get_timestamped_ratings(deliveries.kept(validated))
    )
    store.commit(
        {
            CURRENT_RATINGS: latest_ratings,
            QUARANTINE: deliveries.get_rejected_lines(validated),
        }
    )
    return store.read(CURRENT_RATINGS).drop("batch")


def incremental_refresh_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Incrementally update per-book statistics from unprocessed review files.

    Reviews, statistics and the processed-file list are committed atomically every ``files_per_batch`` files.
    Returns each listed book's statistics and the number of its reviews added by incremental loads.
    """
    store = open_job_tables(
        spark,
        output_dir,
        "incremental_refresh_job",
        REVIEWS,
        BOOK_TOTALS,
        PROCESSED_FILES,
        QUARANTINE,
    )
    books = read_books(spark, input_dir)
    if store.next_batch() == 0:
        store.commit(
            {REVIEWS: _deduplicate_and_key_reviews(read_reviews(spark, input_dir))}
        )
    if store.next_batch() == 1:
        totals = analytics.aggregate_review_totals(store.read(REVIEWS), "book_id")
        store.commit({BOOK_TOTALS: totals.withColumn("added_count", lit(0))})

    for lines in read_new_lines(
        spark, input_dir, "review_lines", store.read(PROCESSED_FILES), files_per_batch
    ):
        validated = _validate_lines(lines, deliveries.judge_review_lines)
        if validated.isEmpty():
            continue
        new_reviews = scratch_table(_find_new_reviews(store, validated))
        store.commit(
            {
                REVIEWS: new_reviews,
                BOOK_TOTALS: analytics.aggregate_review_totals(
                    new_reviews, "book_id"
                ).withColumn("added_count", col("review_count")),
                PROCESSED_FILES: validated.select("file_name").distinct(),
                QUARANTINE: deliveries.get_rejected_lines(validated),
            }
        )
    return analytics.get_listed_book_stats(
        store.read(BOOK_TOTALS), books, "added_count"
    )


def _validate_lines(
    lines: DataFrame, validator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    with in_arrival_order(lines) as ordered:
        return scratch_table(validator(ordered))


def _deduplicate_and_key_reviews(reviews: DataFrame) -> DataFrame:
    return cleaning.deduplicate_reviews(reviews, *REVIEW_KEY_COLUMNS).withColumn(
        "review_key", review_key()
    )


def _find_new_reviews(store: TableSet, validated: DataFrame) -> DataFrame:
    incoming = scratch_table(deliveries.get_first_review_versions(validated))
    existing = store.lookup(REVIEWS, incoming, "review_key")
    return incoming.join(existing.select("review_key"), "review_key", "left_anti")

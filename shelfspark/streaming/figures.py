"""Streaming metrics, updated incrementally as files arrive in ``raw_reviews``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from shelfspark.frames import scratch_table
from shelfspark.functions.dates import review_instant, utc_day, utc_month
from shelfspark.functions.keys import review_key
from shelfspark.operators import analytics, cleaning, factors
from shelfspark.sources.inputs import read_books
from shelfspark.sources.model_store import load_model
from shelfspark.sources.stored_tables import (
    BOOK_TOTALS,
    DAILY_COUNTS,
    DISPUTED_RATINGS,
    MONTHLY_ERROR,
    UNDATED_REVIEWS,
)
from shelfspark.sources.table_set import open_job_tables
from shelfspark.sources.tables import stream_table
from shelfspark.streaming.runner import TriggerConfig, deduplicate_stream, run_stream


def _read_review_stream(
    spark: SparkSession, input_dir: str, pace: TriggerConfig
) -> DataFrame:
    raw_df = stream_table(spark, pace.reader(spark), input_dir, "raw_reviews")
    return cleaning.clean_reviews(raw_df).filter(cleaning.has_review_keys())


def stream_book_stats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update the review count and mean rating of every listed book.

    A duplicate review isn't counted again but can lower the rating, in which case the delta is applied to
    ``book_totals``. The state store tracks every review, so a batch never reads stored reviews. Only the few with
    conflicting ratings need a row in ``disputed_ratings``, which records the rating currently counted for them.
    """
    books_df = read_books(spark, input_dir)
    store = open_job_tables(
        spark, output_dir, "stream_book_stats", DISPUTED_RATINGS, BOOK_TOTALS
    )
    group_keys = ["review_key", "book_id", "date_added"]
    reviews_df = (
        _read_review_stream(spark, input_dir, pace)
        .withColumn("review_key", review_key())
        .select(*group_keys, "rating")
    )
    rating = col("rating")
    cumulative = col("ever")
    aggregates = {
        "copies": count(rating),
        "total": F.sum(rating),
        "lowest": F.min(rating),
        "highest": F.max(rating),
    }
    rating_stats = struct(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )

    def process_batch(batch_df: DataFrame) -> None:
        # Subtract this batch from a review's cumulative stats to see if it was already counted, and at what rating.
        updated_df = scratch_table(
            batch_df.groupBy(group_keys).agg(
                F.max(cumulative).alias("ever"), rating_stats.alias("now")
            )
        )
        previous_count = cumulative["copies"] - col("now.copies")
        previous_rating = try_divide(
            cumulative["total"] - col("now.total"), previous_count
        )
        disputed_df = updated_df.filter(
            cumulative["lowest"] < cumulative["highest"]
        ).withColumn("rating", cumulative["lowest"])
        existing_df = store.lookup(DISPUTED_RATINGS, disputed_df, "review_key").select(
            "review_key", "rating"
        )
        increments_df = (
            updated_df.join(existing_df, "review_key", "left")
            .groupBy("book_id")
            .agg(
                count_if(previous_count == 0).alias("review_count"),
                F.sum(
                    cumulative["lowest"] - coalesce(rating, previous_rating, lit(0))
                ).alias("rating_sum"),
            )
        )
        store.commit({DISPUTED_RATINGS: disputed_df, BOOK_TOTALS: increments_df})

    cumulative_df = reviews_df.groupBy(group_keys).agg(rating_stats.alias("ever"))
    run_stream(
        cumulative_df.unionByName(reviews_df, allowMissingColumns=True),
        store,
        process_batch,
        pace,
    )
    return analytics.get_listed_book_stats(store.read(BOOK_TOTALS), books_df)


def stream_daily_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count reviews by UTC day written. Late arrivals update their day; undated reviews go to ``undated_reviews``."""
    store = open_job_tables(
        spark, output_dir, "stream_daily_activity", DAILY_COUNTS, UNDATED_REVIEWS
    )
    is_undated = col("day").isNull()
    reviews_df = _read_review_stream(spark, input_dir, pace).select(
        review_key().alias("review_key"),
        utc_day(review_instant("date_added")).alias("day"),
        when(is_undated, struct(*cleaning.REVIEW_COLUMNS)).alias("review"),
    )

    def process_batch(batch_df: DataFrame) -> None:
        increments_df = (
            batch_df.filter(~is_undated)
            .groupBy("day")
            .agg(count("*").alias("review_count"))
        )
        undated_df = batch_df.filter(is_undated).select("review.*")
        store.commit({DAILY_COUNTS: increments_df, UNDATED_REVIEWS: undated_df})

    run_stream(deduplicate_stream(reviews_df, "review_key"), store, process_batch, pace)
    return store.read(DAILY_COUNTS).drop("batch")


def stream_model_error(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Monitor the saved model's coverage and RMSE by UTC rating month, to help decide when to retrain."""
    model = load_model(spark, model_dir or input_dir)
    store = open_job_tables(spark, output_dir, "stream_model_error", MONTHLY_ERROR)
    month = utc_month(review_instant("date_added")).alias("month")
    ratings_df = _read_review_stream(spark, input_dir, pace).select(
        "user_id", "book_id", "rating", month
    )

    def process_batch(batch_df: DataFrame) -> None:
        predictions_df = factors.predict(
            batch_df.dropna(subset="month"), model, keep_unknown=True
        )
        store.commit(
            {
                MONTHLY_ERROR: predictions_df.groupBy("month").agg(
                    *factors.error_aggregates()
                )
            }
        )

    run_stream(ratings_df, store, process_batch, pace)
    return store.read(MONTHLY_ERROR).select(
        "month", "rating_count", "scored_count", factors.rmse()
    )

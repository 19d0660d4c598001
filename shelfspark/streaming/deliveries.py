"""Streaming ingestion of JSON Lines deliveries. Invalid lines are appended to the ``quarantine`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json, when

from shelfspark.frames import scratch_table
from shelfspark.functions.keys import REVIEW_KEY_COLUMNS, sha256_digest, review_key
from shelfspark.operators import deliveries
from shelfspark.operators.cleaning import BOOK_NUMERIC_COLUMNS
from shelfspark.sources.json_lines import in_arrival_order, stream_lines
from shelfspark.sources.stored_tables import QUARANTINE, REVIEWS, STREAMED_CATALOGUE
from shelfspark.sources.table_set import open_job_tables
from shelfspark.streaming.runner import TriggerConfig, deduplicate_stream, run_stream

# Missing line_ids are generated from an offset of the batch ID times this value, so later batches sort as newer.
_LINES_PER_BATCH = 10**12


def stream_ingest_reviews(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Clean and deduplicate incoming review lines, and append them to ``reviews``.

    The state store holds one digest per review, so a batch never reads the stored reviews. A review's rating comes
    from the first batch in which it appears.
    """
    store = open_job_tables(
        spark, output_dir, "stream_ingest_reviews", REVIEWS, QUARANTINE
    )
    validated_df = deliveries.judge_review_lines(
        stream_lines(spark, pace.reader(spark), input_dir, "review_lines")
    )
    line_key = sha256_digest(to_json(struct("file_name", "line_id", "line")))
    keyed_df = validated_df.withColumn(
        "review_key", when(deliveries.is_valid_line(), review_key()).otherwise(line_key)
    )

    def process_batch(batch_df: DataFrame) -> None:
        store.commit(
            {
                REVIEWS: deliveries.kept(batch_df),
                QUARANTINE: deliveries.get_rejected_lines(batch_df),
            }
        )

    run_stream(
        deduplicate_stream(keyed_df.drop("date_updated"), "review_key"),
        store,
        process_batch,
        pace,
    )
    return store.read(REVIEWS).select(*REVIEW_KEY_COLUMNS, "rating")


def stream_upsert_books(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each book's latest valid line into ``catalogue``. Older versions that arrive late are ignored."""
    store = open_job_tables(
        spark, output_dir, "stream_upsert_books", STREAMED_CATALOGUE, QUARANTINE
    )

    def process_batch(batch_df: DataFrame) -> None:
        with in_arrival_order(
            batch_df, start=store.next_batch() * _LINES_PER_BATCH + 1
        ) as ordered_df:
            validated_df = scratch_table(deliveries.judge_book_lines(ordered_df))
        books_df = deliveries.get_latest_book_versions(validated_df)
        store.commit(
            {
                STREAMED_CATALOGUE: books_df,
                QUARANTINE: deliveries.get_rejected_lines(validated_df),
            }
        )

    run_stream(
        stream_lines(spark, pace.reader(spark), input_dir, "book_lines"),
        store,
        process_batch,
        pace,
    )
    return store.read(STREAMED_CATALOGUE).select(
        "book_id", "line_id", "title", *BOOK_NUMERIC_COLUMNS
    )

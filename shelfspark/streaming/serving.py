"""Serve recommendations as user requests arrive. The model is loaded and indexed once, at stream startup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, inline, sort_array, struct

from shelfspark.frames import cached, scratch_table
from shelfspark.operators import profiles, recommending
from shelfspark.operators.factors import get_rank
from shelfspark.operators.profiles import NEW_READER_LIST_LENGTH, PICK_COLUMNS
from shelfspark.operators.recommending import LIST_LENGTH
from shelfspark.operators.skew import join_dimension
from shelfspark.sources.inputs import read_books
from shelfspark.sources.model_store import load_book_factors, load_model
from shelfspark.sources.stored_tables import ANSWERS, PROFILE_LISTS
from shelfspark.sources.table_set import open_job_tables
from shelfspark.sources.tables import stream_table
from shelfspark.streaming.runner import TriggerConfig, deduplicate_stream, run_stream


def stream_answer_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    count: int = LIST_LENGTH,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append the top recommendations for each known user's request to ``answers``, ignoring duplicate requests."""
    model = load_model(spark, model_dir or input_dir)
    index = recommending.index_books(model.books)
    store = open_job_tables(spark, output_dir, "stream_answer_requests", ANSWERS)
    requests_df = stream_table(
        spark, pace.reader(spark), input_dir, "user_requests"
    ).select("request_id", "user_id")

    def process_batch(batch_df: DataFrame) -> None:
        # Compute recommendations once per user, even if the user has several requests in the batch.
        top_books_df = recommending.best_books(
            recommending.filter_requested_users(model.users, batch_df), index, count
        )
        # Spark can't estimate the size of the search results, so materialize them before a possible broadcast.
        store.commit(
            {ANSWERS: join_dimension(batch_df, scratch_table(top_books_df), "user_id")}
        )

    run_stream(
        deduplicate_stream(requests_df.dropna(), "request_id"),
        store,
        process_batch,
        pace,
    )
    return store.read(ANSWERS).drop("batch")


def stream_new_user_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    count: int = NEW_READER_LIST_LENGTH,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each new user's recommendations into ``profile_lists`` as their picks arrive, in any order.

    Each profile only needs to store its five accepted picks, because a displaced pick can never be accepted again.
    """
    book_factors_df = load_book_factors(spark, model_dir or input_dir)
    index = recommending.index_books(book_factors_df)
    rank = get_rank(book_factors_df)
    titles_df = scratch_table(
        profiles.build_title_lookup(
            book_factors_df, read_books(spark, input_dir), "features"
        )
    )
    store = open_job_tables(
        spark, output_dir, "stream_new_user_recommendations", PROFILE_LISTS
    )

    def collect_by_profile(df: DataFrame, output_col: str, *fields: str) -> DataFrame:
        return df.groupBy("profile_id").agg(
            sort_array(collect_list(struct(*fields))).alias(output_col)
        )

    def process_batch(batch_df: DataFrame) -> None:
        existing_df = store.lookup(
            PROFILE_LISTS, batch_df.select("profile_id").distinct(), "profile_id"
        )
        picks_df = batch_df.unionByName(
            existing_df.select("profile_id", inline("picks"))
        )
        with cached(profiles.get_accepted_picks(picks_df)) as accepted_df:
            queries_df = profiles.build_profile_queries(
                profiles.resolve_picks(accepted_df, titles_df), rank
            )
            top_books_df = index.search(queries_df, "profile_id", count)
            updates_df = collect_by_profile(
                accepted_df, "picks", *PICK_COLUMNS[1:]
            ).join(
                collect_by_profile(top_books_df, "books", "rank", "book_id", "score"),
                "profile_id",
                "left",
            )
            store.commit({PROFILE_LISTS: updates_df})

    stream_df = stream_table(spark, pace.reader(spark), input_dir, "reader_profiles")
    run_stream(stream_df.select(*PICK_COLUMNS), store, process_batch, pace)
    return store.read(PROFILE_LISTS).select("profile_id", inline("books"))

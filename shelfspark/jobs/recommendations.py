"""Stage four: generate and write recommendations for existing and new users."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfspark.frames import cached, scratch_table
from shelfspark.operators import profiles, recommending
from shelfspark.operators.factors import get_rank
from shelfspark.operators.indexing import BOOK_DETAIL_COLUMNS
from shelfspark.operators.profiles import NEW_READER_LIST_LENGTH
from shelfspark.operators.recommending import LIST_LENGTH
from shelfspark.session import run_together
from shelfspark.sources.inputs import read_books, read_reviewed_pairs
from shelfspark.sources.model_store import load_book_factors, load_model
from shelfspark.sources.tables import read_table, write_table, write_tables
from shelfspark.storage import resolve_output_folder


def recommend_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    requests_dir: str | None = None,
    count: int = LIST_LENGTH,
) -> DataFrame:
    """Write each existing user's top books to ``final_recommendations``, ordered by user and descending prediction.

    If ``requests_dir`` is set, only users in its ``user_requests`` table are included. Books a user has already
    rated are not filtered out. Books no longer in the catalogue are dropped, leaving gaps in the ranks.
    """
    model = load_model(spark, model_dir or input_dir)
    if requests_dir:
        model = replace(
            model,
            users=recommending.filter_requested_users(
                model.users, read_table(spark, requests_dir, "user_requests")
            ),
        )
    recommendations = recommending.recommend_with_book_details(
        model, read_books(spark, input_dir), count
    )
    return write_table(
        recommendations,
        resolve_output_folder(spark, output_dir),
        "final_recommendations",
    )


def recommend_unseen_books(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    count: int = LIST_LENGTH,
) -> DataFrame:
    """Write each existing user's top books to ``unseen_recommendations``, excluding books they have reviewed."""
    model = load_model(spark, model_dir or input_dir)
    recommendations = recommending.unseen_books(
        model, read_reviewed_pairs(spark, input_dir), count
    )
    return write_table(
        recommendations,
        resolve_output_folder(spark, output_dir),
        "unseen_recommendations",
    )


def validate_profiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate new users' picks against the form's rules and write ``accepted_picks`` and ``rejected_picks``.

    The form allows five distinct titles, rated from 1 to 5 in steps of 0.5. ``status`` identifies the failed rule.
    """
    is_accepted = col("status") == "accepted"
    with cached(
        profiles.validate_picks(read_table(spark, input_dir, "reader_profiles"))
    ) as validated:
        tables = {
            "accepted_picks": validated.filter(is_accepted),
            "rejected_picks": validated.filter(~is_accepted),
        }
        accepted, rejected = write_tables(
            tables, resolve_output_folder(spark, output_dir)
        ).values()
    return accepted.unionByName(rejected)


def new_user_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    count: int = NEW_READER_LIST_LENGTH,
) -> DataFrame:
    """Generate cold-start recommendations from the few titles each new user rated, without retraining.

    A user's profile vector is the rating-weighted mean of their books' factors. Results are written to
    ``new_user_recommendations``; profiles with no results are written to ``unserved_profiles`` with the reason.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    book_factors = load_book_factors(spark, model_dir or input_dir)
    books = read_books(spark, input_dir)
    picks = read_table(spark, input_dir, "reader_profiles")
    title_lookup = profiles.build_title_lookup(book_factors, books, "features")
    setup_tasks = partial(recommending.index_books, book_factors, books), partial(
        scratch_table, title_lookup
    )
    index, titles = run_together(spark, setup_tasks)
    with (
        cached(profiles.get_accepted_picks(picks)) as accepted,
        cached(profiles.resolve_picks(accepted, titles)) as resolved,
    ):
        top_books = index.search(
            profiles.build_profile_queries(resolved, get_rank(book_factors)),
            "profile_id",
            count,
        )
        recommendations = top_books.select(
            "profile_id", "rank", "book_id", "score", *BOOK_DETAIL_COLUMNS
        )
        recommendations = write_table(
            recommendations, output_dir, "new_user_recommendations"
        )
        write_table(
            profiles.unserved_profiles(picks, accepted, resolved, recommendations),
            output_dir,
            "unserved_profiles",
        )
    return recommendations

"""Analytics stage (stage 2): build the dashboard's tables and chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from shelfspark.frames import union_with_label
from shelfspark.functions.text import printable
from shelfspark.operators import analytics, lengths
from shelfspark.operators.cleaning import (
    BOOK_NUMERIC_COLUMNS,
    deduplicate_books,
    deduplicate_reviews,
)
from shelfspark.operators.skew import join_dimension
from shelfspark.sources.inputs import read_books, read_reviews
from shelfspark.sources.tables import write_tables
from shelfspark.storage import resolve_output_folder, create_scratch_folder


def analytics_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the seven analytics tables, the five chart series and ``clean_counts``.

    Review text is scanned once; later steps use a narrow table of deduplicated reviews. Returns each
    analytics table's row count and review total, computed from the written data.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    scratch_dir = create_scratch_folder(spark)
    books = read_books(spark, input_dir)
    reviews = read_reviews(spark, input_dir)
    deduplicated = {
        "books": deduplicate_books(books, "title", "authors", *BOOK_NUMERIC_COLUMNS),
        "reviews": deduplicate_reviews(
            reviews, "user_id", "book_id", lengths.review_length_column()
        ).drop("copies"),
    }
    unique_books, unique_reviews = write_tables(deduplicated, scratch_dir).values()
    joined = join_dimension(
        unique_reviews.select("book_id", "review_length"),
        unique_books.select("book_id"),
        "book_id",
    )
    aggregates = {
        "per_book": analytics.get_reviewed_books(unique_books, unique_reviews),
        "per_length": lengths.count_by_length(joined),
    }
    reviewed_books, length_counts = write_tables(aggregates, scratch_dir).values()

    tables = write_tables(
        _build_result_tables(unique_reviews, reviewed_books, length_counts), output_dir
    )
    row_counts = {
        "books": _compute_totals(unique_books).select("row_count"),
        "reviews": _compute_totals(unique_reviews).select("row_count"),
        "joined_reviews": _compute_totals(length_counts).select(
            col("review_total").alias("row_count")
        ),
    }
    extra_tables = {
        **_build_chart_series(tables, reviewed_books, length_counts),
        "clean_counts": union_with_label("dataset", row_counts),
    }
    write_tables(extra_tables, output_dir)
    return union_with_label(
        "table_name", {name: _compute_totals(table) for name, table in tables.items()}
    )


def _build_result_tables(
    unique_reviews: DataFrame, reviewed_books: DataFrame, length_counts: DataFrame
) -> dict[str, DataFrame]:
    count_desc = desc("review_count")
    return {
        "top_reviewed_books": analytics.top_reviewed_books(reviewed_books),
        "review_length_summary": lengths.summarize_lengths(length_counts),
        "review_length_categories": lengths.count_by_length_category(
            length_counts
        ).orderBy(count_desc),
        "review_count_vs_rating": analytics.review_count_vs_rating(
            reviewed_books
        ).orderBy(count_desc, "book_id"),
        "most_active_users": analytics.most_active_users(unique_reviews),
        "publication_year_trends": analytics.publication_year_trends(
            reviewed_books
        ).orderBy("publication_year"),
        "top_rateable_books": analytics.top_rateable_books(reviewed_books),
    }


def _build_chart_series(
    tables: dict[str, DataFrame], reviewed_books: DataFrame, length_counts: DataFrame
) -> dict[str, DataFrame]:
    label = printable("book_title").alias("book_title")
    return {
        "chart_top_reviewed": tables["top_reviewed_books"].select(
            "rank", label, "review_count"
        ),
        "chart_review_lengths": lengths.compute_length_histogram(length_counts).orderBy(
            "bin"
        ),
        "chart_count_vs_rating": analytics.popularity_scatter_series(reviewed_books),
        "chart_publication_years": tables["publication_year_trends"].select(
            "publication_year", "review_count"
        ),
        "chart_top_rateable": tables["top_rateable_books"].select(
            "rank", label, "weighted_rateability_score"
        ),
    }


def _compute_totals(table: DataFrame) -> DataFrame:
    """Return one row with the table's ``row_count`` and ``review_total`` (null if it has no review count column)."""
    count_cols = [
        name for name in ("review_count", "total_reviews") if name in table.columns
    ]
    review_total = (
        coalesce(F.sum(count_cols[0]), lit(0))
        if count_cols
        else lit(None).cast("bigint")
    )
    return table.agg(count("*").alias("row_count"), review_total.alias("review_total"))

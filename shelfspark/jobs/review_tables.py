"""Resumable job that builds the row-level tables analysts query."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shelfspark.frames import union_with_label
from shelfspark.jobs.stages import Stage, run_stages
from shelfspark.operators import analytics, cleaning
from shelfspark.sources.tables import read_table, table_path, write_table
from shelfspark.storage import resolve_output_folder


def build_review_table_stages(
    spark: SparkSession, input_dir: str, work: str
) -> list[Stage]:
    """Build the stages from raw dumps to per-book statistics. Each writes a table of the same name to ``work``."""

    def make_stage(
        name: str, transform: Callable[..., DataFrame], source_dir: str, *sources: str
    ) -> Stage:
        def run() -> None:
            write_table(
                transform(
                    *(read_table(spark, source_dir, source) for source in sources)
                ),
                work,
                name,
            )

        dependencies = tuple(
            source for source in sources if not source.startswith("raw_")
        )
        return Stage(
            name,
            run,
            dependencies,
            [
                table_path(source_dir, source)
                for source in sources
                if source not in dependencies
            ],
        )

    def compute_book_stats(joined: DataFrame) -> DataFrame:
        return analytics.review_count_vs_rating(
            analytics.aggregate_review_totals(joined, "book_id", "book_title")
        )

    return [
        make_stage("books_clean", cleaning.clean_books, input_dir, "raw_books"),
        make_stage("reviews_clean", cleaning.clean_reviews, input_dir, "raw_reviews"),
        make_stage(
            "joined_reviews",
            analytics.joined_reviews,
            work,
            "books_clean",
            "reviews_clean",
        ),
        make_stage(
            "review_count_vs_rating", compute_book_stats, work, "joined_reviews"
        ),
    ]


def review_tables_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``books_clean``, ``reviews_clean``, ``joined_reviews`` and ``review_count_vs_rating``, in that order.

    A rerun on the same directory reuses completed tables whose inputs are unchanged and rebuilds the rest.
    Returns each table's row count, read back from storage, and whether it was ``reused``.
    """
    work_dir = resolve_output_folder(spark, output_dir)
    stages = build_review_table_stages(spark, input_dir, work_dir)
    executed_stages = run_stages(spark, stages, work_dir)

    def summarise_table(name: str) -> DataFrame:
        reused = lit(name not in executed_stages).alias("reused")
        return read_table(spark, work_dir, name).agg(
            count("*").alias("row_count"), reused
        )

    return union_with_label(
        "table_name", {stage.name: summarise_table(stage.name) for stage in stages}
    )

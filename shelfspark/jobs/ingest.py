"""Ingestion stage (stage 1): convert raw records into clean, typed tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit, when

from shelfspark.frames import create_literal_df
from shelfspark.operators import cleaning, deliveries, json_records
from shelfspark.schemas import RAW_REVIEWS
from shelfspark.session import run_together
from shelfspark.sources.json_lines import in_arrival_order, read_lines
from shelfspark.sources.tables import read_table, write_sorted_out
from shelfspark.storage import resolve_output_folder


@dataclass(frozen=True)
class _Dataset:
    name: str
    delivery: str
    vital_fields: tuple[str, ...]
    judge: Callable[..., DataFrame]
    clean_columns: tuple[str, ...]


_BOOKS = _Dataset(
    "books",
    "book_lines",
    ("book_id", "title"),
    deliveries.judge_book_lines,
    cleaning.CLEAN_BOOK_COLUMNS,
)
_REVIEWS = _Dataset(
    "reviews",
    "review_lines",
    ("user_id", "book_id", "rating"),
    deliveries.judge_review_lines,
    tuple(RAW_REVIEWS.names),
)


def load_clean_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the JSON Lines input into ``books_clean`` and ``reviews_clean``, and return reconciliation counts.

    Invalid lines go to ``books_quarantine`` and ``reviews_quarantine``. If an id, title or rating field is missing
    from an entire input, the job fails before overwriting anything.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    lines = {
        dataset: read_lines(spark, input_dir, dataset.delivery)
        for dataset in (_BOOKS, _REVIEWS)
    }
    for dataset, df in lines.items():
        json_records.require_fields(df, dataset.vital_fields, dataset.delivery)

    def load_dataset(dataset: _Dataset) -> tuple:
        validated = dataset.judge(lines[dataset], allow_blank_keys=True)
        observation = Observation()
        is_malformed = col("status") == "malformed"
        metrics = {
            "raw": lit(True),
            "malformed": is_malformed,
            "dropped": ~is_malformed & ~deliveries.is_valid_line(),
        }
        observed = validated.observe(
            observation, *(count_if(cond).alias(name) for name, cond in metrics.items())
        )
        clean, _ = _write_clean_and_quarantine(observed, dataset, output_dir)
        return dataset.name, *(observation.get[name] for name in metrics), clean.count()

    report = run_together(spark, [partial(load_dataset, dataset) for dataset in lines])
    return create_literal_df(
        spark,
        report,
        "dataset string, raw_count long, malformed_count long, dropped_count long, clean_count long",
    )


def clean_dumps(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write the valid rows of ``raw_books`` and ``raw_reviews`` to their clean tables, and quarantine the rest."""
    books = cleaning.cast_book_columns(
        read_table(spark, input_dir, "raw_books")
    ).select(*cleaning.CLEAN_BOOK_COLUMNS)
    reviews = cleaning.cast_review_columns(read_table(spark, input_dir, "raw_reviews"))
    has_book_id = isnotnull("book_id")
    validations = {
        "books": (books, has_book_id & isnotnull("title")),
        "reviews": (
            reviews,
            has_book_id & isnotnull("user_id") & cleaning.is_star_rating(),
        ),
    }
    run_together(
        spark,
        [
            partial(write_sorted_out, *validations[name], output_dir, name)
            for name in validations
        ],
    )


def ingest_book_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse book JSON lines, write the valid ones, quarantine the rest, and return all lines with their status."""
    return _ingest(spark, _BOOKS, input_dir, output_dir).select(
        "line_id",
        "status",
        "book_id",
        "title",
        col("author_list.author_id").alias("author_ids"),
        *cleaning.BOOK_NUMERIC_COLUMNS,
        "description",
    )


def ingest_review_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse review JSON lines, write the valid ones, quarantine the rest, and return all lines with their status."""
    return _ingest(spark, _REVIEWS, input_dir, output_dir).select(
        "line_id", "status", *cleaning.REVIEW_COLUMNS
    )


def _ingest(
    spark: SparkSession, dataset: _Dataset, input_dir: str, output_dir: str | None
) -> DataFrame:
    with in_arrival_order(read_lines(spark, input_dir, dataset.delivery)) as lines:
        validated = dataset.judge(lines, allow_blank_keys=True)
        clean, quarantine = _write_clean_and_quarantine(
            validated, dataset, resolve_output_folder(spark, output_dir)
        )
    return clean.union(quarantine).withColumn("status", coalesce("reason", lit("kept")))


def _write_clean_and_quarantine(
    validated: DataFrame, dataset: _Dataset, output_dir: str
) -> list[DataFrame]:
    reason = when(~deliveries.is_valid_line(), col("status")).alias("reason")
    df = validated.select(
        *dataset.clean_columns, "file_name", "line_id", reason, "line"
    )
    return write_sorted_out(df, isnull("reason"), output_dir, dataset.name)

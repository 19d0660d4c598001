"""Data quality audits and cleaned views of the raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit

from shelfspark import schemas
from shelfspark.frames import union_with_label
from shelfspark.functions.keys import REVIEW_KEY_COLUMNS
from shelfspark.functions.text import printable
from shelfspark.operators import audits, cleaning, json_records
from shelfspark.operators.cleaning import BOOK_NUMERIC_COLUMNS
from shelfspark.sources.inputs import read_books, read_reviews
from shelfspark.sources.json_lines import read_lines
from shelfspark.sources.tables import read_table


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, missing values and cardinality of each raw text column, for review before cleaning."""
    table_names = ("raw_books", "raw_reviews")
    profiles = {
        name: audits.profile_text_columns(read_table(spark, data_dir, name))
        for name in table_names
    }
    return union_with_label("table_name", profiles)


def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the deliveries, and count missing required fields."""
    deliveries = {
        "books": ("book_lines", schemas.RAW_BOOKS),
        "reviews": ("review_lines", schemas.RAW_REVIEWS),
    }
    profiles = {
        dataset: json_records.count_json_field_types(
            read_lines(spark, data_dir, name), schemas.required_fields(schema)
        )
        for dataset, (name, schema) in deliveries.items()
    }
    return union_with_label("dataset", profiles)


def control_char_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw book IDs, titles and numeric fields that contain control characters."""
    raw_books = read_table(spark, data_dir, "raw_books")
    return audits.control_character_values(
        raw_books, ["book_id", "title", *BOOK_NUMERIC_COLUMNS]
    )


def clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows dropped by each cleaning rule and the rows retained for analytics."""
    raw_books = read_table(spark, data_dir, "raw_books")
    raw_reviews = read_table(spark, data_dir, "raw_reviews")
    outcomes = {
        "books": audits.count_book_cleaning_outcomes(raw_books),
        "reviews": audits.count_review_cleaning_outcomes(raw_reviews, raw_books),
    }
    return union_with_label("dataset", outcomes)


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviewed books excluded from analytics because they are missing from the catalogue or have no title."""
    return audits.find_orphan_reviews(
        read_table(spark, data_dir, "raw_books"), read_reviews(spark, data_dir)
    )


def clean_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return books that have an ID and a title, with typed numeric columns. Unparseable numbers become null."""
    return read_books(spark, data_dir).select(
        "book_id", "title", "authors", *BOOK_NUMERIC_COLUMNS, "description"
    )


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews that have a user ID, a book ID and a rating from 1 to 5."""
    return read_reviews(spark, data_dir).select(*cleaning.REVIEW_COLUMNS)


def description_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned book's normalized, lowercase description and word count (-1 if it has no description)."""
    return read_books(spark, data_dir).select(
        "book_id", "description_clean", "description_word_count"
    )


def sanitize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip control characters from raw titles for charts and exports, and count the characters removed."""
    removed_count = coalesce(length("title") - length("title_clean"), lit(0))
    return read_table(spark, data_dir, "raw_books").select(
        "book_id",
        printable("title").alias("title_clean"),
        removed_count.alias("removed_count"),
    )


def dedup_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalogue deterministically, reporting each book's original row count in ``copies``."""
    return cleaning.deduplicate_books(
        read_books(spark, data_dir),
        "title",
        *BOOK_NUMERIC_COLUMNS,
        "description",
        count_copies=True,
    )


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews, keeping the lowest rating. Reviews that differ in text or date are not duplicates."""
    return cleaning.deduplicate_reviews(
        read_reviews(spark, data_dir), *REVIEW_KEY_COLUMNS
    )

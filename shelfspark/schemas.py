"""Explicit schemas for the input tables and the saved model. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TEXT = StringType()
FACTORS = ArrayType(FloatType())

RAW_BOOKS = _build_struct(
    book_id=TEXT,
    title=TEXT,
    authors=ArrayType(_build_struct(author_id=TEXT, role=TEXT)),
    average_rating=TEXT,
    ratings_count=TEXT,
    text_reviews_count=TEXT,
    publication_year=TEXT,
    description=TEXT,
    genres=ArrayType(TEXT),
)
RAW_REVIEWS = _build_struct(
    user_id=TEXT,
    book_id=TEXT,
    rating=TEXT,
    review_text=TEXT,
    date_added=TEXT,
    date_updated=TEXT,
)
LINES = _build_struct(line_id=LongType(), file_name=TEXT, line=TEXT)
PICKS = _build_struct(
    profile_id=LongType(),
    pick_no=IntegerType(),
    title=TEXT,
    rating=DoubleType(),
    submitted_at=TimestampType(),
)

TABLES = {
    "raw_books": RAW_BOOKS,
    "raw_reviews": RAW_REVIEWS,
    "book_lines": LINES,
    "review_lines": LINES,
    "review_csv_files": _build_struct(file_name=TEXT, content=TEXT),
    "served_books": _build_struct(
        book_index=LongType(), book_id=TEXT, features=FACTORS
    ),
    "served_users": _build_struct(
        user_index=LongType(), user_id=TEXT, features=FACTORS
    ),
    "saved_model_files": _build_struct(file_name=TEXT, content_base64=TEXT),
    "reader_profiles": PICKS,
    "taste_profiles": PICKS,
    "typed_titles": _build_struct(entry_id=LongType(), text=TEXT),
    "user_requests": _build_struct(
        request_id=LongType(), user_id=TEXT, requested_at=TimestampType()
    ),
}

# Fields missing from older dumps and deliveries, where they are read as null.
OPTIONAL_FIELDS = frozenset({"genres", "date_updated"})


def required_fields(schema: StructType) -> list[str]:
    """Return the names of the fields in ``schema`` that every source must provide."""
    return [name for name in schema.names if name not in OPTIONAL_FIELDS]

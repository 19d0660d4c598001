"""Text normalization and word counts for descriptions, reviews and titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    size,
    split,
    trim,
    when,
)

from shelfspark.functions.reuse import built_once

# Maximum word counts (inclusive) for Short and Medium reviews.
SHORT_REVIEW_WORDS = 20
MEDIUM_REVIEW_WORDS = 50

_CONTROL_CHAR_PATTERN = r"[\x00-\x1F]"


def _pieces(text: Column) -> Column:
    """Count the space-separated tokens in ``text``, including empty tokens."""
    return octet_length(text) - octet_length(replace(text, lit(" "))) + 1


@built_once
def plain_words(text: str) -> Column:
    """Remove everything but ASCII letters, digits and spaces from ``text``, and lowercase it."""
    return lower(regexp_replace(text, "[^a-zA-Z0-9 ]+", ""))


@built_once
def plain_word_count(words: str) -> Column:
    """Count the space-separated tokens in the output of ``plain_words``. Return -1 for null."""
    return coalesce(_pieces(col(words)), lit(-1))


def normalize_whitespace(text: str) -> Column:
    """Trim spaces from ``text`` and collapse each whitespace run to a single space. Return '' for null."""
    return regexp_replace(trim(coalesce(text, lit(""))), r"\s+", " ")


@built_once
def review_length(text: str) -> Column:
    """Count a review's words by trimming spaces and splitting on whitespace runs. Return 0 if null or blank."""
    trimmed = trim(text)
    return when(trimmed != "", size(split(trimmed, r"\s+"))).otherwise(0)


def normalized_word_count(text: str) -> Column:
    """Compute ``review_length`` from the output of ``normalize_whitespace``, avoiding another regex pass."""
    return when(col(text) != "", _pieces(col(text))).otherwise(0)


def length_category(length_col: str) -> Column:
    """Categorize a word count as Short, Medium or Long."""
    word_count = col(length_col)
    return (
        when(word_count <= SHORT_REVIEW_WORDS, "Short")
        .when(word_count <= MEDIUM_REVIEW_WORDS, "Medium")
        .otherwise("Long")
    )


def has_control_characters(text: str) -> Column:
    """Return whether ``text`` contains a control character (below U+0020)."""
    return col(text).rlike(_CONTROL_CHAR_PATTERN)


def printable(text: str) -> Column:
    """Remove control characters (below U+0020), which break charts and exports. Return '' for null."""
    return regexp_replace(coalesce(text, lit("")), _CONTROL_CHAR_PATTERN, "")


def distinct_labels(labels: Column) -> Column:
    """Return the distinct non-blank elements of a string array."""
    return array_distinct(F.filter(labels, lambda label: trim(label) != ""))

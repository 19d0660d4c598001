"""Expressions for parsing numbers from strings and rounding them for reports."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    octet_length,
    regexp_extract,
    trim,
    try_divide,
    when,
)

from shelfspark.functions.reuse import built_once

_DECIMAL_PATTERN = r"^\s*[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_INTEGER_PATTERN = r"^\s*([+-]?\d+)(?:\.\d*)?\s*\z"


@built_once
def is_filled(text: str) -> Column:
    """Return whether ``text`` is non-null and contains a character other than a space."""
    return col(text).isNotNull() & (trim(text) != "")


@built_once
def decimal_value(text: str) -> Column:
    """Parse ``text`` as a finite double, ignoring surrounding whitespace. Return null if invalid."""
    parsed = col(text).try_cast("double")
    # Fast path: nearly all ratings are a single digit and can skip the regex.
    is_single_byte = octet_length(text) == 1
    return when(
        is_single_byte
        | (col(text).rlike(_DECIMAL_PATTERN) & (F.abs(parsed) < math.inf)),
        parsed,
    )


@built_once
def integer_value(text: str) -> Column:
    """Parse ``text`` as a 32-bit integer, truncating any fractional part. Return null if invalid."""
    return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("int")


def round_half_up(value: Column, decimals: int) -> Column:
    """Round half up, first rounding to 12 decimals so that floating-point error cannot round a tie down."""
    return F.round(F.round(value, 12), decimals)


@built_once
def mean_rating(total: str = "rating_sum", count: str = "review_count") -> Column:
    """Compute the mean rating from a sum and count, rounded to two decimals. Return null if the count is 0."""
    return round_half_up(try_divide(total, count), 2)

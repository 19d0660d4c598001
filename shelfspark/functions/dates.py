"""Review date expressions, independent of the session's time zone and time parser policy."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    find_in_set,
    floor,
    lit,
    substring,
    try_make_timestamp,
    unix_seconds,
    when,
)

from shelfspark.functions.reuse import built_once

# Timestamp format in the raw dumps: weekday, month, day, local time, UTC offset and year.
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_UTC_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7])[0-5]\d|1800)"
_TIMESTAMP_PATTERN = (
    r"^[A-Za-z]{3} [A-Z][a-z]{2} \d\d \d\d:\d\d:[0-5]\d "
    + _UTC_OFFSET_PATTERN
    + r" (?!0000)\d{4}\z"
)
_SECONDS_PER_DAY = 86_400


@built_once
def review_instant(text: str) -> Column:
    """The instant in text like 'Tue Mar 04 21:07:09 -0800 2014'; null for other forms and impossible dates.

    The weekday is not checked against the date.
    """

    def parse_int(start: int, length: int = 2) -> Column:
        return substring(text, start, length).try_cast("int")

    month = find_in_set(substring(text, 5, 3), lit(",".join(_MONTHS)))
    timestamp = try_make_timestamp(
        parse_int(27, 4),
        month,
        parse_int(9),
        parse_int(12),
        parse_int(15),
        parse_int(18),
        substring(text, 21, 5),
    )
    return when(col(text).rlike(_TIMESTAMP_PATTERN), timestamp)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the UTC month of ``timestamp`` as 'YYYY-MM'."""
    return substring(utc_day(timestamp).cast("string"), 1, 7)

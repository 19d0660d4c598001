"""Key expressions for grouping, sorting and sampling rows."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from shelfspark.functions.reuse import built_once

# Deduplication key: rows that match on these columns (null-safe) are the same review.
REVIEW_KEY_COLUMNS = ("user_id", "book_id", "review_text", "date_added")

_UNIFORM_HASH_BUCKETS = 1 << 53


def sha256_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``, a compact substitute for equality comparisons."""
    return unhex(sha2(text, 256))


@built_once
def review_key() -> Column:
    """Hash a review's key columns, so that deduplication never shuffles or stores the text."""
    parts = []
    for col_name in REVIEW_KEY_COLUMNS:
        parts += [
            coalesce(octet_length(col_name), lit(-1)).cast("string"),
            col(col_name),
        ]
    return sha256_digest(concat_ws(":", *parts))


def nulls_last(value: Column) -> Column:
    """Build an ascending, nulls-last sort key for ``value`` that also works inside a struct or array."""
    return struct(value.isNull().alias("absent"), value.alias("value"))


def uniform_hash(salt: str, seed: int, *key_cols: str | Column) -> Column:
    """Hash ``key_cols`` to a deterministic uniform value in [0, 1). Different salts give independent values."""
    return (
        pmod(xxhash64(lit(salt), lit(seed), *key_cols), lit(_UNIFORM_HASH_BUCKETS))
        / _UNIFORM_HASH_BUCKETS
    )

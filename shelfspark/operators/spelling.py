"""Fuzzy-match typed titles to known titles without a cross join.

Both sides are expanded into *variants*: the full string, and the string with a wildcard for one character. Strings that
share a variant are at most one edit apart, so an equi-join on the variants finds them. Variants are never materialised
as strings. A variant's hash is the XOR of one hash per (position, character) pair, so a cumulative XOR gives the hashes
of all variants in time linear in the string length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lead,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_replace,
    split,
    trim,
    when,
    xxhash64,
)

from shelfspark.frames import scratch_table
from shelfspark.functions.keys import sha256_digest
from shelfspark.operators.ordering import first_per_key
from shelfspark.operators.skew import join_dimension

# Safe sentinels: normalised titles have no control characters. The end marker lets a wildcard follow the last character.
_GAP, _END = "\x00", "\x01"


def _normalize_title(title_col: str) -> Column:
    """Lowercase and trim a title, collapsing runs of whitespace and control characters into single spaces."""
    return lower(trim(regexp_replace(title_col, r"[\x00-\x20]+", " ")))


def _positional_hash(character: str | Column, offset: int = 0) -> Column:
    """Hash a character together with the current row's position plus ``offset``."""
    return xxhash64(col("place") + offset, character)


def _xor_hashes(*hashes: str | Column) -> Column:
    columns = (col(value) if isinstance(value, str) else value for value in hashes)
    return reduce(lambda left, right: left.bitwiseXOR(right), columns)


def _explode_character_hashes(df: DataFrame, key_col: str, title_col: str) -> DataFrame:
    """Return one row per character with its prefix hash and its suffix hashes at offsets 0, -1 and +1."""
    chars = posexplode(split(concat(_normalize_title(title_col), lit(_END)), "")).alias(
        "place", "character"
    )
    running_window = (
        Window.partitionBy(key_col)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def suffix_hash(offset: int) -> Column:
        return _xor_hashes(
            *(
                bit_xor(_positional_hash("character", offset)).over(w)
                for w in (full_window, running_window)
            )
        )

    return df.select(key_col, chars).withColumns(
        {
            "before": _xor_hashes(
                bit_xor(_positional_hash("character")).over(running_window),
                _positional_hash("character"),
            ),
            "after": suffix_hash(0),
            "after_closed_up": suffix_hash(-1),
            "after_moved_on": suffix_hash(1),
            "next": lead("character").over(
                Window.partitionBy(key_col).orderBy("place")
            ),
        }
    )


def find_closest_titles(typed_titles: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the closest title's ``edits`` and ``book_index`` for each distinct ``typed_title``, keyed by ``typed_key``.

    Case and whitespace are normalised first. A match allows at most one deletion, insertion, substitution or adjacent
    transposition; typed titles with no match are dropped. Ties go to the lowest index, which is the most rated book.
    """
    is_end = col("character") == _END
    wildcard_hash = _positional_hash(lit(_GAP))
    variant_hash = _xor_hashes(
        "before",
        when(is_end, _positional_hash("character")).otherwise(wildcard_hash),
        "after",
    )
    title_variants = _explode_character_hashes(titles, "book_index", "title").groupBy(
        variant_hash.alias("form")
    )

    transposition_hashes = (
        _positional_hash("next", 1),
        _positional_hash("next"),
        _positional_hash("character", 1),
    )
    edit_hashes = {
        "wrong": variant_hash,
        "missing": _xor_hashes(
            "before", wildcard_hash, _positional_hash("character", 1), "after_moved_on"
        ),
        "extra": when(~is_end, _xor_hashes("before", "after_closed_up")),
        "swapped": when(~is_end, _xor_hashes("before", "after", *transposition_hashes)),
    }
    variant = explode(
        map_from_arrays(lit(list(edit_hashes)), array(*edit_hashes.values()))
    ).alias("error", "form")
    edits = (~is_end | (col("error") != "wrong")).cast("int").alias("edits")
    typed_variants = (
        _explode_character_hashes(typed_titles, "typed_key", "typed_title")
        .select("*", variant)
        .select("typed_key", "form", edits)
    )
    # Materialise the variants: Spark cannot estimate how many each title has and would broadcast far too much data.
    title_variants = scratch_table(
        title_variants.agg(F.min("book_index").alias("book_index"))
    )
    match_cols = ["edits", "book_index"]
    return first_per_key(
        join_dimension(scratch_table(typed_variants.dropna()), title_variants, "form"),
        ["typed_key"],
        match_cols,
        match_cols,
    )


def suggest_titles(
    picks: DataFrame, titles: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each picked title missing from ``titles``, with its pick count and closest match, if any.

    ``reason`` is 'not_in_model' if ``catalog`` contains the exact title, otherwise 'misspelt' if there is a
    suggestion, otherwise 'unknown'.
    """
    counts = (
        picks.groupBy("title")
        .agg(count("*").alias("pick_count"))
        .join(titles, "title", "left_anti")
    )
    counts = counts.join(
        catalog.select("title", lit(True).alias("is_listed")).distinct(),
        "title",
        "left",
    )
    keyed_counts = counts.withColumn("typed_key", sha256_digest(col("title")))
    unmatched = scratch_table(keyed_counts.withColumnRenamed("title", "typed_title"))
    title_lookup = titles.select(
        "book_index", col("title").alias("suggested_title"), "book_id"
    )
    suggestions = join_dimension(
        scratch_table(find_closest_titles(unmatched, titles)),
        title_lookup,
        "book_index",
    )
    reason = (
        when(col("is_listed"), "not_in_model")
        .when(isnotnull("edits"), "misspelt")
        .otherwise("unknown")
    )
    return unmatched.join(suggestions, "typed_key", "left").select(
        "typed_title",
        "pick_count",
        "suggested_title",
        "book_id",
        "edits",
        reason.alias("reason"),
    )

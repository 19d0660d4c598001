"""Batch title search by word prefix.

Entries with the same words are deduplicated into one query. Each query is joined only to the titles that match its most
selective word, and those candidates are then filtered on the remaining words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    exists,
    explode,
    flatten,
    forall,
    least,
    left,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    substring,
    transform,
)

from shelfspark.frames import scratch_table
from shelfspark.functions.keys import sha256_digest
from shelfspark.operators.ordering import first_per_key, top_rows_per_key
from shelfspark.operators.skew import join_dimension

# Titles are indexed by word prefixes up to this length. Longer words are still compared in full.
_MAX_KEY_LENGTH = 12


def _words(text_col: str) -> Column:
    return sort_array(
        array_distinct(
            regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)
        )
    )


def _keys(word: Column) -> Column:
    prefix_lengths = sequence(lit(1), least(F.length(word), lit(_MAX_KEY_LENGTH)))
    return transform(prefix_lengths, lambda length: left(word, length))


def search_titles(entries: DataFrame, titles: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` matching titles in code point order, plus ``match_count``, per (entry_id, text) row.

    Text is lowercased and tokenised into runs of letters, marks and digits. A title matches if every query word is a
    prefix of one of its words. Entries with no words or no matches produce no rows.
    """
    tokenized = entries.select("entry_id", _words("text").alias("typed")).filter(
        size("typed") > 0
    )
    keyed_entries = scratch_table(
        tokenized.withColumn("question", sha256_digest(array_join("typed", " ")))
    )
    queries = scratch_table(keyed_entries.select("question", "typed").distinct())
    title_words = scratch_table(
        titles.select("title", "book_id", _words("title").alias("words"))
    )
    prefix_index = title_words.withColumn(
        "key", explode(array_distinct(flatten(transform("words", _keys))))
    )

    join_key = explode(
        transform("typed", lambda word: substring(word, 1, _MAX_KEY_LENGTH))
    )
    query_keys = queries.select("question", join_key.alias("key"))
    key_counts = join_dimension(
        query_keys, scratch_table(prefix_index.groupBy("key").count()), "key", "left"
    ).fillna(0)
    rarest_keys = first_per_key(
        key_counts, ["question"], ["count", "key"], ["key", "count"]
    ).filter(col("count") > 0)
    candidates = join_dimension(
        prefix_index,
        scratch_table(queries.join(rarest_keys.drop("count"), "question")),
        "key",
    )

    def is_word_prefix(prefix: Column) -> Column:
        return exists("words", lambda word: word.startswith(prefix))

    matches = candidates.filter(forall("typed", is_word_prefix)).select(
        "question", "title", "book_id"
    )
    match_counts = matches.groupBy("question").agg(F.count("*").alias("match_count"))
    results = scratch_table(
        top_rows_per_key(matches, ["question"], ["title"], count).join(
            match_counts, "question"
        )
    )
    entry_results = join_dimension(
        keyed_entries.select("entry_id", "question"), results, "question"
    )
    return entry_results.select("entry_id", "rank", "title", "book_id", "match_count")

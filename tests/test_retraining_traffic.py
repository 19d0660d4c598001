"""Tests that evaluating a model on an incoming batch shuffles only the reviews and vectors the batch references."""

import pyarrow.parquet as pq
import pytest

from shelfspark.frames import create_literal_df
from shelfspark.operators import sieve
from tests.support import to_sorted_rows


@pytest.mark.parametrize(("most_words", "most_rows"), [(1 << 20, 400), (1, 6000)])
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spread_spark, monkeypatch, most_words, most_rows
):
    monkeypatch.setattr(sieve, "_MOST_WORDS", most_words)
    rows = [(f"u{n}", n) for n in range(5000)] + [
        (None, 1),
        ("u1", None),
        (None, None),
        ("u0", 0),
    ]
    lookup_keys = rows[:5000:20] + rows[5000:]
    dfs = create_literal_df(spread_spark, rows, "a string, b long"), create_literal_df(
        spread_spark, lookup_keys, "a string, b int"
    )
    filtered_rows = to_sorted_rows(sieve.bloom_prefilter(*dfs, "a", "b"))
    assert [row for row in filtered_rows if row in lookup_keys] == to_sorted_rows(
        lookup_keys
    ) and len(filtered_rows) < most_rows

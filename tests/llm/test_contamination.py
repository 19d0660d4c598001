"""Test benchmark contamination detection against a brute-force sliding-window search."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspark.llm.arrays import TokenizedTexts
from shelfspark.llm.contamination import find_contamination, remove_contaminated
from shelfspark.llm.queries import benchmark_contamination, get_reference_sql
from shelfspark.llm.wu_manber import WuManber
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    run_sql,
    write_corpus,
)
from tests.support import assert_same_rows, to_sorted_rows

BENCHMARK_ITEM = generate_text(1, 40)
BENCHMARK = [
    *((item_id, generate_text(item_id, 40)) for item_id in range(1, 13)),
    *[
        (100, BENCHMARK_ITEM),
        (100, BENCHMARK_ITEM),
        (None, generate_text(13, 13)),
        (14, "Two, WORDS"),
        (15, "été"),
        (16, "?!"),
        (17, None),
    ],
]


def make_contaminated_documents():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        BENCHMARK_ITEM.upper().replace(" ", ",\n"),
        f"{generate_text(0, 30_000)} {BENCHMARK_ITEM}",
    ]
    for i in range(60):
        items = rng.sample(BENCHMARK[:15], 2)
        excerpts = (
            text.split()[rng.randrange(9) :][: rng.randint(10, 30)] for _, text in items
        )
        texts.append(
            " ".join(
                [generate_text(100 + i, rng.randrange(900)), *map(" ".join, excerpts)]
            )
        )
    return list(enumerate([*texts, generate_text(13, 13), "x two", "words x"]))


def build_matcher(patterns):
    words = TokenizedTexts.of(pa.array(patterns))
    return WuManber(
        words.column(), words.hashes(), words.offsets[:-1], np.diff(words.offsets)
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 2**32), st.integers(1, 9))
def test_matcher_finds_all_pattern_occurrences(seed, min_length):
    rng = random.Random(seed)
    patterns = [
        rng.choices("ab", k=min_length + rng.randrange(3))
        for _ in range(rng.randint(1, 6))
    ]
    texts = [rng.choices("aabbc", k=rng.choice([0, 3, 40, 600])) for _ in range(4)]
    words = TokenizedTexts.of(pa.array(map(" ".join, texts)))
    matches = build_matcher(map(" ".join, patterns)).occurrences(
        words.column(), words.hashes(), words.offsets
    )
    assert sorted(zip(*matches)) == [
        (offset + start, pattern_id)
        for offset, text in zip(words.offsets, texts)
        for start in range(len(text))
        for pattern_id, pattern in enumerate(patterns)
        if text[start : start + len(pattern)] == pattern
    ]


def test_matcher_skips_most_positions():
    matcher = build_matcher([generate_text(seed, 13) for seed in range(1, 500)])
    _, positions_checked = matcher.stops(
        TokenizedTexts.of(pa.array([generate_text(0, 50_000)])).hashes()
    )
    assert positions_checked < 50_000 / 8


def test_hash_collisions_do_not_cause_false_matches():
    hashes = TokenizedTexts.of(pa.array(["a b"])).hashes()
    words = TokenizedTexts.of(pa.array(["a c"]))
    assert not len(
        build_matcher(["a b"]).occurrences(words.column(), hashes, words.offsets)[0]
    )


@pytest.mark.parametrize("planted", [False, True])
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, planted):
    folder = (
        write_corpus(
            tmp_path, documents=make_contaminated_documents(), benchmark=BENCHMARK
        )
        if planted
        else sample_dir
    )
    assert_same_rows(
        benchmark_contamination(spark, folder),
        run_sql(folder, get_reference_sql("benchmark_contamination")),
    )


def test_partitioning_benchmark_does_not_change_results(spark):
    documents_df = make_dataframe(spark, "documents", make_contaminated_documents())
    benchmark_df = make_dataframe(spark, "benchmark", BENCHMARK)
    unpartitioned, partitioned = (
        find_contamination(documents_df, benchmark_df, part_bytes=size).collect()
        for size in (10**6, 900)
    )
    assert sorted(partitioned) == sorted(unpartitioned)


def test_removes_documents_with_at_least_five_percent_contamination(spark):
    rows = [
        (1, f"{BENCHMARK_ITEM} {generate_text(0, 760)}"),
        (None, BENCHMARK_ITEM),
        *[(2, f"{BENCHMARK_ITEM} {generate_text(0, 761)}"), (None, None)] * 2,
    ]
    documents_df = make_dataframe(spark, "documents", rows)
    clean_df = remove_contaminated(
        documents_df, make_dataframe(spark, "benchmark", BENCHMARK)
    )
    assert clean_df.columns == documents_df.columns
    assert to_sorted_rows(clean_df.select("doc_id", "text")) == to_sorted_rows(rows[2:])
    assert remove_contaminated(
        documents_df, make_dataframe(spark, "benchmark", [])
    ).count() == len(rows)

"""Test near-duplicate detection against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfspark.llm import near_duplicates, queries
from shelfspark.llm.components import connected_components
from shelfspark.llm.near_duplicates import (
    SimilarityConfig,
    find_duplicate_groups,
    remove_near_duplicates,
)
from shelfspark.llm.shingles import (
    CirculantMinHash,
    hash_shingles,
    count_shared_shingles,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_dataframe,
    generate_text,
    run_sql,
    without_broadcasts,
)
from tests.support import assert_same_rows, to_sorted_rows


def get_shingles(text, width):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def find_component_minimums(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts, similarity):
    shingle_sets = [get_shingles(text, similarity.shingle_words) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]
    min_ids = find_component_minimums(range(len(texts)), edges)
    return [
        (i, len(shingles), min_ids[i], min_ids[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def make_edge_case_corpus():
    """Build near-threshold clusters with and without their original, a chain, a shared passage and exact duplicates."""
    included_original = generate_text(1, 300)
    omitted_original = generate_text(2, 300)
    passage = generate_text(3, 90)
    chain = [generate_text(4, 200)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 3))
    texts = [
        included_original,
        *(replace_random_words(included_original, n, n % 14) for n in range(50)),
        *(replace_random_words(omitted_original, n, 1 + n % 8) for n in range(50)),
    ]
    texts += [
        *chain,
        *(f"{generate_text(100 + n, n)} {passage}" for n in range(50)),
        *[generate_text(5, 40)] * 100,
    ]
    texts += [
        included_original.upper(),
        generate_text(6, 30_000),
        replace_random_words(generate_text(6, 30_000), 0, 200),
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingle_counts_and_overlaps_match_python_reference(width):
    texts = [text or "" for text in make_edge_case_corpus()[:120] + EDGE_CASE_TEXTS]
    shingle_sets = [get_shingles(text, width) for text in texts]
    assert list(map(len, hash_shingles(pa.array(texts), width))) == list(
        map(len, shingle_sets)
    )
    assert count_shared_shingles(pa.array(texts), width).tolist() == [
        [len(a & b) for b in shingle_sets] for a in shingle_sets
    ]


def test_minhash_estimates_jaccard_similarity_using_circular_shifts():
    minhash = CirculantMinHash(4000)
    shingles = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    signature_a = minhash.signature(shingles[:4000])
    signature_b = minhash.signature(shingles[1000:])
    assert (signature_a == signature_b).mean() == pytest.approx(0.6, abs=0.03)
    for shift in (0, 1, 3999):
        assert (
            signature_a[shift]
            == np.roll(minhash.second, -shift)[
                minhash.first[shingles[:4000] >> 44]
            ].min()
        )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(3, 85, panel_weight=5000)],
    ids=["whole", "in panels"],
)
def test_duplicate_groups_match_brute_force(spark, similarity):
    session = spark if similarity == SimilarityConfig() else without_broadcasts(spark)
    texts = make_edge_case_corpus()
    groups_df = find_duplicate_groups(
        make_dataframe(session, "documents", enumerate(texts)), similarity
    )
    assert_same_rows(groups_df, brute_force_clusters(texts, similarity))


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words), " ".join(words[:85]), " ".join(words[16:])]
    groups_df = find_duplicate_groups(
        make_dataframe(spark, "documents", enumerate(texts)), SimilarityConfig(1, 85)
    )
    assert to_sorted_rows(groups_df) == [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 84, 2, True),
    ]


def test_documents_sharing_only_a_passage_are_not_paired(spark, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_across_panels")
    texts = [
        f"{generate_text(0, 100)} {generate_text(seed, 40)}" for seed in range(1, 300)
    ]
    groups_df = find_duplicate_groups(
        make_dataframe(spark, "documents", enumerate(texts)),
        SimilarityConfig(panel_weight=5000),
    )
    assert [row.kept for row in groups_df.collect()] == [True] * len(texts)


def test_variants_cluster_through_original_regardless_of_id_order(spark, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_across_panels")
    texts = [
        *(
            replace_random_words(generate_text(0, 400), seed, 4 + seed % 9)
            for seed in range(150)
        ),
        generate_text(0, 400),
    ]
    groups_df = find_duplicate_groups(
        make_dataframe(spark, "documents", enumerate(texts)),
        SimilarityConfig(panel_weight=5000),
    )
    assert_same_rows(groups_df, brute_force_clusters(texts, SimilarityConfig()))


def test_deduplicates_repeated_rows_and_preserves_null_ids(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_a),
        (3, text_b),
        (None, text_b),
        (4, None),
        (4, None),
        (5, None),
    ]
    documents_df = make_dataframe(spark, "documents", rows)
    deduplicated_df = remove_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, text_a), (3, text_b), (None, text_b), (4, None), (5, None)],
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(500), 500)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 999)),
        (5000, 5000),
        (1, None),
    ]
    edges += [
        (rng.randrange(1000, 1600), rng.randrange(1000, 1600)) for _ in range(400)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    min_ids = find_component_minimums(
        range(5001), [edge for edge in edges if None not in edge]
    )
    assert_same_rows(
        components_df, [pair for pair in min_ids.items() if pair[0] != pair[1]]
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries.get_reference_sql("near_duplicates"))
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)

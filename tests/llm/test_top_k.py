"""Tests for M-tree top-k search against brute-force scoring."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspark.llm import mtree, top_k
from shelfspark.llm.mtree import NO_SCORE, TopKSearch, bulk_load
from shelfspark.llm.queries import nearest_embeddings, get_reference_sql
from shelfspark.llm.top_k import quantize_embeddings, top_inner_products
from tests.llm.support import make_dataframe, run_sql, without_broadcasts, write_corpus
from tests.support import assert_same_rows, to_sorted_rows


def make_edge_case_vectors(rng, count, dim):
    """Generate signed integer vectors with many ties: about a third are identical and a tenth of the rest are zero."""
    vectors = rng.integers(-3, 4, (count, dim)) * rng.choice(
        [0, *[1] * 7, 5, 40], (count, 1)
    )
    vectors[rng.random(count) < 1 / 3] = rng.integers(-9, 9, dim)
    return vectors


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centroids = rng.normal(0, 100, (20, 16))
    return np.floor(rng.normal(centroids[rng.integers(0, 20, count)], 5))


def brute_force_top_k(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, int(scores[vec_id]))
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def run_search(vectors, num_queries, k):
    query_ids = np.arange(num_queries)
    search = TopKSearch(
        bulk_load(np.arange(len(vectors)), vectors),
        query_ids,
        vectors[query_ids],
        np.full(num_queries, NO_SCORE),
        k,
    )
    hits = np.argwhere(search.scores != NO_SCORE).tolist()
    return [
        (row, rank + 1, search.ids[row, rank], search.scores[row, rank])
        for row, rank in hits
    ], search.computed


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 2**32),
    st.integers(1, 300),
    st.integers(1, 5),
    st.integers(1, 25),
    st.sampled_from([1, 999_999]),
)
def test_single_tree_search_matches_brute_force(seed, count, dim, k, scale):
    rng = np.random.default_rng(seed)
    vectors = make_edge_case_vectors(rng, count, dim) * scale + rng.integers(
        0, min(scale, 3), (count, dim)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mtree, "_LEAF_ENTRIES", 3)
        patch.setattr(mtree, "_HALVINGS_PER_PAGE", 2)
        assert run_search(vectors, min(count, 20), k)[0] == brute_force_top_k(
            vectors, range(min(count, 20)), k
        )


def test_pruning_skips_most_inner_products_for_clustered_vectors():
    vectors = make_clustered_vectors(30_000).astype(np.int64)
    rows, num_products = run_search(vectors, 40, 10)
    assert rows == brute_force_top_k(vectors, range(40), 10)
    assert num_products < 0.35 * 40 * len(vectors)


def test_multi_tree_search_matches_brute_force(spark):
    vectors = make_edge_case_vectors(np.random.default_rng(1), 600, 4)
    embeddings = quantize_embeddings(
        make_dataframe(
            without_broadcasts(spark), "embeddings", enumerate(vectors.tolist())
        ),
        1,
    )
    result = top_inner_products(
        embeddings.filter("vec_id < 90"), embeddings, 7, tree_size=20, block_size=10
    )
    assert_same_rows(result, brute_force_top_k(vectors, range(90), 7))


def test_search_prunes_distant_trees(spark, monkeypatch):
    def search_spy(entries, visits, *args):
        visit_ratios.append(
            visits.count() / 100 / entries.select("tree").distinct().count()
        )
        return original_search(entries, visits, *args)

    original_search = top_k._searched
    visit_ratios = []
    vectors = make_clustered_vectors(4000)
    monkeypatch.setattr(top_k, "_searched", search_spy)
    embeddings = quantize_embeddings(
        make_dataframe(spark, "embeddings", enumerate(vectors.tolist())), 1
    )
    result = top_inner_products(
        embeddings.filter("vec_id < 100"), embeddings, 5, tree_size=100
    )
    assert_same_rows(result, brute_force_top_k(vectors, range(100), 5))
    assert sum(visit_ratios) < 0.35


def test_handles_duplicate_ids_mixed_dimensions_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (1, [9, 9]),
        (2, [3]),
        (3, []),
        (None, [5, 5]),
        (4, [3e30, 1]),
    ]
    embeddings = quantize_embeddings(make_dataframe(spark, "embeddings", rows), 1)
    assert to_sorted_rows(
        top_inner_products(embeddings.filter("vec_id = 1"), embeddings, 20)
    ) == [(1, 1, 2, 3), (1, 2, 3, 0)]


@pytest.mark.parametrize("awkward", [False, True])
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, awkward):
    vectors = (make_edge_case_vectors(np.random.default_rng(2), 200, 3) / 100).tolist()
    vectors[40:44] = [None, [1, None, 1], [1, 1, float("nan")], [float("inf"), 1, 1]]
    folder = (
        write_corpus(tmp_path, embeddings=list(enumerate(vectors, -20)))
        if awkward
        else sample_dir
    )
    assert_same_rows(
        nearest_embeddings(spark, folder),
        run_sql(folder, get_reference_sql("nearest_embeddings")),
    )

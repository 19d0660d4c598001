"""Test vector search against brute-force scoring of every query-item pair."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspark.operators import vector_blocks
from shelfspark.operators.matrices import to_list_array, normalize_rows
from shelfspark.operators.vector_blocks import ItemBlocks, QueryBatch
from shelfspark.operators.vector_search import (
    BroadcastIndex,
    ShardedIndex,
    top_k_per_query,
    index_vectors,
    search_within_groups,
)
from tests.support import assert_same_rows, to_sorted_rows


def make_edge_case_vectors(rng, count, dimensions=6):
    """Generate mixed-sign vectors with many ties: about a third are identical and about a tenth are zero."""
    vectors = (
        rng.integers(-2, 5, (count, dimensions))
        / 4
        * rng.choice([0, *[1] * 7, 4, 64], (count, 1))
    )
    vectors[rng.random(count) < 1 / 3] = rng.integers(0, 300, dimensions)
    return vectors


def brute_force_top_k(queries, items, k, is_allowed=lambda query, item: True):
    """Return each query's top k allowed items as (query, rank, item, score) rows, using row indices as IDs."""
    rows = []
    for query, scores in enumerate(queries @ items.T):
        top_items = [
            int(item)
            for item in np.argsort(-scores, kind="stable")
            if is_allowed(query, item)
        ][:k]
        rows += [
            (query, rank, item, float(scores[item]))
            for rank, item in enumerate(top_items, 1)
        ]
    return rows


def make_query_batch(vectors, k, excluded=None, slack=0.0):
    excluded = excluded or [[] for _ in vectors]
    return pa.record_batch(
        {
            "query": np.arange(len(vectors)),
            "vector": to_list_array(vectors),
            "excluded": pa.array(excluded, pa.list_(pa.int64())),
            "floor": np.full(len(vectors), -np.inf),
            "slack": np.full(len(vectors), slack),
            "depth": [k + len(items) for items in excluded],
        }
    )


def make_vector_table(id_column, vectors, **columns):
    """Build an Arrow table of vectors in descending ID order to catch any dependence on row order."""
    return pa.table(
        {
            id_column: np.arange(len(vectors)),
            "vector": to_list_array(vectors),
            **columns,
        }
    )[::-1]


def search_blocks(items, queries, k):
    return pa.Table.from_batches(
        ItemBlocks(make_vector_table("item", items), "item").answer(
            queries, ["query"], k
        )
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 2**32),
    st.integers(1, 150),
    st.integers(1, 12),
    st.integers(1, 6),
    st.booleans(),
)
def test_block_search_returns_exact_top_k(seed, count, k, dimensions, continuous):
    rng = np.random.default_rng(seed)
    items = (
        rng.normal(size=(count, dimensions))
        if continuous
        else make_edge_case_vectors(rng, count, dimensions)
    )
    queries = make_edge_case_vectors(rng, 25, dimensions)
    excluded = [
        list(np.flatnonzero(rng.random(count + 3) < rng.choice([0, 0.1, 0.9, 1])))
        for _ in queries
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(vector_blocks, "BLOCK_SIZE", 4)
        patch.setattr(vector_blocks, "_QUERIES_AT_ONCE", 11)
        patch.setattr(vector_blocks, "_CANDIDATES_AT_ONCE", 50)
        result = search_blocks(items, make_query_batch(queries, k, excluded), k)
    assert_same_rows(
        result,
        brute_force_top_k(
            queries, items, k, lambda query, item: item not in excluded[query]
        ),
    )


def test_ranking_is_correct_for_scores_indistinguishable_in_float32():
    items = 1 + np.random.default_rng(0).permutation(3000)[:, None] * 1e-12 * np.ones(4)
    queries = np.ones((1, 4))
    assert_same_rows(
        search_blocks(items, make_query_batch(queries, 5), 5),
        brute_force_top_k(queries, items, 5),
    )


def test_search_handles_norms_spanning_many_orders_of_magnitude():
    rng = np.random.default_rng(5)
    items = rng.normal(size=(5000, 3)) * 10.0 ** rng.integers(-30, 30, (5000, 1))
    items = np.abs(items)
    queries = rng.normal(size=(60, 3)) * 10.0 ** rng.integers(-30, 30, (60, 1))
    assert_same_rows(
        search_blocks(items, make_query_batch(queries, 5), 5),
        brute_force_top_k(queries, items, 5),
    )


def test_slack_bounds_approximation_error():
    rng = np.random.default_rng(1)
    items = normalize_rows(rng.gamma(0.6, size=(20_000, 10)))
    queries = rng.gamma(0.6, size=(300, 10))
    approx_rows = to_sorted_rows(
        search_blocks(items, make_query_batch(queries, 5, slack=0.4), 5)
    )
    exact_rows = to_sorted_rows(brute_force_top_k(queries, items, 5))
    assert [row[2] for row in approx_rows] != [row[2] for row in exact_rows]
    assert all(
        approx[3] >= 0.6 * exact[3]
        for approx, exact in zip(approx_rows, exact_rows, strict=True)
    )


def test_most_blocks_are_pruned_even_when_all_norms_are_equal():
    items = normalize_rows(np.random.default_rng(2).gamma(0.5, size=(100_000, 10)))
    blocks = ItemBlocks(make_vector_table("item", items), "item")
    queries = QueryBatch(make_query_batch(items[:50], 10))
    queries.bars[:] = np.sort(items[:50] @ items.T)[:, -10]
    num_visits = sum(len(rows) for _, rows in blocks.boxes.further_visits(queries))
    assert num_visits < 0.15 * 50 * len(blocks.blocks)


@pytest.mark.parametrize(
    ("session", "kind"), [("spark", BroadcastIndex), ("spread_spark", ShardedIndex)]
)
def test_index_excludes_seen_items_per_query(request, session, kind):
    spark = request.getfixturevalue(session)
    rng = np.random.default_rng(3)
    items = make_edge_case_vectors(rng, 150)
    queries = make_edge_case_vectors(rng, 60)
    seen_mask = rng.random((60, 150)) < rng.choice([0, 0.3, 0.97, 1], (60, 1))
    seen_df = spark.createDataFrame(
        pa.table(dict(zip(("query", "item"), np.nonzero(seen_mask))))
    )

    index = index_vectors(
        spark.createDataFrame(make_vector_table("item", items)), "item"
    )
    result_df = index.search(
        spark.createDataFrame(make_vector_table("query", queries)), "query", 9, seen_df
    )

    assert isinstance(index, kind)
    assert_same_rows(
        result_df,
        brute_force_top_k(
            queries, items, 9, lambda query, item: not seen_mask[query, item]
        ),
    )


def test_sharded_search_of_large_group_returns_exact_top_k(spread_spark):
    rng = np.random.default_rng(4)
    items = make_edge_case_vectors(rng, 90)
    queries = make_edge_case_vectors(rng, 50)
    item_groups = rng.choice([*"aaaabc"], 90)
    query_groups = rng.choice([*"aaaabd"], 50)
    candidates_df = search_within_groups(
        spread_spark.createDataFrame(
            make_vector_table("query", queries, group=query_groups)
        ),
        spread_spark.createDataFrame(
            make_vector_table("item", items, group=item_groups)
        ),
        "group",
        "query",
        "item",
        3,
    )
    expected = brute_force_top_k(
        queries, items, 3, lambda query, item: query_groups[query] == item_groups[item]
    )
    assert_same_rows(top_k_per_query(candidates_df, "query", "item", 3), expected)

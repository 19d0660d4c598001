"""Tests for the sharded vector search used to count hybrid recommendation hits without searching for every user."""

import pytest
from shelfspark.operators.vector_search import _compute_slices_per_shard, index_vectors
from shelfspark.sources.model_store import load_model
from tests.support import to_sorted_rows


def test_hot_shard_queries_are_split_across_cores(spark):
    routes_df = spark.range(40_010).selectExpr("id div 40000 AS _shard")
    assert to_sorted_rows(_compute_slices_per_shard(routes_df)) == [
        (0, min(10, spark.sparkContext.defaultParallelism)),
        (1, 1),
    ]


def test_min_score_threshold_applies_to_every_shard(spread_spark):
    items_df = spread_spark.range(1, 41).selectExpr(
        "id AS item", "array(double(id)) AS vector"
    )
    queries_df = spread_spark.range(1).selectExpr(
        "id AS query", "array(1.0D) AS vector", "31.5D AS floor"
    )
    results_df = index_vectors(items_df, "item").search(queries_df, "query", 10)
    assert to_sorted_rows(results_df.select("rank", "item")) == [
        (rank, 41 - rank) for rank in range(1, 10)
    ]

"""Exact top-k maximum inner product search over a forest of M-trees.

Vectors are clustered into regions by direction, and each region is split into trees of bounded size. A query first
searches one tree in its nearest region. Its k-th score there is a lower bound, used to prune regions that cannot reach it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from shelfspark.frames import (
    scratch_table,
    create_literal_df,
    repartition_by_input_size,
)
from shelfspark.functions.keys import uniform_hash
from shelfspark.llm.arrays import lengths_to_offsets, concat_ranges, to_struct_array
from shelfspark.llm.batches import apply_batched_udf
from shelfspark.llm.mtree import (
    ENTRY_SCHEMA,
    NO_SCORE,
    TopKSearch,
    bulk_load,
    to_padded_matrix,
)
from shelfspark.llm.rows import expand_struct
from shelfspark.operators.matrices import normalize_rows, row_norms
from shelfspark.operators.ordering import top_rows_per_key
from shelfspark.operators.skew import join_dimension
from shelfspark.session import broadcast_value

_MAX_REGIONS = 4096
_VISIT_BATCH_SIZE = 1 << 16
# Inner products of vectors below this squared norm fit in 64 bits.
_MAX_SQUARED_NORM = 2.0**62
_ANGLE_MARGIN = 1e-6
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each valid ``embedding`` as floor(scale * x), returning ``vec_id`` and ``vector``.

    Drops rows with a null id, a null vector, a null or non-finite component, or a norm large enough that scores could
    overflow. Duplicate ids keep the lexicographically smallest vector. Other columns are ignored.
    """
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    squared_norm = aggregate(
        scaled, lit(0.0), lambda total, component: total + component * component
    )
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    vectors = valid_df.select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    tree_size: int = 8192,
    block_size: int = 2048,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as (query_id, rank, vec_id, score), with 1-based ranks.

    Both inputs must be in the format returned by ``quantize_embeddings``. A query never matches its own id, ties go to
    the smaller id, and shorter vectors are zero-padded. A task holds about ``tree_size`` candidates and ``block_size`` queries.
    """
    spark = candidates.sparkSession
    # Among duplicate vectors, only the first k + 1 can appear in a result.
    candidates = scratch_table(
        top_rows_per_key(
            candidates.select("vec_id", "vector"), ["vector"], ["vec_id"], k + 1
        )
    )
    queries = scratch_table(queries.select(col("vec_id").alias("query_id"), "vector"))
    total = candidates.count()
    if not total:
        return create_literal_df(spark, [], _RESULT_SCHEMA)
    width = (
        candidates.select("vector")
        .union(queries.select("vector"))
        .agg(F.max(size("vector")))
        .first()[0]
    )
    entries, regions = _build_forest(candidates, total, max(width, 1), tree_size)
    broadcast_regions = broadcast_value(spark, regions)

    def route_queries(query_df: DataFrame, at_home: bool) -> DataFrame:
        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                visit
                for batch in batches
                for visit in broadcast_regions.value.visits(batch, at_home)
            )

        return query_df.mapInArrow(
            route_batches, "query_id long, vector array<long>, floor long, tree long"
        )

    home_visits = route_queries(
        queries.withColumn("floor", lit(NO_SCORE)), at_home=True
    )
    home_matches = scratch_table(
        _searched(entries, home_visits, k, regions.width, block_size)
    )
    lower_bounds = home_matches.groupBy("query_id").agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    bounded_queries = queries.join(lower_bounds, "query_id", "left").withColumn(
        "floor", coalesce("floor", lit(NO_SCORE))
    )
    matches = home_matches.union(
        _searched(
            entries,
            route_queries(bounded_queries, at_home=False),
            k,
            regions.width,
            block_size,
        )
    )
    top_matches = top_rows_per_key(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _build_forest(
    candidates: DataFrame, total: int, width: int, tree_size: int
) -> tuple[DataFrame, _RegionIndex]:
    """Build the entries of all trees and their region index. The sampled axes affect partitioning, not results."""
    num_regions = min(math.ceil(2 * total / tree_size), _MAX_REGIONS)
    sample_key = uniform_hash("axis", 0, "vec_id")
    sample = (
        candidates.filter(sample_key < (2 * num_regions + 100) / total)
        .orderBy(sample_key)
        .limit(num_regions)
        .toArrow()
    )
    axes = normalize_rows(to_padded_matrix(sample["vector"], width).astype(float))
    broadcast_axes = broadcast_value(candidates.sparkSession, axes)

    def assign_regions(column: pa.Array) -> pa.Array:
        vectors = to_padded_matrix(column, width).astype(float)
        angles = _compute_angles(vectors, broadcast_axes.value)
        return to_struct_array(
            region=angles.argmin(axis=1),
            angle=angles.min(axis=1),
            length=row_norms(vectors),
        )

    def build_tree(key: tuple, members: pa.Table) -> pa.Table:
        members = members.sort_by("vec_id")
        entries = bulk_load(
            members["vec_id"].to_numpy(), to_padded_matrix(members["vector"], width)
        )
        return entries.append_column("tree", pa.repeat(key[0], len(entries)))

    assignment_schema = "region int, angle double, length double"
    assigned_df = expand_struct(
        candidates,
        apply_batched_udf(
            candidates,
            assign_regions,
            assignment_schema,
            col("vector"),
            size=_VISIT_BATCH_SIZE,
        ),
    )
    region_stats = assigned_df.groupBy("region").agg(
        ceil(count("*") / tree_size).alias("trees"),
        F.max("angle").alias("angle"),
        F.max("length").alias("length"),
    )
    region_stats = region_stats.toArrow().sort_by("region")
    regions = _RegionIndex(axes[region_stats["region"].to_numpy()], region_stats)
    layout = list(
        zip(
            region_stats["region"].to_pylist(),
            regions.first_trees.tolist(),
            regions.trees.tolist(),
        )
    )
    layout = broadcast(
        create_literal_df(
            candidates.sparkSession, layout, "region int, first long, trees long"
        )
    )
    tree_id = col("first") + pmod(xxhash64("vec_id"), col("trees"))
    members = repartition_by_input_size(
        assigned_df.join(layout, "region").select(
            tree_id.alias("tree"), "vec_id", "vector"
        ),
        "tree",
    )
    return (
        scratch_table(
            members.groupBy("tree").applyInArrow(
                build_tree, f"{ENTRY_SCHEMA}, tree long"
            )
        ),
        regions,
    )


def _searched(
    entries: DataFrame, visits: DataFrame, k: int, width: int, block_size: int
) -> DataFrame:
    """Return the top matches for each (query, tree) pair. Heavily queried trees are replicated per query block."""

    def search_tree(tree: pa.Table, query_block: pa.Table) -> pa.Table:
        query_ids = query_block["query_id"].to_numpy()
        if not len(query_ids):
            return pa.table(dict.fromkeys(("query_id", "vec_id", "score"), query_ids))
        top_k = TopKSearch(
            tree,
            query_ids,
            to_padded_matrix(query_block["vector"], width),
            query_block["floor"].to_numpy(),
            k,
        )
        matches = pa.table(
            {
                "query_id": np.repeat(query_ids, k),
                "vec_id": top_k.ids.ravel(),
                "score": top_k.scores.ravel(),
            }
        )
        return matches.filter(top_k.scores.ravel() != NO_SCORE)

    block_counts = scratch_table(
        visits.groupBy("tree").agg(ceil(count("*") / block_size).alias("blocks"))
    )
    blocks = join_dimension(visits, block_counts, "tree").withColumn(
        "block", pmod(xxhash64("query_id"), col("blocks"))
    )
    trees = entries.join(block_counts, "tree").withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    trees, blocks = (
        repartition_by_input_size(df.drop("blocks"), "tree", "block").groupBy(
            "tree", "block"
        )
        for df in (trees, blocks)
    )
    return trees.cogroup(blocks).applyInArrow(
        search_tree, "query_id long, vec_id long, score long"
    )


def _compute_angles(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(normalize_rows(vectors) @ axes.T, -1, 1))


class _RegionIndex:
    """Top-level index over the forest, storing each region's axis, maximum angle and maximum norm."""

    def __init__(self, axes: np.ndarray, region_stats: pa.Table):
        self._axes, self.width = axes, axes.shape[1]
        self._widest, self._longest, self.trees = (
            region_stats[name].to_numpy() for name in ("angle", "length", "trees")
        )
        self.first_trees = lengths_to_offsets(self.trees)[:-1]

    def visits(
        self, queries: pa.RecordBatch, at_home: bool
    ) -> Iterator[pa.RecordBatch]:
        """Pair each query with its home ``tree`` if ``at_home``, else with every other tree that may reach its ``floor``."""
        batch_size = max(
            _VISIT_BATCH_SIZE // (len(self.trees) if at_home else self.trees.sum()), 1
        )
        for batch in (
            queries[start : start + batch_size]
            for start in range(0, len(queries), batch_size)
        ):
            vectors = to_padded_matrix(batch["vector"], self.width).astype(float)
            angles = _compute_angles(vectors, self._axes)
            nearest_regions = angles.argmin(axis=1)
            home_trees = (
                self.first_trees[nearest_regions]
                + batch["query_id"].to_numpy() % self.trees[nearest_regions]
            )
            if at_home:
                yield batch.append_column("tree", pa.array(home_trees))
                continue
            max_cosines = (
                np.cos(np.clip(angles - self._widest - _ANGLE_MARGIN, 0, np.pi / 2))
                + _ANGLE_MARGIN
            )
            upper_bounds = row_norms(vectors)[:, None] * self._longest * max_cosines
            rows, region_ids = np.nonzero(
                upper_bounds >= batch["floor"].to_numpy()[:, None]
            )
            rows = np.repeat(rows, self.trees[region_ids])
            tree_ids = concat_ranges(
                self.first_trees[region_ids], self.trees[region_ids]
            )
            is_unvisited = tree_ids != home_trees[rows]
            yield batch.take(rows[is_unvisited]).append_column(
                "tree", pa.array(tree_ids[is_unvisited])
            )

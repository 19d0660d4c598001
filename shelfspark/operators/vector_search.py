"""Top-k maximum inner product search without a cross join.

Items have an id column, a ``vector`` and any other columns to include in the result. Queries have an id column,
a ``vector``, any passthrough columns, and optionally

- ``excluded``: a short list of item ids to exclude from the query's results;
- ``floor``: a score threshold below which items may be omitted;
- ``slack``: the relative error allowed compared with the exact result. The default, 0, is an exact search.

Results have the passthrough columns, a 1-based ``rank``, the item columns and ``score``. Ties go to the lowest id.

Items are broadcast if their measured size is small enough. Otherwise they are sharded: each query probes the shard with
the highest estimated score first, and is then routed only to the shards that could improve on that result.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from shelfspark.errors import InputError
from shelfspark.frames import (
    checkpoint,
    scratch_table,
    repartition_by_input_size,
    estimate_num_partitions,
)
from shelfspark.functions.vectors import dot, aggregate_elementwise
from shelfspark.limits import Limits
from shelfspark.operators.matrices import to_matrix
from shelfspark.operators.ordering import with_row_number, top_rows_per_key
from shelfspark.operators.skew import join_dimension
from shelfspark.operators.vector_blocks import (
    BoundingBoxes,
    ItemBlocks,
    QueryBatch,
    BlockProbes,
)
from shelfspark.session import broadcast_value, get_shuffle_partitions

# ``floor`` is the score threshold that a query has already reached. ``depth`` is k plus its number of excluded items.
_SEARCH_COLUMNS = ("vector", "excluded", "floor", "slack", "depth")
# Caps the metadata collected and broadcast for a sharded index, regardless of the item count.
_MAX_SHARDS = 20_000
# Items are sharded by norm first, in buckets of this relative width.
_NORM_BUCKET_WIDTH = 0.05
# Number of queries needed to justify replicating a shard to another task and indexing it there.
_MIN_QUERIES_PER_TASK = 4096


def index_vectors(items: DataFrame, item_id: str) -> VectorIndex:
    """Build a reusable index over ``items``, either broadcast or sharded depending on their size."""
    items = scratch_table(items)
    row_bytes = size("vector") * 8 + octet_length(
        to_json(struct(*items.drop("vector").columns))
    )
    count, dimensions, total_bytes = items.agg(
        F.count("*"), F.max(size("vector")), F.sum(row_bytes)
    ).first()
    if not count or total_bytes <= Limits.of(items.sparkSession).broadcast_vector_bytes:
        return BroadcastIndex(items, item_id)
    return ShardedIndex(items, item_id, count, dimensions)


class VectorIndex(ABC):
    """Base class for searchable indexes of item vectors."""

    def __init__(self, items: DataFrame, item_id: str):
        self.items = items
        self.item_id = item_id

    @abstractmethod
    def search(
        self, queries: DataFrame, query_id: str, k: int, seen: DataFrame | None = None
    ) -> DataFrame:
        """Return each query's top ``k`` items, excluding those paired with it in ``seen``.

        ``seen`` holds distinct (query id, item id) pairs of indexed items, with no limit on the number per query.
        """

    def search_in_order(self, queries: DataFrame, query_id: str, k: int) -> DataFrame:
        """Run ``search`` and return the results sorted by query and rank."""
        return checkpoint(self.search(queries, query_id, k)).orderBy(query_id, "rank")


class BroadcastIndex(VectorIndex):
    """An index broadcast to every executor, so that searches run map-side and results need no shuffle."""

    def __init__(self, items: DataFrame, item_id: str):
        super().__init__(items, item_id)
        table = items.toArrow()
        self._blocks = broadcast_value(
            items.sparkSession, ItemBlocks(table, item_id) if table else None
        )

    def search(
        self, queries: DataFrame, query_id: str, k: int, seen: DataFrame | None = None
    ) -> DataFrame:
        prepared = repartition_by_input_size(
            _prepare_queries(queries, self.items, self.item_id, k), query_id
        )
        if seen is not None:
            # Exclusion lists are bounded by the item count, which is known to be small.
            prepared = _with_exclusions(
                prepared,
                repartition_by_input_size(seen, query_id),
                [query_id],
                self.item_id,
                k,
            )
        return self._answer(prepared, k)

    def search_in_order(self, queries: DataFrame, query_id: str, k: int) -> DataFrame:
        # Results preserve query order, so sort the queries, which are much smaller.
        prepared = _prepare_queries(queries, self.items, self.item_id, k)
        return self._answer(
            prepared.repartitionByRange(
                estimate_num_partitions(prepared), query_id
            ).sortWithinPartitions(query_id),
            k,
        )

    def _answer(self, queries: DataFrame, k: int) -> DataFrame:
        passthrough_cols = _passthrough_columns(queries)
        blocks = self._blocks

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if blocks.value:
                    yield from blocks.value.answer(batch, passthrough_cols, k)

        return queries.mapInArrow(
            search_partition, _result_schema(queries, passthrough_cols, self.items)
        )


class ShardedIndex(VectorIndex):
    """An index split into equal-sized shards by vector norm and direction. Only shard bounding boxes are broadcast."""

    def __init__(self, items: DataFrame, item_id: str, count: int, dimensions: int):
        super().__init__(items, item_id)
        shard_size = max(
            Limits.of(items.sparkSession).shard_items, math.ceil(count / _MAX_SHARDS)
        )
        norm = col("_length")
        is_large = transform(
            "vector",
            lambda value: when(value > norm / dimensions**0.5, "1").otherwise("0"),
        )
        sort_keys = {
            "_band": -F.round(log(norm) / _NORM_BUCKET_WIDTH),
            "_large_values": array_join(is_large, ""),
            "_hash": xxhash64("vector"),
        }
        keyed_items = items.withColumn(
            "_length", sqrt(dot("vector", "vector", dimensions))
        ).withColumns(sort_keys)
        # Sharding by row number over a total order avoids skew, even when a third of the items have the same vector.
        numbered_items = with_row_number(
            keyed_items, [*map(asc_nulls_last, sort_keys), item_id], "_place"
        )
        numbered_items = numbered_items.withColumn(
            "_shard", expr(f"_place div {shard_size}")
        )
        self._shards = numbered_items.select("_shard", *items.columns)

        agg_names = ("min", "max", "avg")
        shard_stats = numbered_items.groupBy("_shard").agg(
            *(
                aggregate_elementwise(agg_name, "vector", dimensions).alias(agg_name)
                for agg_name in agg_names
            ),
            F.max(norm).alias("longest"),
            F.count("*").alias("size"),
            F.min(item_id).alias("lowest_id"),
        )
        table = shard_stats.toArrow().sort_by("_shard")
        boxes = BoundingBoxes(
            *(to_matrix(table[c]) for c in agg_names),
            table["longest"].to_numpy(),
            table["size"].to_numpy(),
        )
        self._map = broadcast_value(
            items.sparkSession, (boxes, pc.sort_indices(table["lowest_id"]).to_pylist())
        )

    def search(
        self, queries: DataFrame, query_id: str, k: int, seen: DataFrame | None = None
    ) -> DataFrame:
        passthrough_cols = _passthrough_columns(queries)
        prepared = _prepare_queries(queries, self.items, self.item_id, k)
        if seen is not None:
            shard_lookup = self._shards.select(self.item_id, "_shard")
            seen = checkpoint(
                join_dimension(checkpoint(seen), shard_lookup, self.item_id)
            )
            prepared = prepared.join(
                seen.groupBy(query_id).agg(F.count("*").alias("_seen")),
                query_id,
                "left",
            )
            prepared = prepared.withColumn(
                "depth", col("depth") + coalesce("_seen", lit(0))
            ).drop("_seen")
        prepared = checkpoint(repartition_by_input_size(prepared, query_id))

        def probe_shards(routes: DataFrame) -> DataFrame:
            # Safe to broadcast: there is one row per shard, and the shard count is capped.
            slice_counts = broadcast(checkpoint(_compute_slices_per_shard(routes)))
            if seen is not None:
                # Per-shard exclusion lists are bounded by the shard size, even for a reader who has seen every item.
                routes = _with_exclusions(
                    routes, seen, [query_id, "_shard"], self.item_id, k
                )
            routes = routes.join(slice_counts, "_shard")
            shards = self._shards.join(slice_counts, "_shard")
            return _search_shards(
                routes, shards, query_id, self.item_id, passthrough_cols, k
            )

        first_pass = checkpoint(probe_shards(self._routes(prepared, first=True)))
        kth_scores = first_pass.filter(col("rank") == k).select(
            query_id, col("score").alias("_reached")
        )
        threshold = greatest("floor", nanvl("_reached", "floor"))
        updated_queries = (
            prepared.join(kth_scores, query_id, "left")
            .withColumn("floor", threshold)
            .drop("_reached")
        )
        second_pass = probe_shards(
            self._routes(
                repartition_by_input_size(updated_queries, query_id), first=False
            )
        )
        return top_k_per_query(
            first_pass.unionByName(second_pass), query_id, self.item_id, k
        )

    def _routes(self, queries: DataFrame, first: bool) -> DataFrame:
        """Return one row per query and ``_shard`` to probe, for the first pass if ``first`` and the second otherwise."""
        shard_map = self._map

        def generate_probes(query_batch: QueryBatch) -> BlockProbes:
            boxes, shards_by_min_id = shard_map.value
            if not first:
                yield from boxes.further_visits(query_batch)
                return
            yield from boxes.first_visits(query_batch)
            # All items tie for a zero vector, so it needs only the shards with the lowest ids.
            for rank, shard in enumerate(
                shards_by_min_id[
                    : query_batch.depths[query_batch.is_zero].max(initial=0)
                ]
            ):
                yield shard, np.flatnonzero(
                    query_batch.is_zero & (query_batch.depths > rank)
                )

        def route_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard, rows in generate_probes(QueryBatch(batch)):
                    yield batch.take(rows).append_column(
                        "_shard", pa.repeat(shard, len(rows))
                    )

        return queries.mapInArrow(
            route_partition, StructType(list(queries.schema)).add("_shard", "long")
        )


def search_within_groups(
    queries: DataFrame,
    items: DataFrame,
    group_col: str,
    query_id: str,
    item_id: str,
    k: int,
) -> DataFrame:
    """Return candidates that include each query's top ``k`` among the items with the same ``group_col`` value.

    Large groups are split into shards that each return their own top ``k``; merge them with ``top_k_per_query``.
    Both inputs are read several times.
    """
    limits = Limits.of(items.sparkSession)
    shard_counts = items.groupBy(group_col).agg(
        ceil(F.count("*") / limits.shard_items).alias("_pieces")
    )
    slice_counts = queries.groupBy(group_col).agg(
        ceil(F.count("*") / limits.slice_queries).alias("_slices")
    )
    split_counts = checkpoint(shard_counts.join(slice_counts, group_col))

    def assign_shards(df: DataFrame, salt: Column) -> DataFrame:
        salted = join_dimension(df, split_counts, group_col).withColumn("_piece", salt)
        return salted.withColumn("_shard", concat_ws(":", "_piece", group_col)).drop(
            group_col, "_piece", "_pieces"
        )

    shards = assign_shards(items, pmod(xxhash64(item_id), col("_pieces")))
    routes = assign_shards(
        _prepare_queries(queries, items, item_id, k), _explode_range("_pieces")
    )
    return _search_shards(
        routes,
        shards,
        query_id,
        item_id,
        _passthrough_columns(queries.drop(group_col)),
        k,
    )


def top_k_per_query(
    candidates: DataFrame, query_id: str, item_id: str, k: int
) -> DataFrame:
    """Re-rank each query's candidates and return the top ``k``."""
    return top_rows_per_key(candidates, [query_id], [desc("score"), asc(item_id)], k)


def _compute_slices_per_shard(routes: DataFrame) -> DataFrame:
    """Compute the query slices each shard needs to bound task size and maintain parallelism when one shard is hot."""
    spark = routes.sparkSession
    query_count = F.count("*")
    parallelism = least(
        ceil(query_count / _MIN_QUERIES_PER_TASK),
        lit(spark.sparkContext.defaultParallelism),
    )
    num_slices = greatest(
        ceil(query_count / Limits.of(spark).slice_queries), parallelism
    )
    return routes.groupBy("_shard").agg(num_slices.alias("_slices"))


def _search_shards(
    routes: DataFrame,
    shards: DataFrame,
    query_id: str,
    item_id: str,
    passthrough_cols: list[str],
    k: int,
) -> DataFrame:
    """Return the top ``k`` per query and ``_shard``, hashing queries into ``_slices`` that each get a shard replica."""
    cogroup_keys = ("_shard", "_slice")
    sliced_queries = routes.withColumn(
        "_slice", pmod(xxhash64(query_id), col("_slices"))
    )
    sliced_queries = sliced_queries.select(
        *cogroup_keys, *passthrough_cols, *_SEARCH_COLUMNS
    ).repartition(get_shuffle_partitions(routes.sparkSession), *cogroup_keys)
    replicas = shards.withColumn("_slice", _explode_range("_slices"))
    item_cols = shards.drop("_shard", "_slices").columns

    def search_slice(queries: pa.Table, items: pa.Table) -> pa.Table:
        if not queries:
            return pa.table({})
        blocks = ItemBlocks(items.select(item_cols), item_id)
        return pa.Table.from_batches(
            blocks.answer(queries.combine_chunks().to_batches()[0], passthrough_cols, k)
        )

    schema = _result_schema(routes, passthrough_cols, shards.select(item_cols))
    return (
        sliced_queries.groupBy(*cogroup_keys)
        .cogroup(replicas.groupBy(*cogroup_keys))
        .applyInArrow(search_slice, schema)
    )


def _explode_range(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))


def _passthrough_columns(queries: DataFrame) -> list[str]:
    return [name for name in queries.columns if name not in _SEARCH_COLUMNS]


def _prepare_queries(
    queries: DataFrame, items: DataFrame, item_id: str, k: int
) -> DataFrame:
    """Validate ``k``, add defaults for any missing search columns and compute ``depth``."""
    if k < 1:
        raise InputError(f"A list must have at least one entry, not {k}.")
    defaults = {
        "excluded": array().cast(ArrayType(items.schema[item_id].dataType)),
        "floor": lit(-math.inf),
        "slack": lit(0.0),
    }
    missing_cols = {
        name: value for name, value in defaults.items() if name not in queries.columns
    }
    return queries.withColumns(missing_cols).withColumn("depth", size("excluded") + k)


def _with_exclusions(
    queries: DataFrame, seen: DataFrame, join_keys: list[str], item_id: str, k: int
) -> DataFrame:
    seen_ids = seen.groupBy(*join_keys).agg(collect_list(item_id).alias("_seen"))
    joined = queries.join(seen_ids, join_keys, "left").withColumn(
        "excluded", coalesce(concat("excluded", "_seen"), "excluded")
    )
    return joined.withColumn("depth", size("excluded") + k).drop("_seen")


def _result_schema(
    queries: DataFrame, passthrough_cols: list[str], items: DataFrame
) -> StructType:
    schema = StructType([queries.schema[name] for name in passthrough_cols]).add(
        "rank", "integer"
    )
    return (
        StructType([*schema, *items.drop("vector").schema])
        .add("score", "double")
        .toNullable()
    )

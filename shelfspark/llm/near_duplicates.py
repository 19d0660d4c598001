"""Near-duplicate detection using Circulant MinHash, LSH banding and exact verification.

1. Compute each text's digest and LSH buckets in one pass. Keep only the lowest id among exact duplicates.
2. Group overlapping buckets under a ``hub`` key, so that a document is shuffled once instead of once per band.
3. Split each hub into blocks of bounded size (the ``panel`` column). A task compares the full shingle sets within a
   block and emits one edge per document rather than every matching pair.
4. A hub with several blocks is *oversized*. Prune its components that provably link to nothing else, and compare the
   rest across blocks, skipping pairs within the largest component, which is already connected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelfspark.errors import InputError
from shelfspark.frames import scratch_table, repartition_by_input_size
from shelfspark.functions.keys import sha256_digest
from shelfspark.llm.arrays import to_list_array, lengths_to_offsets
from shelfspark.llm.batches import (
    Batches,
    apply_batched_udf,
    map_text_batches,
    sanitize_text,
)
from shelfspark.llm.components import connected_components
from shelfspark.llm.rows import (
    join_aggregate,
    unique_column_name,
    filter_by_ids,
    exclude_by_ids,
)
from shelfspark.llm.shingles import (
    CirculantMinHash,
    find_cluster_representatives,
    hash_shingles,
)
from shelfspark.operators.skew import join_dimension

# A document's weight is its shingle count plus this overhead, which also bounds the number of documents per block.
_DOCUMENT_WEIGHT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection."""

    shingle_words: int = 5
    # Minimum Jaccard similarity of two documents' shingle sets for them to be linked.
    percent: int = 80
    band_coordinates: int = 6
    # False negative rate: the probability that a pair exactly at the threshold shares no bucket. Falls steeply above it.
    miss_chance: float = 1e-6
    # Total weight of the documents compared by one task. Does not affect the result.
    panel_weight: int = 1 << 16

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise InputError(
                "A shingle needs at least one word, and the similarity must be 1 to 100 percent."
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to keep the false negative rate within ``miss_chance``."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_coordinates
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )


def find_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the lowest id in the connected component) and ``kept`` for each row.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle forms a single
    shingle. A null or blank text has no shingles and matches nothing. Duplicate rows each get the same result, and
    different texts with the same id may be treated as one document. A row with a null id matches nothing, has no
    component and is kept. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    sketches = scratch_table(_compute_sketches(texts, config))
    eligible = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    canonical_ids = scratch_table(
        eligible.groupBy("digest").agg(F.min("doc_id").alias("original"))
    )

    members = _assign_hubs(
        filter_by_ids(eligible, canonical_ids.select(col("original").alias("doc_id")))
    )
    members = scratch_table(
        members.join(filter_by_ids(texts, members).distinct(), "doc_id")
    )
    components = _verified_components(members, config).toDF("original", "component_id")

    digest_components = canonical_ids.join(components, "original", "left")
    component = when(
        col("doc_id").isNotNull(), coalesce("component_id", "original", "doc_id")
    )
    return join_aggregate(
        sketches.drop("buckets"), digest_components, "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        col("doc_id").eqNullSafe(component).alias("kept"),
    )


def remove_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by ``find_duplicate_groups``, with all their columns, deduplicated by id."""
    groups = find_duplicate_groups(documents, config).groupBy("doc_id")
    doc_status = groups.agg(bool_and("kept").alias("kept"), count("*").alias("rows"))
    duplicates = scratch_table(doc_status.filter(~col("kept") | (col("rows") > 1)))
    unique_docs = exclude_by_ids(documents, duplicates)
    repeated_ids = duplicates.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    row_number_col = unique_column_name(documents)
    doc_window = Window.partitionBy("doc_id").orderBy(to_json(struct("*")))
    ranked = filter_by_ids(documents, repeated_ids).withColumn(
        row_number_col, row_number().over(doc_window)
    )
    return unique_docs.union(
        ranked.filter(col(row_number_col) == 1).drop(row_number_col)
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    shingle_size = config.shingle_words
    bands = config.bands
    band_size = config.band_coordinates

    def sketch_batches(batches: Batches) -> Batches:
        minhash = CirculantMinHash(bands * band_size)
        for batch in batches:
            shingle_sets = hash_shingles(batch["text"], shingle_size)
            buckets = to_list_array(
                minhash.buckets(shingle_sets, bands).ravel(),
                np.arange(len(shingle_sets) + 1) * bands,
            )
            result = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
            )
            yield result.append_column("buckets", buckets)

    schema = "doc_id long, digest binary, n_shingles long, buckets array<long>"
    return map_text_batches(
        texts.withColumn("digest", sha256_digest(col("text"))), sketch_batches, schema
    )


def _assign_hubs(sketches: DataFrame) -> DataFrame:
    """Return (hub, doc_id, n_shingles, centrality) rows such that all documents in a bucket share a hub.

    A bucket's hub is the lowest id that shares any bucket with one of its documents. A document's centrality is the
    total size of its buckets, which in a cluster of near-duplicates is highest for the original.
    """
    entries = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), count("*").alias("size")
    )
    doc_window = Window.partitionBy("doc_id")
    doc_stats = {
        "first": F.min("first").over(doc_window),
        "centrality": F.sum("size").over(doc_window),
    }
    collisions = scratch_table(
        join_aggregate(entries, buckets.filter("size > 1"), "bucket")
        .distinct()
        .withColumns(doc_stats)
    )
    hubs = collisions.groupBy("bucket").agg(F.min("first").alias("hub"))
    members = join_aggregate(collisions, hubs, "bucket").select(
        "hub", "doc_id", "n_shingles", "centrality"
    )
    return scratch_table(members.distinct())


def _verified_components(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    anchor = F.max(struct("centrality", "doc_id"))["doc_id"].alias("anchor")
    hub_sizes = members.groupBy("hub").agg(
        _num_blocks(_total_weight(), config).alias("panels"), anchor
    )
    oversized_hubs = scratch_table(hub_sizes.filter(col("panels") > 1))
    # Replicate an oversized hub's most central document to all of its blocks, so a cluster is connected in one pass.
    num_blocks = coalesce("panels", lit(1))
    block_ids = when(col("doc_id") == col("anchor"), sequence(lit(0), num_blocks - 1))
    assignments = join_dimension(members, oversized_hubs, "hub", "left")
    assignments = assignments.withColumn(
        "panel", explode(block_ids.otherwise(array(_block_id(num_blocks))))
    )
    components = connected_components(_link_within_blocks(assignments, config))
    if oversized_hubs.isEmpty():
        return components

    hub_docs = join_dimension(members, oversized_hubs, "hub", "left_semi").join(
        components, "doc_id", "left"
    )
    component_key = struct(
        "hub", coalesce("component_id", "doc_id").alias("component_id")
    )
    hub_docs = scratch_table(
        hub_docs.select(
            "hub", "doc_id", "n_shingles", "text", component_key.alias("part")
        )
    )
    unresolved = _find_unresolved_components(hub_docs, config)
    if unresolved.groupBy("hub").count().filter("count > 1").isEmpty():
        return components
    return connected_components(
        components.union(
            _link_within_blocks(_across_panels(hub_docs, unresolved, config), config)
        )
    )


def _find_unresolved_components(
    hub_docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (hub, part, weight) for each component of an oversized hub that may still link to another component.

    Shingles found in every document of a component and nowhere else in the hub add to the union with any outside
    document, but never to the intersection. The resulting upper bound on Jaccard similarity prunes, in linear time,
    the many documents that only share a passage.
    """
    shingle_size = config.shingle_words

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = hash_shingles(texts, shingle_size)
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            lengths_to_offsets([len(hashes) for hashes in shingle_sets]),
        )

    component_stats = hub_docs.groupBy("hub", "part").agg(
        count("*").alias("holders"),
        F.max("n_shingles").alias("largest"),
        _total_weight().alias("weight"),
    )
    hub_stats = hub_docs.groupBy("hub").agg(
        F.min("n_shingles").alias("smallest"),
        (F.min("part") != F.max("part")).alias("divided"),
    )
    disconnected_hubs = scratch_table(hub_stats.filter("divided"))
    docs = repartition_by_input_size(
        join_dimension(hub_docs, disconnected_hubs, "hub", "left_semi"), "doc_id"
    )
    docs = docs.select(
        "part.*",
        apply_batched_udf(docs, compute_shingles, "array<long>", col("text")).alias(
            "shingles"
        ),
    )
    doc_freqs = (
        docs.select("hub", "component_id", explode("shingles").alias("shingle"))
        .groupBy("hub", "shingle")
        .agg(
            F.min("component_id").alias("component_id"),
            F.max("component_id").alias("last"),
            count("*").alias("holders"),
        )
    )
    exclusive = doc_freqs.filter(col("component_id") == col("last"))
    exclusive = exclusive.groupBy(
        struct("hub", "component_id").alias("part"), "holders"
    ).count()

    num_exclusive = coalesce("count", lit(0))
    min_union = greatest("largest", col("smallest") + num_exclusive)
    bounds = join_dimension(
        scratch_table(component_stats.join(exclusive, ["part", "holders"], "left")),
        disconnected_hubs,
        "hub",
    )
    unresolved = bounds.filter(
        100 * (col("largest") - num_exclusive) >= config.percent * min_union
    )
    return scratch_table(unresolved.select("hub", "part", "weight"))


def _across_panels(
    hub_docs: DataFrame, components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign documents in ``components`` to block pairs covering every pair in a hub not within its largest component."""
    # A document is replicated once for every block it is compared with, so these blocks are twice as large.
    layouts = components.groupBy("hub").agg(
        F.max(struct("weight", "part"))["part"].alias("main_part"),
        _num_blocks(F.max("weight") / 2, config).alias("main_panels"),
        _num_blocks((F.sum("weight") - F.max("weight")) / 2, config).alias(
            "other_panels"
        ),
    )
    docs = join_dimension(hub_docs, components.select("part"), "part", "left_semi")
    docs = repartition_by_input_size(
        join_aggregate(docs, layouts.filter(col("other_panels") > 0), "hub"), "doc_id"
    )
    in_main = col("part") == col("main_part")
    num_main = col("main_panels")
    num_other = col("other_panels")
    block = when(in_main, num_other + _block_id(num_main)).otherwise(
        _block_id(num_other)
    )
    paired_block = explode(
        sequence(lit(0), when(in_main, num_other).otherwise(num_other + num_main) - 1)
    )
    return docs.withColumn("met", paired_block).withColumn(
        "panel", greatest(block, "met") * num_other + least(block, "met")
    )


def _link_within_blocks(assignments: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return an edge from each document to the lowest id it is connected to within its block."""
    shingle_size = config.shingle_words
    percent = config.percent

    def verify_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        ids = block["doc_id"].to_numpy()
        min_ids = ids[
            find_cluster_representatives(
                block["text"].combine_chunks(), shingle_size, percent
            )
        ]
        return pa.table({"doc_id": ids, "least": min_ids}).filter(ids != min_ids)

    blocks = repartition_by_input_size(
        assignments.select("hub", "panel", "doc_id", "text"), "hub", "panel"
    ).groupBy("hub", "panel")
    return blocks.applyInArrow(verify_block, "doc_id long, least long")


def _total_weight() -> Column:
    return F.sum(col("n_shingles") + _DOCUMENT_WEIGHT)


def _num_blocks(weight: Column, config: SimilarityConfig) -> Column:
    return ceil(weight / config.panel_weight)


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks)

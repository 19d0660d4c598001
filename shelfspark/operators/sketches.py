"""Approximate counts from mergeable sketches, which avoid shuffling individual ids to count them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
)

from shelfspark.operators.analytics import has_plausible_year
from shelfspark.operators.cleaning import deduplicate_books
from shelfspark.operators.skew import join_dimension

# 2^15 registers give a standard error of 0.6%.
_REGISTER_BITS = 15
# A frequent-items sketch with m counters has a maximum error of 3.5/m of the row count, here 0.035%.
_COUNTERS = 10_000
_MERGE_GROUPS = 512


def estimate_readers_per_year(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Estimate distinct readers per publication year with HyperLogLog. The null year holds the overall estimate."""
    years = deduplicate_books(books, "publication_year").filter(has_plausible_year())
    joined = join_dimension(ratings.select("user_id", "book_id"), years, "book_id")
    yearly = joined.groupBy("publication_year").agg(
        hll_sketch_agg("user_id", _REGISTER_BITS).alias("sketch")
    )
    overall = yearly.agg(hll_union_agg("sketch").alias("sketch"))
    return yearly.unionByName(overall, allowMissingColumns=True).select(
        "publication_year", hll_sketch_estimate("sketch").alias("approx_readers")
    )


def find_heavy_hitters(ratings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the books and readers with at least ``min_share`` of all ratings, with estimated counts.

    The result may include false positives with a share as low as 80% of ``min_share``.
    """
    cutoff = 0.9 * min_share
    num_counters = max(_COUNTERS, math.ceil(50 / min_share))
    kinds = ("book", "user")
    # Merge sketches in two stages so that no task receives one from every input partition.
    merge_group = pmod(spark_partition_id(), lit(_MERGE_GROUPS))
    partial = (
        ratings.withColumn("merge_group", merge_group)
        .groupBy("merge_group")
        .agg(
            count("*").alias("rating_count"),
            *(
                expr(f"approx_top_k_accumulate({kind}_id, {num_counters})").alias(kind)
                for kind in kinds
            ),
        )
    )
    # Group by a constant so that empty input yields no rows. A global aggregate would fail with no sketches to combine.
    merged = partial.groupBy(lit(True)).agg(
        F.sum("rating_count").alias("total_count"),
        *(
            expr(f"approx_top_k_combine({kind}, {num_counters})").alias(kind)
            for kind in kinds
        ),
    )
    top_items = merged.select(
        "total_count",
        *(
            expr(f"approx_top_k_estimate({kind}, {math.ceil(1 / cutoff)})").alias(kind)
            for kind in kinds
        ),
    )
    return (
        top_items.unpivot("total_count", list(kinds), "kind", "leaders")
        .select("kind", inline("leaders").alias("id", "approx_count"), "total_count")
        .filter(col("approx_count") >= cutoff * col("total_count"))
    )

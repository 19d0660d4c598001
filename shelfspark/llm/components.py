"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from shelfspark.frames import scratch_table
from shelfspark.operators.skew import HotKeys, join_dimension


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (doc_id, component_id) for every non-root node, given ``edges`` with two ID columns.

    A component is labelled by its root, the smallest ID. In each iteration, every node takes its smallest neighbour
    as parent and shortcuts to its grandparent, and all other edges move to their endpoints' parents, as in Liu and
    Tarjan's "Simple concurrent labeling algorithms" (2019). This halves path lengths without ever collecting a node's
    adjacency list. Each iteration is materialised in the shared directory.
    """
    id_columns = edges.columns
    edges = edges.select(
        greatest(*id_columns).alias("high"), least(*id_columns).alias("low")
    )
    edges = scratch_table(edges.filter(col("high") != col("low")))
    while True:
        parents = scratch_table(edges.groupBy("high").agg(F.min("low").alias("parent")))
        hot_keys = HotKeys(edges, "high", "low")
        joined = join_dimension(edges, parents, "high", hot=hot_keys)
        joined = join_dimension(
            joined, parents.toDF("low", "low_parent"), "low", "left", hot_keys
        )
        new_src = when(col("low") == col("parent"), col("high")).otherwise(
            col("parent")
        )
        new_dst = coalesce("low_parent", "low")
        grouped_edges = joined.filter(new_src != new_dst).groupBy(
            greatest(new_src, new_dst), least(new_src, new_dst)
        )
        changed = (new_src != col("high")) | (new_dst != col("low"))
        edges = scratch_table(
            grouped_edges.agg(bool_or(changed)).toDF("high", "low", "changed")
        )
        if edges.filter("changed").isEmpty():
            return edges.drop("changed").toDF("doc_id", "component_id")
        edges = edges.drop("changed")

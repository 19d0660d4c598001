"""Top-N selection, ranking and row numbering without sorting a whole table or group in a single task."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from shelfspark.frames import checkpoint

SortOrder = Sequence["Column | str"]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    columns: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return the ``columns`` of each key's first row, sorted by ``order_by``, plus any ``aggregates``.

    This uses an aggregation, so each task shuffles only one row per key regardless of its input size.
    """
    first_row = F.min(
        struct(struct(*order_by).alias("order"), struct(*columns).alias("row"))
    ).alias("_first")
    aggregated = df.groupBy(*keys).agg(first_row, *aggregates)
    return aggregated.select(
        *keys, "_first.row.*", *aggregated.columns[len(keys) + 1 :]
    )


def top_rows(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, with a 1-based ``rank`` as the first column."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_rows_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return each key's first ``limit`` rows sorted by ``order_by``, with a 1-based ``rank``.

    Spark applies the window group limit in each task before the shuffle, so no task receives a large group in full.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 0
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers from ``start``, sorted by ``order_by``."""
    partitioned = _range_partition(df, order_by)
    stats = _aggregate_per_partition(partitioned, count("*"), F.min("_row"))
    starts = accumulate((size for _, size, _ in stats), initial=start)
    offsets = {
        part_id: part_start - min_row_id
        for (part_id, _, min_row_id), part_start in zip(stats, starts)
    }
    return partitioned.select(
        *df.columns, (col("_row") + _lookup_by_partition(offsets)).alias(output_col)
    )


def with_running_total(
    df: DataFrame, order_by: SortOrder, weight: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the cumulative sum of the integer column ``weight``, including the current row."""
    partitioned = _range_partition(df, order_by)
    totals = _aggregate_per_partition(partitioned, F.sum(weight))
    offsets = dict(
        zip(
            (part_id for part_id, _ in totals),
            accumulate((total for _, total in totals), initial=0),
        )
    )
    window = (
        Window.partitionBy("_range")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.select(
        *df.columns,
        (_lookup_by_partition(offsets) + F.sum(weight).over(window)).alias(output_col),
    )


def _range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition and sort ``df``. The checkpoint fixes the boundaries, which Spark chooses by sampling."""
    position_cols = {
        "_range": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    return checkpoint(df.orderBy(*order_by).withColumns(position_cols))


def _aggregate_per_partition(partitioned: DataFrame, *aggregates: Column) -> list[Row]:
    """Collect one row of ``aggregates`` per partition, sorted by partition id."""
    return sorted(partitioned.groupBy("_range").agg(*aggregates).collect())


def _lookup_by_partition(values: dict[int, int]) -> Column:
    dense = [values.get(part_id, 0) for part_id in range(max(values, default=0) + 1)]
    return from_json(lit(json.dumps(dense)), "array<bigint>")[col("_range")]

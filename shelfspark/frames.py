"""Generic utilities for creating, sizing, repartitioning and persisting DataFrames."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark.session import default_settings, get_shuffle_partitions
from shelfspark.storage import create_scratch_folder, get_checkpoint_folder

_TARGET_BYTES_PER_TASK = 4 << 20


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows. The optimizer knows its size, and it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not rows:
        return (
            spark.range(0)
            .select([lit(None).cast(f.dataType).alias(f.name) for f in schema])
            .limit(0)
        )
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``tables``, prepending a ``label_col`` column with each row's source table name."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the file-based size estimate of ``rows`` is within the session's broadcast join threshold.

    Callers that rely on the broadcast must add a hint, or adaptive query execution (AQE) may still choose a shuffle.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def _estimate_input_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate the partition count for CPU-bound work on ``rows`` from the size of its source tables.

    AQE sizes partitions by bytes alone, which would leave most cores idle for such work.
    """
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        _estimate_input_bytes(rows) // _TARGET_BYTES_PER_TASK,
    )
    return min(num_partitions, get_shuffle_partitions(spark))


def repartition_by_input_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` by ``keys``, using the partition count from ``estimate_num_partitions``."""
    return rows.repartition(estimate_num_partitions(rows), *keys)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` and unpersist it on exit. Partitions lost by an executor are recomputed.

    Within the block, the optimizer has accurate size statistics, and concurrent actions don't each compute the data.
    """
    try:
        # Let AQE coalesce partitions, or even a few rows would be cached and written with the full shuffle partition count.
        with default_settings(
            rows.sparkSession,
            {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
        ):
            rows.persist()
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so that it can be reused without recomputation."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table.

    Unlike ``checkpoint``, the result supports column pruning, has a known size, and lasts until the application ends.
    """
    path = create_scratch_folder(rows.sparkSession)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def settled_table(rows: DataFrame) -> DataFrame:
    """Write a ``scratch_table`` and clean up its shuffle files immediately, without waiting for garbage collection."""
    with default_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return scratch_table(rows)

"""Joins for skewed data, where one key, such as a bestseller, may account for a large share of all rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfspark.frames import fits_broadcast, create_literal_df
from shelfspark.limits import Limits
from shelfspark.session import get_shuffle_partitions

# A key is hot if it exceeds this fraction of an average task's rows, unless it is too small to slow any task down.
_HOT_TASK_SHARE = 0.25
# Expected number of sampled rows for the smallest hot key.
_SAMPLED_HOT_ROWS = 100


class HotKeys:
    """Detects and salts values of the ``keys`` columns that are too frequent for one task.

    Hot keys are detected lazily from one sample of ``df``. Missing one can slow a join, but never changes its result.
    """

    def __init__(self, df: DataFrame, *keys: str):
        self._rows = df
        self._keys = keys

    def exist(self, key: str) -> bool:
        """Return whether any value of ``key`` is hot."""
        return bool(self._salts[key])

    def values(self, key: str) -> list:
        """Return the hot values of ``key``."""
        return [value for value, _ in self._salts[key]]

    def of(self, key: str) -> DataFrame:
        """Return a DataFrame of the hot values of ``key``, with each one's number of salt buckets in ``_salts``.

        There are at most four hot values per shuffle partition, so the result is always safe to broadcast.
        """
        schema = (
            StructType()
            .add(key, self._rows.schema[key].dataType)
            .add("_salts", "integer")
        )
        return broadcast(
            create_literal_df(self._rows.sparkSession, self._salts[key], schema)
        )

    def scatter(self, facts: DataFrame, key: str, salt_source: Column) -> DataFrame:
        """Add a ``_salt`` column: ``salt_source`` modulo the number of salt buckets for hot keys, and 0 otherwise."""
        salt = (
            when(col("_salts").isNull(), 0)
            .otherwise(pmod(salt_source, col("_salts")))
            .cast("int")
        )
        return self._salted(facts, key, salt)

    def repeat(self, dimension: DataFrame, key: str) -> DataFrame:
        """Replicate each dimension row once for every ``_salt`` value of its key."""
        return self._salted(
            dimension, key, explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))
        )

    def _salted(self, df: DataFrame, key: str, salt: Column) -> DataFrame:
        return df.join(self.of(key), key, "left").select(
            *df.columns, salt.alias("_salt")
        )

    @cached_property
    def _salts(self) -> dict[str, list[tuple]]:
        spark, keys = self._rows.sparkSession, self._keys
        min_hot_rows = Limits.of(spark).hot_key_rows
        fraction = min(1.0, _SAMPLED_HOT_ROWS / min_hot_rows)
        sample = self._rows.select(*keys).sample(fraction, seed=0)
        counts = sample.groupingSets([[key] for key in keys], *keys).count()
        rows_per_task = counts.agg(
            F.sum("count") / len(keys) / get_shuffle_partitions(spark)
        ).scalar()
        rows_per_salt = greatest(
            rows_per_task * _HOT_TASK_SHARE, lit(min_hot_rows * fraction)
        )
        hot = (
            counts.withColumn("salts", ceil(col("count") / rows_per_salt))
            .filter(col("salts") > 1)
            .collect()
        )
        return {
            key: [(row[key], row.salts) for row in hot if row[key] is not None]
            for key in keys
        }


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join skewed ``facts`` to a ``dimension`` with few rows per key, using an inner, left, semi or anti join.

    A small dimension is broadcast. Otherwise hot keys are salted to spread their fact rows over several tasks, and only
    those keys' dimension rows are replicated. Adaptive query execution isn't enough here: it doesn't split a
    skewed join whose dimension comes directly from an aggregation.

    Pass ``hot`` to avoid computing ``facts`` twice. The hot keys can come from a table that is cheaper to compute.
    """
    return join_dimensions(facts, [dimension], key, how, hot)


def join_dimensions(
    facts: DataFrame,
    dimensions: Sequence[DataFrame],
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join several dimensions in sequence, as in ``join_dimension``, shuffling the facts only once."""

    def join_all(
        df: DataFrame, tables: Iterable[DataFrame], *join_keys: str
    ) -> DataFrame:
        return reduce(
            lambda left, right: left.join(right, list(join_keys), how), tables, df
        )

    if all(map(fits_broadcast, dimensions)):
        return join_all(facts, map(broadcast, dimensions), key)
    hot = hot or HotKeys(facts, key)
    if not hot.exist(key):
        return join_all(facts, dimensions, key)
    # Including the partition id spreads exact duplicates across salts. Unlike rand(), the hash doesn't depend on
    # row order within a task, so a retried task assigns every row the same salt.
    salted_facts = hot.scatter(
        facts, key, xxhash64(spark_partition_id(), *facts.columns)
    )
    return join_all(
        salted_facts,
        (hot.repeat(dimension, key) for dimension in dimensions),
        key,
        "_salt",
    ).drop("_salt")

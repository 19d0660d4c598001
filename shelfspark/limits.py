"""Size thresholds at which operators switch strategy. They control how work is distributed across the cluster."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limits:
    """Tuning thresholds, each configurable on the session as ``spark.shelfspark.<name>``."""

    # Minimum row count for a hot key. Smaller keys don't cause stragglers, whatever their share of the data.
    hot_key_rows: int = 10_000
    # Vector search broadcasts vectors up to this size and shards them above it.
    broadcast_vector_bytes: int = 64 << 20
    # Items and queries held at once by each task of a sharded search. A shard is transferred and prepared
    # once per query slice, which is cheap compared with running that many queries against it.
    shard_items: int = 100_000
    slice_queries: int = 100_000
    # Ratings per training task. The task also holds the factor vectors those ratings reference.
    block_ratings: int = 4_000_000

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        """Read the limits from the session config, falling back to the defaults."""
        overrides = {
            field.name: spark.conf.get(f"spark.shelfspark.{field.name}", None)
            for field in fields(cls)
        }
        return cls(
            **{
                name: int(value)
                for name, value in overrides.items()
                if value is not None
            }
        )

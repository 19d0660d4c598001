"""Write a stream to a ``TableSet`` with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shelfspark.errors import InputError
from shelfspark.session import default_settings
from shelfspark.sources.table_set import TableSet
from shelfspark.storage import exists

# The state retains every key ever seen, so keep it on disk in RocksDB instead of on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """A stream's trigger interval (None to process the available files and stop) and micro-batch size limit."""

    every: str | None = None
    bytes_per_batch: int = 8 << 30

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a reader that limits the batch size and doesn't skip files that arrive with an old timestamp."""
        return spark.readStream.options(
            maxBytesPerTrigger=self.bytes_per_batch, maxFileAge="36500d"
        )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Emit one row per ``key`` in the batch where it first appears, no matter how late its duplicates arrive."""

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    # Streaming dropDuplicates has no map-side combine, so all duplicates of a hot key would shuffle to one task.
    return stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates([key])


def run_stream(
    stream_df: DataFrame,
    store: TableSet,
    process_batch: Callable[[DataFrame], None],
    pace: TriggerConfig,
) -> None:
    """Pass each micro-batch to ``process_batch``, which must commit to ``store`` once. Replayed batches are skipped.

    Each batch is staged to Parquet first. This way the streaming state is updated once no matter how often
    ``process_batch`` reads the rows, all tables see the same rows even if an executor is lost, and joins are planned
    with accurate size statistics.
    """
    checkpoint_dir = f"{store.folder}/_stream"
    staging_dir = f"{store.folder}/current_batch"
    if store.next_batch() and not exists(store.spark, checkpoint_dir):
        raise InputError(
            f"The tables in {store.folder} were not written by this stream, or its progress is lost."
        )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        expected_id = store.next_batch()
        if batch_id not in (expected_id, expected_id - 1):
            raise InputError(
                f"The tables in {store.folder} expect batch {expected_id}, but the stream is at {batch_id}."
            )
        # A replayed batch must still be materialized, because that is what updates the streaming state.
        batch_df.write.mode("overwrite").parquet(staging_dir)
        if batch_id == expected_id:
            process_batch(store.spark.read.schema(batch_df.schema).parquet(staging_dir))

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    with default_settings(stream_df.sparkSession, _STATE_STORE_SETTINGS):
        query = writer.option("checkpointLocation", checkpoint_dir).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

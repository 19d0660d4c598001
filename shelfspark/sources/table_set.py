"""Incremental tables with atomic batch commits and a write cost that scales with the batch size."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfspark.errors import InputError
from shelfspark.frames import create_literal_df
from shelfspark.session import run_together
from shelfspark.sources.tables import overwrite_writer
from shelfspark.storage import (
    AtomicMarker,
    glob_paths,
    resolve_output_folder,
    get_folder_size,
)

_MIN_RUNS_TO_COMPACT = 4


@dataclass(frozen=True)
class Table:
    """Definition of an append-only table in a ``TableSet``."""

    name: str
    columns: str
    # Merges rows from multiple batches, for example by keeping the latest per key. Applied on read and during
    # compaction, so a batch doesn't need to look up the rows it updates.
    merge: Callable[[DataFrame], DataFrame] | None = None
    # String partition expression with bounded cardinality. Rows with the same key must map to the same partition.
    section: Callable[[], Column] | None = None


class TableSet:
    """Parquet tables in one directory that are committed together atomically. Supports one writer at a time.

    A batch writes each table's rows as a new *run* and becomes visible once the commit marker is updated. A failure
    before then leaves all tables unchanged. When the newest runs' combined size reaches that of the preceding run, the
    next write compacts them all. This keeps both the number of runs and the write amplification logarithmic.
    """

    def __init__(self, spark: SparkSession, folder: str, *tables: Table):
        self.spark = spark
        self.folder = folder
        self._tables = tables
        self._marker = AtomicMarker(spark, f"{folder}/_committed")

    def next_batch(self) -> int:
        """Return the next batch ID, which equals the number of committed batches."""
        return int(self._marker.read() or 0)

    def runs(self, table: Table) -> list[str]:
        """Return the active run directories of ``table``, oldest first. Others are superseded and safe to delete."""
        runs, end_batch_id = [], self.next_batch()
        while end_batch_id:
            matches = glob_paths(
                self.spark,
                f"{self.folder}/{table.name}/batch-{end_batch_id - 1:06d}/from-*",
            )
            if not matches:
                raise InputError(
                    f"The table {table.name} in {self.folder} has lost its batch {end_batch_id - 1}."
                )
            runs.insert(0, matches[0])
            end_batch_id = _parse_first_batch_id(matches[0])
        return runs

    def read(self, table: Table) -> DataFrame:
        """Read the committed rows of ``table``, each with the ``batch`` that last wrote it."""
        return self._rows(table, self.runs(table))

    def lookup(self, table: Table, keys_df: DataFrame, join_key: str) -> DataFrame:
        """Read the committed rows that match ``keys_df`` on ``join_key``, scanning only the relevant partitions."""
        partitions = [
            row[0] for row in keys_df.select(table.section()).distinct().collect()
        ]

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df.filter(col("section").isin(partitions)).join(
                keys_df.select(join_key), join_key, "left_semi"
            )

        return self._rows(table, self.runs(table), filter_by_keys)

    def commit(self, changes: Mapping[Table, DataFrame]) -> None:
        """Commit the next batch, resolving columns by name. Rows within each change must already be merged."""
        batch_id = self.next_batch()
        run_together(
            self.spark,
            [
                partial(self._write, table, changes.get(table), batch_id)
                for table in self._tables
            ],
        )
        self._marker.write(batch_id + 1)

    def _rows(
        self, table: Table, runs: list[str], filter_fn: Callable = lambda df: df
    ) -> DataFrame:
        if not runs:
            return create_literal_df(self.spark, [], _stored_schema(table))
        reader = self.spark.read.schema(
            _stored_schema(table).add("section", "string")
            if table.section
            else _stored_schema(table)
        )
        df = filter_fn(
            reduce(lambda left, right: left.union(right), map(reader.parquet, runs))
        ).drop("section")
        return (table.merge(df) if table.merge and len(runs) > 1 else df).select(
            _stored_schema(table).names
        )

    def _write(self, table: Table, df: DataFrame | None, batch_id: int) -> None:
        df = (
            self._rows(table, [])
            if df is None
            else df.withColumn("batch", lit(batch_id)).to(_stored_schema(table))
        )
        runs, first_batch_id = self.runs(table), batch_id
        if runs_to_compact := runs[
            count_runs_to_keep([get_folder_size(self.spark, run) for run in runs]) :
        ]:
            df = self._rows(table, runs_to_compact).union(df)
            first_batch_id = _parse_first_batch_id(runs_to_compact[0])
            df = table.merge(df) if table.merge else df
        writer = overwrite_writer(df)
        if table.section:
            partitioned_df = df.withColumn("section", table.section()).hint(
                "rebalance", "section"
            )
            writer = overwrite_writer(partitioned_df).partitionBy("section")
        # Compaction depends only on committed runs, so a retried batch overwrites the previous attempt's path.
        writer.parquet(
            f"{self.folder}/{table.name}/batch-{batch_id:06d}/from-{first_batch_id:06d}"
        )


def open_job_tables(
    spark: SparkSession, output_dir: str | None, job_name: str, *tables: Table
) -> TableSet:
    """Open a job's tables in a subdirectory named after the job, so jobs can share an output directory."""
    return TableSet(
        spark, f"{resolve_output_folder(spark, output_dir)}/{job_name}", *tables
    )


def count_runs_to_keep(run_sizes: list[int]) -> int:
    """Count the runs before the first one that is no larger than all later runs combined. Sizes are oldest first."""
    candidates = range(len(run_sizes) - _MIN_RUNS_TO_COMPACT + 1)
    return next(
        (i for i in candidates if run_sizes[i] <= sum(run_sizes[i + 1 :])),
        len(run_sizes),
    )


def _parse_first_batch_id(run_path: str) -> int:
    return int(run_path.rpartition("-")[2])


def _stored_schema(table: Table) -> StructType:
    return StructType.fromDDL(f"{table.columns}, batch bigint")

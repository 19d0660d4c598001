"""Readers for JSON Lines deliveries.

A delivery ``name`` is either a subdirectory ``name`` containing the files, or a table ``name`` that archives their
lines as (line_id, file_name, line). All files are read, regardless of extension, except marker and temporary files:
those whose name starts with '_' or '.', or matches ``_TEMP_FILE_PATTERN``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamReader

from shelfspark.errors import InputError
from shelfspark.frames import scratch_table
from shelfspark.operators.ordering import with_running_total
from shelfspark.session import default_settings
from shelfspark.sources.tables import has_table, read_table, stream_table, table_path
from shelfspark.storage import exists

_FILE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_TEMP_FILE_PATTERN = r"(?i)\.(tmp|temp|inprogress|crc)$"
_GLOB_CHARACTER = re.compile(r"[*?{}\[\]\\]")


def delivery_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve the path of the delivery ``name`` in ``data_dir``."""
    if has_table(spark, data_dir, name):
        return table_path(data_dir, name)
    if exists(spark, f"{data_dir}/{name}"):
        return f"{data_dir}/{name}"
    raise InputError(
        f"The delivery {name} is missing: {data_dir} has neither {name}/ nor {name}.parquet."
    )


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a delivery's lines. For lines read from files, ``line_id`` is null until ``in_arrival_order`` assigns it."""
    path = delivery_path(spark, data_dir, name)
    if path == table_path(data_dir, name):
        return read_table(spark, data_dir, name)
    return _to_line_records(spark.read.options(**_FILE_OPTIONS).text(path))


def read_new_lines(
    spark: SparkSession,
    data_dir: str,
    name: str,
    processed_files: DataFrame,
    max_files: int,
) -> Iterator[DataFrame]:
    """Read a delivery incrementally, without opening files whose ``file_name`` is in ``processed_files``.

    Files are read in name order, in batches of up to ``max_files``. An archive table is yielded as a single batch.
    """
    path = delivery_path(spark, data_dir, name)
    processed_files = processed_files.select("file_name")
    if path == table_path(data_dir, name):
        yield read_table(spark, data_dir, name).join(
            processed_files, "file_name", "left_anti"
        )
        return
    listing = _exclude_temp_files(
        spark.read.format("binaryFile").options(**_FILE_OPTIONS).load(path)
    )
    new_files = listing.select(
        "path", col("_metadata.file_path").alias("file_name")
    ).join(processed_files, "file_name", "left_anti")
    last_file_name = ""
    while (
        files := new_files.filter(col("file_name") > last_file_name)
        .orderBy("file_name")
        .take(max_files)
    ):
        paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", file.path) for file in files]
        yield _to_line_records(spark.read.options(**_FILE_OPTIONS).text(paths))
        last_file_name = files[-1].file_name


def stream_lines(
    spark: SparkSession, reader: DataStreamReader, data_dir: str, name: str
) -> DataFrame:
    """Read a delivery's lines as a streaming DataFrame. See ``read_lines``."""
    path = delivery_path(spark, data_dir, name)
    if path == table_path(data_dir, name):
        return stream_table(spark, reader, data_dir, name)
    return _to_line_records(reader.options(**_FILE_OPTIONS).text(path))


def _exclude_temp_files(df: DataFrame) -> DataFrame:
    return df.filter(~col("_metadata.file_name").rlike(_TEMP_FILE_PATTERN))


def _to_line_records(text_df: DataFrame) -> DataFrame:
    return _exclude_temp_files(text_df).select(
        lit(None).cast("bigint").alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("value").alias("line"),
        col("_metadata.file_block_start").alias("split_start"),
    )


@contextmanager
def in_arrival_order(lines: DataFrame, start: int = 1) -> Iterator[DataFrame]:
    """Assign a ``line_id`` to lines read from files, ordered by file name and position. Other lines keep their IDs.

    A first pass counts the lines per input split, which avoids sorting or materializing the text. The second pass needs
    the same split boundaries even if the cluster is resized, so it must run inside this context.
    """
    spark = lines.sparkSession
    with default_settings(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    ):
        yield (
            _assign_line_ids(lines, start) if "split_start" in lines.columns else lines
        )


def _assign_line_ids(lines: DataFrame, start: int) -> DataFrame:
    split_key = ["file_name", "split_start", "task"]
    position = col("place")
    indexed_lines = lines.withColumns(
        {"task": spark_partition_id(), "place": monotonically_increasing_id()}
    )
    split_sizes = indexed_lines.groupBy(split_key).agg(
        F.max(position).alias("last"),
        (F.max(position) - F.min(position) + 1).alias("size"),
    )
    running_totals = scratch_table(
        with_running_total(split_sizes, split_key, "size", "reached")
    )
    line_id = coalesce(
        start - 1 + col("reached") - (col("last") - position),
        raise_error("A file changed while it was being read."),
    )
    return indexed_lines.join(running_totals, split_key, "left").select(
        line_id.alias("line_id"), "file_name", "line"
    )

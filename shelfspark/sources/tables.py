"""Read and write Parquet tables. Table ``name`` is stored as the file or directory ``name.parquet`` in a folder.

The exception is a clean table and its quarantine table. They are stored as ``table=name`` partitions of one
directory, so both can be written in a single pass over a delivery.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.streaming import DataStreamReader

from shelfspark import schemas
from shelfspark.errors import InputError
from shelfspark.session import default_settings, run_together
from shelfspark.storage import exists

_TABLE_GROUPS = {
    "books": ("books_clean", "books_quarantine"),
    "reviews": ("reviews_clean", "reviews_quarantine"),
}
_PARTITION_PATHS = {
    name: f"{group}.parquet/table={name}"
    for group, names in _TABLE_GROUPS.items()
    for name in names
}


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    return f"{folder}/{_PARTITION_PATHS.get(name, name + '.parquet')}"


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether table ``name`` exists in ``folder``."""
    return exists(spark, table_path(folder, name))


def _require_table(spark: SparkSession, folder: str, name: str) -> None:
    if not has_table(spark, folder, name):
        raise InputError(
            f"The table {name} is missing: there is nothing at {table_path(folder, name)}."
        )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table. Input tables are validated against their declared schema and cast to it."""
    _require_table(spark, folder, name)
    df = spark.read.parquet(table_path(folder, name))
    schema = schemas.TABLES.get(name)
    if schema is None:
        return df
    missing_columns = [
        field for field in schemas.required_fields(schema) if field not in df.columns
    ]
    if missing_columns:
        raise InputError(
            f"The table {name} in {folder} lacks the column {', '.join(missing_columns)}."
        )
    return df.to(schema)


def stream_table(
    spark: SparkSession, reader: DataStreamReader, folder: str, name: str
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    _require_table(spark, folder, name)
    # A streaming source can't point to a single file, but a glob matches either a file or a directory.
    return reader.schema(schemas.TABLES[name]).parquet(f"{folder}/{{{name}.parquet}}")


def overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the entire table, even if the session uses dynamic partition overwrite."""
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite table ``name`` with ``rows`` and return a DataFrame that reads the written files."""
    path = table_path(folder, name)
    overwrite_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Run ``write_table`` concurrently for multiple tables."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_table, df, folder, name) for name, df in tables.items()
    ]
    return dict(zip(tables, run_together(spark, write_tasks)))


def write_sorted_out(
    rows: DataFrame, is_clean: Column, folder: str, whole: str
) -> list[DataFrame]:
    """Split 'books' or 'reviews' into clean and quarantine tables in a single write, and read both back."""
    spark, (clean_table, quarantine_table) = rows.sparkSession, _TABLE_GROUPS[whole]
    labeled_df = rows.withColumn(
        "table", when(is_clean, clean_table).otherwise(quarantine_table)
    )
    # One open writer per table lets each task skip sorting its rows. Text compresses much better with zstd.
    settings = {
        "spark.sql.maxConcurrentOutputFileWriters": "3",
        "spark.sql.parquet.compression.codec": "zstd",
    }
    with default_settings(spark, settings):
        overwrite_writer(labeled_df).partitionBy("table").parquet(
            table_path(folder, whole)
        )
    return [
        (
            spark.read.schema(rows.schema).parquet(table_path(folder, name))
            if has_table(spark, folder, name)
            else write_table(rows.limit(0), folder, name)
        )
        for name in (clean_table, quarantine_table)
    ]

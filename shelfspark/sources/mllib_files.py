"""Read rating models saved by MLlib: one directory per model, with an ``ALSModel`` and two ``StringIndexerModel``."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    array_except,
    col,
    collect_set,
    lit,
    map_from_arrays,
    regexp_extract,
    unbase64,
    when,
)

from shelfspark.errors import InputError
from shelfspark.frames import repartition_by_input_size
from shelfspark.sources.tables import has_table, read_table
from shelfspark.storage import exists

# Model subdirectories that contain the user and book ID mappings and factor vectors.
_ENTITY_TYPE_BY_FOLDER = {
    "user_indexer_model/data": "user",
    "book_indexer_model/data": "book",
    "als_model/userFactors": "user",
    "als_model/itemFactors": "book",
}
_FILE_PATH_PATTERN = r"([^/]+)/((?:als|user_indexer|book_indexer)_model/[^/]+)/[^/]+$"
_ARCHIVE_TABLE = "saved_model_files"
# Capped because saving each model launches separate Spark jobs.
_MAX_MODELS = 1000


def read_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read (model, subfolder, file_name, content) from the files in ``data_dir`` or its ``saved_model_files`` table."""
    if has_table(spark, data_dir, _ARCHIVE_TABLE):
        files = read_table(spark, data_dir, _ARCHIVE_TABLE).withColumn(
            "content", unbase64("content_base64")
        )
    elif exists(spark, data_dir):
        files = spark.read.format("binaryFile").load(data_dir, recursiveFileLookup=True)
        files = files.withColumnRenamed("path", "file_name")
    else:
        raise InputError(f"There are no saved models in {data_dir}.")
    model, subfolder = (
        regexp_extract("file_name", _FILE_PATH_PATTERN, group) for group in (1, 2)
    )
    return files.filter(model != "").select(
        model.alias("model"), subfolder.alias("subfolder"), "file_name", "content"
    )


def list_model_names(files: DataFrame) -> list[str]:
    """Return all model names. Raise if a model lacks an ID mapping or factors, or has an invalid directory name."""
    present_dirs = collect_set(when(_is_data_file(), col("subfolder")))
    missing_by_model = files.groupBy("model").agg(
        array_except(lit(list(_ENTITY_TYPE_BY_FOLDER)), present_dirs)
    )
    models = missing_by_model.orderBy("model").take(_MAX_MODELS + 1)
    if len(models) > _MAX_MODELS:
        raise InputError(
            f"There are over {_MAX_MODELS} saved models. Import them in several runs."
        )
    for name, missing_dirs in models:
        if missing_dirs:
            raise InputError(
                f"The saved model {name} lacks {' and '.join(missing_dirs)}."
            )
        if not re.fullmatch(r"\w[\w .+-]*", name):
            raise InputError(
                f"The saved model {name} needs a name of letters, digits and dashes."
            )
    return [name for name, _ in models]


def parse_model_entries(files: DataFrame) -> DataFrame:
    """Return one (model, kind, id_index, id, features) row per ID in each mapping. ``features`` may be null."""
    schema = pa.schema(
        {"id_index": pa.int64(), "id": pa.string(), "features": pa.list_(pa.float32())}
    )

    def normalize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        if "labelsArray" not in batch.column_names:
            return pa.record_batch(
                [batch["id"], pa.nulls(len(batch)), batch["features"]], schema.names
            ).cast(schema)
        labels = batch["labelsArray"][0][0].values
        return pa.record_batch(
            [pa.array(range(len(labels))), labels, pa.nulls(len(labels))], schema.names
        ).cast(schema)

    def parse_parquet_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for model, entity_type, content in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            for entries in map(
                normalize_batch,
                pq.ParquetFile(pa.BufferReader(content.as_buffer())).iter_batches(),
            ):
                key_arrays = [
                    pa.repeat(value, len(entries)) for value in (model, entity_type)
                ]
                yield pa.record_batch(
                    [*key_arrays, *entries.columns], ["model", "kind", *schema.names]
                )

    entity_type = map_from_arrays(
        lit(list(_ENTITY_TYPE_BY_FOLDER)), lit(list(_ENTITY_TYPE_BY_FOLDER.values()))
    )[col("subfolder")].alias("kind")
    data_files = repartition_by_input_size(
        files.filter(_is_data_file()), "file_name"
    ).select("model", entity_type, "content")
    entries = data_files.mapInArrow(
        parse_parquet_files,
        "model string, kind string, id_index long, id string, features array<float>",
    )
    agg_exprs = (
        any_value(name, ignoreNulls=True).alias(name) for name in ("id", "features")
    )
    return (
        entries.groupBy("model", "kind", "id_index").agg(*agg_exprs).dropna(subset="id")
    )


def _is_data_file() -> Column:
    return col("subfolder").isin(*_ENTITY_TYPE_BY_FOLDER) & col("file_name").endswith(
        ".parquet"
    )

"""Pass text to Python UDFs in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfspark.llm.arrays import lengths_to_offsets, run_start_mask

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are many times larger than their batch. This size keeps them CPU cache-friendly.
BATCH_SIZE = 1 << 20
# Spark defaults to 64 MiB and holds several copies of each Arrow batch off-heap, where they cannot spill.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 2 * BATCH_SIZE


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def bounded_slices(values: pa.Array, size: int = BATCH_SIZE) -> Iterator[slice]:
    """Split a text or list array into slices of about ``size`` bytes or elements, without splitting any value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(lengths.to_numpy())[:-1] // size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def map_text_batches(
    df: DataFrame,
    kernel: Callable[[Batches], Batches],
    schema: str,
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Run ``mapInArrow`` on batches with about ``size`` bytes in their ``text`` column."""
    _configure_arrow_batch_size(df)

    def process_batches(batches: Batches) -> Batches:
        return kernel(
            batch[row_slice]
            for batch in batches
            for row_slice in bounded_slices(batch["text"], size)
        )

    return df.mapInArrow(process_batches, schema)


def apply_batched_udf(
    df: DataFrame,
    kernel: Callable[..., pa.Array],
    result_type: str,
    *columns: Column,
    size: int = BATCH_SIZE
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to ``bounded_slices`` of ``columns``, sized by the first column."""
    _configure_arrow_batch_size(df)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in bounded_slices(arrays[0], size):
                yield kernel(*(array[row_slice] for array in arrays)).cast(arrow_type)

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it in every filter that uses its result.
    return arrow_udf(process_batches, spark_type).asNondeterministic()(*columns)


def _configure_arrow_batch_size(df: DataFrame) -> None:
    """Set the Arrow batch size unless already configured. It must stay set, as Spark reads it at execution time."""
    if df.sparkSession.conf.get(_TRANSFER_SETTING, None) is None:
        df.sparkSession.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)

"""Sharding along a Hilbert curve, so that each shard covers a narrow range of several columns at once.

Only built-in DataFrame functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    count,
    expr,
    getbit,
    grouping,
    lit,
    struct,
)

from shelfspark.errors import InputError
from shelfspark.operators.ordering import with_row_number, with_running_total

# The curve's state transition table has n * 4^n entries for n dimensions.
_MAX_DIMENSIONS = 6
_MAX_BITS = 9


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    *,
    bits: int = 8,
    tie_break: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``curve_index``, ``shard`` (zero-based) and ``slot`` (zero-based and contiguous within each shard).

    Each dimension is bucketed into ``2 ** bits`` equal-frequency cells, nulls first. Rows are sorted by their cell's
    Hilbert index, then by ``tie_break``, and split into shards whose sizes differ by at most one row. A hot value
    therefore spans as many shards as it needs. Duplicate rows each get their own slot, some shards stay empty if there
    are fewer rows than shards, and existing columns with the same name as an output column are replaced.
    """
    if (
        num_shards < 1
        or not 1 <= len(dimensions) <= _MAX_DIMENSIONS
        or not 1 <= bits <= _MAX_BITS
    ):
        raise InputError(
            f"Sharding needs a shard, 1 to {_MAX_DIMENSIONS} dimensions and 1 to {_MAX_BITS} bits."
        )
    num_rows = max(df.count(), 1)
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    points_df = df.select(
        struct("*").alias("row"),
        *(col(name).alias(axis) for name, axis in zip(dimensions, axes)),
    )
    bounds = _compute_cell_bounds(points_df, axes, num_rows, 1 << bits)
    cells_df = points_df.withColumns(
        {axis: _find_cell_index(col(axis), bounds[axis], bits) for axis in axes}
    )
    sort_keys = ["curve_index", *(col("row")[name] for name in tie_break)]
    ranked_df = with_row_number(
        cells_df.select("row", _hilbert_index(axes, bits).alias("curve_index")),
        sort_keys,
        "place",
    )

    shard_id = _integer_divide(col("place") * num_shards, num_rows)
    shard_start = _integer_divide(shard_id * num_rows + num_shards - 1, num_shards)
    new_cols = {
        "curve_index": col("curve_index"),
        "shard": shard_id.cast("int"),
        "slot": col("place") - shard_start,
    }
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in new_cols
    )
    return ranked_df.select(
        *passthrough_cols, *(column.alias(name) for name, column in new_cols.items())
    )


def compute_shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count (``rows``) and per-dimension min/max statistics for data skipping."""
    min_max_cols = (
        agg(name).alias(f"{agg.__name__}_{name}")
        for name in dimensions
        for agg in (F.min, F.max)
    )
    return sharded_df.groupBy("shard").agg(count("*").alias("rows"), *min_max_cols)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as a new Parquet dataset, partitioned by shard and sorted in curve order.

    Large shards are written by multiple tasks. Each file covers a contiguous range of the curve, so file-level
    statistics also support pruning.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _compute_cell_bounds(
    points_df: DataFrame, axes: list[str], num_rows: int, num_cells: int
) -> dict[str, Column]:
    """Return an array of inclusive cell upper bounds for each axis, computed as exact quantiles over all rows."""
    counts_df = points_df.groupingSets([[axis] for axis in axes], *axes).agg(
        sum((1 - grouping(axis)) * i for i, axis in enumerate(axes))
        .cast("long")
        .alias("number"),
        count("*").alias("rows"),
    )
    cumulative_df = with_running_total(counts_df, ["number", *axes], "rows", "reached")
    cum_rows = col("reached") - col("number") * num_rows
    num_bounds = _integer_divide(cum_rows * num_cells, num_rows) - _integer_divide(
        (cum_rows - col("rows")) * num_cells, num_rows
    )
    # Safe to collect: each value is the upper bound of at least one cell, so there are at most num_cells per axis.
    boundary_rows = (
        cumulative_df.withColumn("closed", num_bounds)
        .filter(col("closed") > 0)
        .collect()
    )
    bounds = {axis: [] for axis in axes}
    for row in sorted(boundary_rows, key=lambda row: row.reached):
        bounds[axes[row.number]] += [lit(row[axes[row.number]])] * row.closed
    dtypes = dict(points_df.dtypes)
    return {
        axis: array(*values).cast(f"array<{dtypes[axis]}>")
        for axis, values in bounds.items()
    }


def _find_cell_index(value: Column, bounds: Column, bits: int) -> Column:
    """Return the number of ``bounds`` below ``value``, using binary search."""

    def search_step(cell: Column, step: Column) -> Column:
        return (
            cell
            + coalesce(value > bounds[cell + step - 1], value.isNotNull()).cast("int")
            * step
        )

    return aggregate(
        lit([1 << bit for bit in reversed(range(bits))]), lit(0), search_step
    )


def _hilbert_index(cell_cols: list[str], bits: int) -> Column:
    """Compute the Hilbert index, coarsest level first. The accumulator is ``partial index * num_states + state``."""
    num_corners = 1 << len(cell_cols)
    num_states = len(cell_cols) << len(cell_cols)
    transitions = expr(
        f"array({', '.join(map(str, _build_transition_table(len(cell_cols))))})"
    )

    def get_corner(bit: int) -> Column:
        return sum(
            getbit(cell_col, lit(bit)) * (1 << i)
            for i, cell_col in enumerate(cell_cols)
        )

    def apply_transition(acc: Column, corner: Column) -> Column:
        return (acc - acc % num_states) * num_corners + transitions[
            (acc % num_states * num_corners + corner).cast("int")
        ]

    corners = array(*map(get_corner, reversed(range(bits))))
    return _integer_divide(
        aggregate(corners, lit(0).cast("long"), apply_transition), num_states
    )


def _build_transition_table(num_dims: int) -> list[int]:
    """Build the curve's state transition table, following Hamilton's "Compact Hilbert indices" (2006).

    A state encodes the corner where the curve enters a cube and the axis along which it exits. The entry at
    ``state * num_corners + corner`` is ``the corner's rank in the cube * num_states + its subcube's state``.
    """
    num_corners = 1 << num_dims
    num_states = num_dims << num_dims

    def gray_code(rank: int) -> int:
        return rank ^ (rank >> 1)

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> (num_dims - shift)) % num_corners

    transitions = [0] * (num_states * num_corners)
    for state in range(num_states):
        axis, entry = divmod(state, num_corners)
        for rank in range(num_corners):
            odd_rank = (rank - 1) | 1
            child_entry = gray_code(odd_rank - 1) if rank else 0
            child_axis = (
                (gray_code(odd_rank) ^ gray_code(odd_rank + 1)).bit_length() - 1
                if rank
                else 0
            )
            child_state = (axis + child_axis + 1) % num_dims * num_corners + (
                entry ^ rotate_left(child_entry, axis + 1)
            )
            transitions[
                state * num_corners + (entry ^ rotate_left(gray_code(rank), axis + 1))
            ] = (rank * num_states + child_state)
    return transitions

"""Test Hilbert sharding: curve invariants, balanced shard sizes and data skipping."""

import random
import zlib
from collections import Counter
from itertools import product

import pytest

from shelfspark.errors import InputError
from shelfspark.llm.hilbert_shards import (
    assign_shards,
    compute_shard_bounds,
    write_shards,
)
from shelfspark.llm.queries import hilbert_shards
from tests.llm.support import EDGE_CASE_TEXTS, make_dataframe, write_corpus
from tests.support import assert_same_rows


def assert_balanced_and_contiguous(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert sizes.keys() <= set(range(num_shards))
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in range(num_shards) for n in range(sizes[s])
    ]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_each_cell_once_in_adjacent_steps(spark, dimensions, bits):
    columns = list("abcd"[:dimensions])
    grid_df = spark.createDataFrame(
        list(product(range(1 << bits), repeat=dimensions)), columns
    )
    rows = sorted(
        assign_shards(grid_df, columns, 1, bits=bits, tie_break=[]).collect(),
        key=lambda row: row.slot,
    )
    assert [row.curve_index for row in rows] == list(range(1 << dimensions * bits))
    assert all(
        sum(abs(row[col] - next_row[col]) for col in columns) == 1
        for row, next_row in zip(rows, rows[1:])
    )


@pytest.mark.parametrize("count", [5, 333])
def test_shards_are_balanced_with_nulls_duplicates_and_skew(spark, count):
    rng = random.Random(0)
    rows = [
        (n, None, rng.choice(["de", "en", None]), f"s{n % 7}", rng.choice([n, None]))
        for n in range(count)
    ]
    rows += [(None, None, "en", "hot", 9)] * (count // 2)
    sharded_rows = assign_shards(
        make_dataframe(spark, "documents", rows), ["lang", "source", "n_chars"], 16
    ).collect()
    assert_same_rows([row[:5] for row in sharded_rows], rows)
    assert {(row.row, row.place) for row in sharded_rows} == {("mine", "mine")}
    assert_balanced_and_contiguous(sharded_rows, 16)


def test_narrow_range_on_any_dimension_skips_most_shards(spark, tmp_path):
    points_df = spark.range(8000).selectExpr(
        "id AS doc_id", "rand(1) AS x", "pow(rand(2), 9) AS y"
    )
    write_shards(assign_shards(points_df, ["x", "y"], 64), f"{tmp_path}/shards")
    bounds = compute_shard_bounds(
        spark.read.parquet(f"{tmp_path}/shards"), ["x", "y"]
    ).collect()
    assert {row.rows for row in bounds} == {125}
    assert sum(row.min_x <= 0.3 <= row.max_x for row in bounds) <= 16
    assert sum(row.min_y <= 0.3**9 <= row.max_y for row in bounds) <= 16


def test_query_computes_checksums_and_sizes_regardless_of_input_order(spark, tmp_path):
    rows = [
        (doc_id, text, "en", f"s{doc_id % 3}")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS * 3)
    ]
    sharded_rows = hilbert_shards(
        spark, write_corpus(tmp_path / "one", documents=rows)
    ).collect()
    assert all(
        row.text_crc32 == zlib.crc32((rows[row.doc_id][1] or "").encode())
        for row in sharded_rows
    )
    assert {row.doc_id: row.size for row in sharded_rows} == {
        row[0]: len((row[1] or "").encode()) + 1 for row in rows
    }
    assert_balanced_and_contiguous(sharded_rows, 16)
    assert_same_rows(
        hilbert_shards(spark, write_corpus(tmp_path / "other", documents=rows[::-1])),
        sharded_rows,
    )


def test_rejects_empty_dimensions(spark):
    with pytest.raises(InputError, match="dimensions"):
        assign_shards(spark.range(1), [], 4)
